-- The members of each weekly cohort that are active in each later week.
WITH activity AS (
    SELECT DISTINCT currency_code, account_number_from AS sender, transaction_dt::DATE AS day
    FROM payment_events
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
        AND transaction_dt IS NOT NULL
),
weeks AS (
    SELECT sender, date_trunc('week', day)::DATE AS week,
        min(week) OVER (PARTITION BY sender) AS cohort_week
    FROM activity
),
cohorts AS (SELECT cohort_week, count(DISTINCT sender) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT sender) AS active_senders, cohort_size, active_senders / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
