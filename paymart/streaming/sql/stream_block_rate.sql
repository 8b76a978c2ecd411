-- Finished and blocked events per country and overlapping hour.
WITH finishes AS (
    SELECT DISTINCT operation_id, country, status, transaction_dt
    FROM payment_events
    WHERE status IN ('done', 'blocked')
),
windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, transaction_dt) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM finishes
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT window_start, country, count(*) AS finished, count(*) FILTER (status = 'blocked') AS blocked,
    blocked / finished AS block_rate
FROM windows
GROUP BY window_start, country
