-- Distinct senders per currency in the 1, 7 and 28 days ending on each date.
WITH activity AS (
    SELECT DISTINCT currency_code, account_number_from AS sender, transaction_dt::DATE AS day
    FROM payment_events
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
        AND transaction_dt IS NOT NULL
),
calendar AS (
    SELECT range::DATE AS report_date
    FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
)
SELECT report_date, currency_code,
    count(DISTINCT sender) FILTER (day = report_date) AS senders_1d,
    count(DISTINCT sender) FILTER (day BETWEEN report_date - 6 AND report_date) AS senders_7d,
    count(DISTINCT sender) FILTER (day BETWEEN report_date - 27 AND report_date) AS senders_28d
FROM calendar JOIN activity ON currency_code IS NOT NULL
GROUP BY ALL
