-- The operations open at the midnight that ends each day.
WITH status_events AS (
    SELECT DISTINCT operation_id, status, transaction_dt
    FROM payment_events
    WHERE operation_id IS NOT NULL AND status IS NOT NULL AND transaction_dt IS NOT NULL
),
operations AS (
    SELECT operation_id, min(transaction_dt) FILTER (status = 'queued') AS queued_at,
        min(transaction_dt) FILTER (status IN ('done', 'blocked')) AS finished_at
    FROM status_events
    GROUP BY operation_id
),
calendar AS (
    SELECT range::DATE AS report_date
    FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
)
SELECT report_date, count(queued_at) AS open_operations,
    count(*) FILTER (queued_at + INTERVAL 24 HOUR < report_date + 1) AS open_over_24h,
    min(queued_at) AS oldest_queued_at
FROM calendar
LEFT JOIN operations
    ON queued_at < report_date + 1 AND (finished_at IS NULL OR finished_at >= report_date + 1)
GROUP BY report_date
