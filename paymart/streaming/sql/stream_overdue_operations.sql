-- The operations not finished by a deadline that lies before the last event.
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
)
SELECT operation_id, queued_at, queued_at + INTERVAL 1 HOUR AS deadline, finished_at
FROM operations
WHERE deadline < (SELECT max(transaction_dt) FROM status_events)
    AND (finished_at IS NULL OR finished_at > deadline)
