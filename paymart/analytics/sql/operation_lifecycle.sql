-- The first time of each milestone per operation.
WITH status_events AS (
    SELECT DISTINCT operation_id, status, transaction_dt
    FROM payment_events
    WHERE operation_id IS NOT NULL AND status IS NOT NULL AND transaction_dt IS NOT NULL
)
SELECT operation_id,
    min(transaction_dt) FILTER (status = 'queued') AS queued_at,
    min(transaction_dt) FILTER (status = 'in_progress') AS started_at,
    min(transaction_dt) FILTER (status = 'done') AS done_at,
    min(transaction_dt) FILTER (status = 'blocked') AS blocked_at,
    min(transaction_dt) FILTER (status = 'reversed') AS reversed_at,
    count(*) AS event_count,
    epoch_us(done_at) - epoch_us(queued_at) AS micros_to_done
FROM status_events
GROUP BY operation_id
