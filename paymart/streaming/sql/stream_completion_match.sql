-- Each 'queued' event with every 'done' event of its operation within a day.
WITH status_events AS (
    SELECT DISTINCT operation_id, status, transaction_dt
    FROM payment_events
    WHERE operation_id IS NOT NULL AND status IS NOT NULL AND transaction_dt IS NOT NULL
)
SELECT operation_id, q.transaction_dt AS queued_at, d.transaction_dt AS done_at,
    epoch_us(done_at) - epoch_us(queued_at) AS latency_micros
FROM status_events q JOIN status_events d USING (operation_id)
WHERE q.status = 'queued' AND d.status = 'done'
    AND done_at BETWEEN queued_at AND queued_at + INTERVAL 24 HOUR
