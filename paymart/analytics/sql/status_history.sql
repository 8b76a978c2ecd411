-- The interval in which each status held.
WITH status_events AS (
    SELECT DISTINCT operation_id, status, transaction_dt
    FROM payment_events
    WHERE operation_id IS NOT NULL AND status IS NOT NULL AND transaction_dt IS NOT NULL
),
kept AS (
    SELECT *, row_number() OVER in_order AS event_no
    FROM status_events
    WINDOW in_order AS (
        PARTITION BY operation_id
        ORDER BY transaction_dt,
            CASE status WHEN 'queued' THEN 0 WHEN 'in_progress' THEN 1 ELSE 2 END, status
    )
    QUALIFY status IS DISTINCT FROM lag(status) OVER in_order
),
steps AS (
    SELECT operation_id, (row_number() OVER in_order)::INTEGER AS step_no, status,
        transaction_dt AS valid_from, lead(transaction_dt) OVER in_order AS valid_to,
        lead(status) OVER in_order AS to_status
    FROM kept
    WINDOW in_order AS (PARTITION BY operation_id ORDER BY event_no)
)
SELECT * EXCLUDE (to_status) FROM steps
