-- Runs of a sender's submissions that are at most 30 minutes apart.
WITH times AS (
    SELECT account_number_from AS account_number, operation_id, transaction_dt,
        lag(transaction_dt) OVER (PARTITION BY account_number_from ORDER BY transaction_dt) AS previous
    FROM payment_events
    WHERE status = 'queued' AND account_number_from > 0
        AND operation_id IS NOT NULL AND transaction_dt IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (transaction_dt > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY account_number ORDER BY transaction_dt) AS burst_no
    FROM times
)
SELECT account_number, min(transaction_dt) AS burst_start, max(transaction_dt) AS burst_end,
    count(DISTINCT operation_id) AS operations
FROM numbered
GROUP BY account_number, burst_no
