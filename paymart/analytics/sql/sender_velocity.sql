-- Each sender's greatest number of operations in a trailing hour.
WITH operations AS (
    SELECT account_number_from AS account_number, min(transaction_dt) AS queued_at
    FROM payment_events
    WHERE status = 'queued' AND account_number_from > 0
        AND operation_id IS NOT NULL AND transaction_dt IS NOT NULL
    GROUP BY account_number_from, operation_id
),
loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY account_number ORDER BY epoch_us(queued_at) RANGE 3599999999 PRECEDING
    ) AS in_hour
    FROM operations
)
SELECT account_number, count(*) AS operations, max(in_hour) AS peak_per_hour,
    first(queued_at ORDER BY in_hour DESC, queued_at) AS peak_at
FROM loads
GROUP BY account_number
