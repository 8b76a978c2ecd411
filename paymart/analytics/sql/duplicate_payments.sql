-- The submissions at most a minute after an equal one.
WITH submissions AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, amount,
        min(transaction_dt) AS queued_at
    FROM payment_events
    WHERE status = 'queued' AND account_number_from > 0 AND account_number_to > 0
    GROUP BY ALL
)
SELECT *, lag(operation_id) OVER alike AS previous_operation_id,
    epoch_us(queued_at) - epoch_us(lag(queued_at) OVER alike) AS gap_micros
FROM submissions
WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_number_from, account_number_to, currency_code, amount
    ORDER BY queued_at, operation_id
)
QUALIFY gap_micros <= 60000000
