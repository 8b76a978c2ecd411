-- The keys with more than one variant in one day's window.
WITH usable AS (
    SELECT *, transaction_dt::DATE AS day
    FROM payment_events
    WHERE account_number_from > 0 AND account_number_to > 0
        AND operation_id IS NOT NULL AND transaction_dt IS NOT NULL
),
loads AS (SELECT *, unnest(if(transaction_dt = day, [day, day - 1], [day])) AS load_day FROM usable)
SELECT 'fct_trans_amount_status' AS target_table, load_day, operation_id, account_number_from,
    account_number_to, currency_code, status,
    count(DISTINCT (country, amount, transaction_dt)) AS variants
FROM loads
WHERE currency_code IS NOT NULL
GROUP BY ALL
HAVING variants > 1
UNION ALL BY NAME
SELECT 'dm_transactions' AS target_table, load_day, operation_id,
    count(DISTINCT (transaction_type, transaction_dt)) AS variants
FROM loads
WHERE status = 'queued'
GROUP BY ALL
HAVING variants > 1
