-- The rows staged by daily runs that fail on any null.
WITH runs AS (
    SELECT range::DATE AS load_day FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
),
events AS (
    SELECT * FROM runs JOIN payment_events ON transaction_dt BETWEEN load_day AND load_day + 1
),
judged AS (
    SELECT *,
        (operation_id || account_number_from || account_number_to || currency_code || country
            || status || transaction_type || amount || transaction_dt) IS NULL AS invalid,
        length(operation_id) > 100
            OR greatest(length(country), length(status), length(transaction_type)) > 50 AS too_wide
    FROM events
)
SELECT load_day, nullif(operation_id, '') AS operation_id, account_number_from, account_number_to,
    currency_code, nullif(country, '') AS country, nullif(status, '') AS status,
    nullif(transaction_type, '') AS transaction_type, amount, transaction_dt
FROM judged
WHERE NOT too_wide AND load_day NOT IN (SELECT load_day FROM judged WHERE invalid)
