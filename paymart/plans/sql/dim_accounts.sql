-- The account dimension after daily runs in date order.
WITH runs AS (
    SELECT range::DATE AS load_day FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
),
events AS (
    SELECT * FROM runs JOIN payment_events ON transaction_dt BETWEEN load_day AND load_day + 1
),
sides AS (SELECT load_day, unnest([account_number_from, account_number_to]) AS key FROM events)
SELECT account_number, account_id, NULL::DATE AS load_day FROM dm_accounts
UNION ALL
SELECT key, ('0x' || left(md5(length(key::TEXT) || ':' || key), 15))::BIGINT, min(load_day)
FROM sides ANTI JOIN dm_accounts ON key = account_number
WHERE key > 0
GROUP BY key
