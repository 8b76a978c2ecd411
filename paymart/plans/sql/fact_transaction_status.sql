-- The status facts added by daily runs in date order.
WITH RECURSIVE runs AS (
    SELECT range::DATE AS load_day FROM range(DATE '2022-09-21', DATE '2022-11-03', INTERVAL 1 DAY)
),
events AS (
    SELECT * FROM runs JOIN payment_events ON transaction_dt BETWEEN load_day AND load_day + 1
),
candidates AS (
    SELECT DISTINCT load_day, transaction_id, f.account_id AS account_from,
        t.account_id AS account_to, currency_id, status, country_id, transaction_dt, amount
    FROM events
    JOIN dm_transactions USING (operation_id)
    JOIN dm_accounts f ON f.account_number = account_number_from
    JOIN dm_accounts t ON t.account_number = account_number_to
    JOIN dm_currencies USING (currency_code)
    JOIN dm_countries ON country_name = country
    WHERE account_number_from > 0 AND account_number_to > 0
),
offers AS (
    SELECT *, (transaction_id, account_from, account_to, currency_id, status) AS key,
        amount IS NULL OR length(status) > 30
            OR count(*) OVER (PARTITION BY load_day, key) > 1 AS faulty
    FROM candidates c
    ANTI JOIN fct_trans_amount_status s ON s.transaction_id = c.transaction_id
        AND s.account_from = c.account_from AND s.account_to = c.account_to
        AND s.currency_id = c.currency_id AND s.transaction_status IS NOT DISTINCT FROM c.status
),
faults AS (
    SELECT load_day, faulty, list(load_day) OVER (PARTITION BY key) AS offered_on
    FROM (SELECT DISTINCT load_day, key, faulty FROM offers)
    QUALIFY faulty
),
history (next_day, passed) AS (
    SELECT DATE '2022-09-21', []::DATE[]
    UNION ALL
    SELECT next_day + 1, CASE WHEN EXISTS (
        SELECT 1 FROM faults WHERE load_day = next_day AND NOT list_has_any(offered_on, passed)
    ) THEN passed ELSE list_append(passed, next_day) END
    FROM history
    WHERE next_day <= DATE '2022-11-02'
),
added AS (
    SELECT * FROM offers
    WHERE load_day IN (SELECT unnest(passed) FROM history)
    QUALIFY load_day = min(load_day) OVER (PARTITION BY key)
)
SELECT transaction_id, account_from, account_to, currency_id, status AS transaction_status,
    ('0x' || left(md5(concat(
        coalesce(length(transaction_id::TEXT) || ':' || transaction_id, '-'),
        coalesce(length(account_from::TEXT) || ':' || account_from, '-'),
        coalesce(length(account_to::TEXT) || ':' || account_to, '-'),
        coalesce(length(currency_id::TEXT) || ':' || currency_id, '-'),
        coalesce(length(status::TEXT) || ':' || status, '-')
    )), 15))::BIGINT AS id,
    country_id, transaction_dt, amount, load_day
FROM added
