-- The rates added by daily runs in date order.
WITH RECURSIVE runs AS (
    SELECT range::DATE AS load_day FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
),
quotes AS (
    SELECT * FROM runs JOIN currency_rates ON date_update BETWEEN load_day AND load_day + 1
),
candidates AS (
    SELECT DISTINCT load_day, f.currency_id, t.currency_id AS currency_id_with,
        date_update AS update_dt, currency_with_div
    FROM quotes
    JOIN dm_currencies f ON f.currency_code = quotes.currency_code
    JOIN dm_currencies t ON t.currency_code = currency_code_with
),
offers AS (
    SELECT *, (currency_id, currency_id_with, update_dt) AS key,
        currency_with_div IS NULL OR count(*) OVER (PARTITION BY load_day, key) > 1 AS faulty
    FROM candidates ANTI JOIN fct_currency_exchange USING (currency_id, currency_id_with, update_dt)
),
faults AS (
    SELECT load_day, faulty, list(load_day) OVER (PARTITION BY key) AS offered_on
    FROM (SELECT DISTINCT load_day, key, faulty FROM offers)
    QUALIFY faulty
),
history (next_day, passed) AS (
    SELECT DATE '2022-10-01', []::DATE[]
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
SELECT currency_id, currency_id_with, update_dt,
    ('0x' || left(md5(concat(
        coalesce(length(currency_id::TEXT) || ':' || currency_id, '-'),
        coalesce(length(currency_id_with::TEXT) || ':' || currency_id_with, '-'),
        coalesce(length(update_dt::TEXT) || ':' || update_dt, '-')
    )), 15))::BIGINT AS id,
    currency_with_div, load_day
FROM added
