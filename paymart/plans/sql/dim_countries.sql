-- The country dimension after daily runs in date order.
WITH RECURSIVE runs AS (
    SELECT range::DATE AS load_day FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
),
events AS (
    SELECT * FROM runs JOIN payment_events ON transaction_dt BETWEEN load_day AND load_day + 1
),
offers AS (
    SELECT DISTINCT load_day, key, key IS NULL OR length(key) > 30 AS faulty
    FROM (SELECT load_day, country AS key FROM events)
    ANTI JOIN dm_countries ON key = country_name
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
SELECT country_name, country_id, NULL::DATE AS load_day FROM dm_countries
UNION ALL
SELECT key, ('0x' || left(md5(length(key::TEXT) || ':' || key), 15))::BIGINT, load_day FROM added
