-- The operations added by daily runs in date order.
WITH RECURSIVE runs AS (
    SELECT range::DATE AS load_day FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
),
events AS (
    SELECT * FROM runs JOIN payment_events ON transaction_dt BETWEEN load_day AND load_day + 1
),
candidates AS (
    SELECT DISTINCT load_day, operation_id AS key, trans_type_id, transaction_dt
    FROM events
    JOIN dm_trans_types ON transaction_type = trans_type
    ANTI JOIN dm_transactions USING (operation_id)
    WHERE status = 'queued' AND account_number_from > 0 AND account_number_to > 0
),
offers AS (
    SELECT *,
        key IS NULL OR length(key) > 60 OR count(*) OVER (PARTITION BY load_day, key) > 1 AS faulty
    FROM candidates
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
SELECT key AS operation_id,
    ('0x' || left(md5(length(key::TEXT) || ':' || key), 15))::BIGINT AS transaction_id,
    trans_type_id, transaction_dt AS trans_start_ts, load_day
FROM added
