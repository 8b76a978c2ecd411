-- The facts added by daily runs of all three stages in date order.
WITH RECURSIVE runs AS (
    SELECT range::DATE AS load_day FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
),
events AS (
    SELECT * FROM runs JOIN payment_events ON transaction_dt BETWEEN load_day AND load_day + 1
),
quotes AS (
    SELECT * FROM runs JOIN currency_rates ON date_update BETWEEN load_day AND load_day + 1
),
usable AS (SELECT * FROM events WHERE account_number_from > 0 AND account_number_to > 0),
member_offers AS (
    SELECT 'country' AS dimension, load_day, country AS key
    FROM events ANTI JOIN dm_countries ON country = country_name
    UNION
    SELECT 'type', load_day, transaction_type
    FROM events ANTI JOIN dm_trans_types ON transaction_type = trans_type
    UNION
    SELECT 'currency', load_day, key::TEXT
    FROM (
        SELECT load_day, currency_code AS key FROM events
        UNION ALL
        SELECT load_day, unnest([currency_code, currency_code_with]) FROM quotes
        WHERE date_update = load_day
    )
    ANTI JOIN dm_currencies ON key = currency_code
),
-- A null or over-long member can never be stored, so it fails every run that offers it.
stage_two_days AS (
    SELECT load_day FROM runs
    EXCEPT
    SELECT load_day FROM member_offers WHERE key IS NULL OR length(key) > 30
),
operation_offers AS (
    SELECT load_day, operation_id AS key, key IS NULL OR length(key) > 60
        OR count(DISTINCT (transaction_type, transaction_dt)) > 1 AS faulty
    FROM usable SEMI JOIN stage_two_days USING (load_day) ANTI JOIN dm_transactions USING (operation_id)
    WHERE status = 'queued'
    GROUP BY load_day, operation_id
),
operation_faults AS (
    SELECT load_day, faulty, list(load_day) OVER (PARTITION BY key) AS offered_on
    FROM (SELECT DISTINCT load_day, key, faulty FROM operation_offers)
    QUALIFY faulty
),
operation_history (next_day, passed) AS (
    SELECT DATE '2022-10-01', []::DATE[]
    UNION ALL
    SELECT next_day + 1, CASE WHEN EXISTS (
        SELECT 1 FROM operation_faults WHERE load_day = next_day AND NOT list_has_any(offered_on, passed)
    ) THEN passed ELSE list_append(passed, next_day) END
    FROM operation_history
    WHERE next_day <= DATE '2022-11-02'
),
added_operations AS (
    SELECT * FROM operation_offers
    WHERE load_day IN (SELECT unnest(passed) FROM operation_history)
    QUALIFY load_day = min(load_day) OVER (PARTITION BY key)
),
stage_three_days AS (
    SELECT load_day FROM stage_two_days INTERSECT SELECT unnest(passed) FROM operation_history
),
operations AS (
    SELECT key AS operation_id, load_day AS known_from FROM added_operations
    UNION ALL
    SELECT operation_id, DATE '2022-10-01' FROM dm_transactions
),
stored AS (
    SELECT operation_id, f.account_number AS account_number_from,
        t.account_number AS account_number_to, currency_code, transaction_status AS status,
        id, transaction_dt AS stored_dt, amount AS stored_amount
    FROM fct_trans_amount_status
    JOIN dm_transactions USING (transaction_id)
    JOIN dm_accounts f ON f.account_id = account_from
    JOIN dm_accounts t ON t.account_id = account_to
    JOIN dm_currencies USING (currency_id)
),
candidates AS (
    SELECT DISTINCT e.* EXCLUDE (transaction_type)
    FROM usable e
    SEMI JOIN stage_three_days USING (load_day)
    SEMI JOIN operations o ON o.operation_id = e.operation_id AND known_from <= e.load_day
    ANTI JOIN stored s ON s.operation_id = e.operation_id
        AND s.account_number_from = e.account_number_from
        AND s.account_number_to = e.account_number_to
        AND s.currency_code = e.currency_code AND s.status IS NOT DISTINCT FROM e.status
),
offers AS (
    SELECT *, (operation_id, account_number_from, account_number_to, currency_code, status) AS key,
        amount IS NULL OR length(status) > 30
            OR count(*) OVER (PARTITION BY load_day, key) > 1 AS faulty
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
SELECT operation_id, account_number_from, account_number_to, currency_code, status, country, amount,
    transaction_dt, load_day
FROM added
