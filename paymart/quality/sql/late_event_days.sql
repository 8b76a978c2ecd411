-- The source's events up to the cutover, by how they compare with the stored facts.
WITH stored AS (
    SELECT operation_id, f.account_number AS account_number_from,
        t.account_number AS account_number_to, currency_code, transaction_status AS status,
        id, transaction_dt AS stored_dt, amount AS stored_amount
    FROM fct_trans_amount_status
    JOIN dm_transactions USING (transaction_id)
    JOIN dm_accounts f ON f.account_id = account_from
    JOIN dm_accounts t ON t.account_id = account_to
    JOIN dm_currencies USING (currency_id)
),
events AS (
    SELECT DISTINCT * FROM (SELECT * EXCLUDE (country, transaction_type) FROM payment_events)
    WHERE COLUMNS(*) IS NOT NULL AND account_number_from > 0 AND account_number_to > 0
        AND transaction_dt <= TIMESTAMP '2022-10-01'
)
SELECT transaction_dt::DATE AS event_date,
    count(*) FILTER (stored_dt = transaction_dt AND stored_amount = amount) AS loaded_events,
    count(*) FILTER (stored_dt <> transaction_dt OR stored_amount <> amount) AS corrected_events,
    count(*) FILTER (id IS NULL) AS late_events,
    late_events > 0 AS needs_rerun
FROM events
LEFT JOIN stored USING (operation_id, account_number_from, account_number_to, currency_code, status)
GROUP BY event_date
