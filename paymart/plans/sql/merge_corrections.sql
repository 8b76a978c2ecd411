-- Each fact's latest version among the stored one and the source's.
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
versions AS (
    SELECT id, transaction_dt, amount, false AS changed FROM fct_trans_amount_status
    UNION ALL
    SELECT id, transaction_dt, amount, true
    FROM payment_events e
    JOIN stored s ON s.operation_id = e.operation_id
        AND s.account_number_from = e.account_number_from
        AND s.account_number_to = e.account_number_to
        AND s.currency_code = e.currency_code AND s.status IS NOT DISTINCT FROM e.status
    WHERE transaction_dt IS NOT NULL AND amount IS NOT NULL
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY transaction_dt DESC, amount DESC, changed) = 1
