-- The published mart with September recomputed.
WITH payments AS (
    SELECT f.*, transaction_dt::DATE AS date_update, currency_code AS currency_from
    FROM fct_trans_amount_status f JOIN dm_currencies USING (currency_id)
    WHERE transaction_status = 'done'
),
rates AS (
    SELECT f.currency_code AS code, update_dt AS rate_dt, currency_with_div AS rate
    FROM fct_currency_exchange x
    JOIN dm_currencies f ON f.currency_id = x.currency_id
    JOIN dm_currencies t ON t.currency_id = x.currency_id_with
    WHERE t.currency_code = 420 AND f.currency_code <> 420
),
converted AS (
    SELECT *, amount::DECIMAL(30, 0) * if(currency_from = 420, 1.000, coalesce(rate, 0.000)) AS worth
    FROM payments
    LEFT JOIN rates ON code = currency_from AND rate_dt BETWEEN date_update AND date_update + 1
)
SELECT date_update, currency_from,
    round(sum(worth), 2)::DECIMAL(16, 2) AS amount_total,
    count(DISTINCT transaction_id) AS cnt_transactions,
    (((200 * count(*)) // count(DISTINCT account_from) + 1) // 2 * 0.01)::DECIMAL(10, 2)
        AS avg_transactions_per_account,
    count(DISTINCT account_from) AS cnt_accounts_make_transactions
FROM converted
WHERE date_update BETWEEN DATE '2022-09-01' AND DATE '2022-09-30'
GROUP BY date_update, currency_from
UNION ALL
SELECT * FROM published_metrics
WHERE NOT date_update BETWEEN DATE '2022-09-01' AND DATE '2022-09-30'
