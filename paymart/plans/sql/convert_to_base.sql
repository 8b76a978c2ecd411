-- Each completed payment once per rate in its day's window.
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
SELECT id, rate_dt, date_update, currency_from, amount, rate, worth::DECIMAL(38, 3) AS amount_base
FROM converted
