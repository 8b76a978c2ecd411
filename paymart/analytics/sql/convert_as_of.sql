-- Each completed payment at the last rate known at its moment.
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
)
SELECT id, currency_from AS currency_code, amount,
    if(currency_from = 420, 1, rates.rate)::DECIMAL(5, 3) AS rate, rate_dt,
    (amount::DECIMAL(30, 0) * if(currency_from = 420, 1.000, rates.rate))::DECIMAL(38, 3)
        AS amount_base
FROM payments ASOF LEFT JOIN rates ON code = currency_from AND transaction_dt >= rate_dt
