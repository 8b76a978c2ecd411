-- The days and currencies without a rate in their window.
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
totals AS (
    SELECT date_update, currency_from, count(*) AS payments, count(DISTINCT account_from) AS senders,
        sum(amount)::DECIMAL(38, 0) AS native_total
    FROM payments
    GROUP BY ALL
),
unvalued AS (
    SELECT * FROM totals
    ANTI JOIN rates ON code = currency_from AND rate_dt BETWEEN date_update AND date_update + 1
    WHERE currency_from <> 420
)
SELECT unvalued.*, rate_dt AS last_rate_dt, (native_total * rate)::DECIMAL(38, 3) AS estimated_total
FROM unvalued ASOF LEFT JOIN rates ON code = currency_from AND date_update::TIMESTAMP > rate_dt
