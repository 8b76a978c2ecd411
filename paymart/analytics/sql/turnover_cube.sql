-- Converted turnover under every subset of month, country and type.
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
closing_rates AS (
    SELECT code, rate_dt::DATE AS rate_date, first(rate ORDER BY rate_dt DESC, rate) AS rate
    FROM rates
    GROUP BY ALL
),
converted AS (
    SELECT *, amount::DECIMAL(30, 0) * if(currency_from = 420, 1.000, coalesce(rate, 0.000)) AS worth
    FROM payments LEFT JOIN closing_rates ON code = currency_from AND rate_date = date_update
)
SELECT date_trunc('month', date_update)::DATE AS month_start, country_name, trans_type,
    sum(worth)::DECIMAL(38, 3) AS amount_total, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT account_from) AS senders
FROM converted
JOIN dm_countries USING (country_id)
JOIN dm_transactions USING (transaction_id)
JOIN dm_trans_types USING (trans_type_id)
GROUP BY CUBE (month_start, country_name, trans_type)
HAVING count(*) > 0
