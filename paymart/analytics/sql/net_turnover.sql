-- Daily turnover at same-day rates, before and after the payments that were reversed.
WITH payments AS (
    SELECT transaction_dt::DATE AS date_update, currency_code AS currency_from, amount,
        EXISTS (
            SELECT 1 FROM fct_trans_amount_status r
            WHERE r.transaction_status = 'reversed' AND r.transaction_id = f.transaction_id
                AND r.account_from = f.account_from AND r.account_to = f.account_to
                AND r.currency_id = f.currency_id
        ) AS is_reversed
    FROM fct_trans_amount_status f JOIN dm_currencies c ON c.currency_id = f.currency_id
    WHERE transaction_status = 'done'
),
closing_rates AS (
    SELECT f.currency_code AS currency_from, update_dt::DATE AS date_update,
        arg_max(currency_with_div, update_dt) AS rate
    FROM fct_currency_exchange x
    JOIN dm_currencies f ON f.currency_id = x.currency_id
    JOIN dm_currencies t ON t.currency_id = x.currency_id_with
    WHERE t.currency_code = 420
    GROUP BY ALL
),
converted AS (
    SELECT *,
        amount::DECIMAL(30, 0) * if(currency_from = 420, 1.000, coalesce(rate, 0.000)) AS worth
    FROM payments LEFT JOIN closing_rates USING (currency_from, date_update)
)
SELECT date_update, currency_from, count(*) AS payments,
    count(*) FILTER (is_reversed) AS reversed_payments,
    sum(worth)::DECIMAL(38, 3) AS gross_total,
    coalesce(sum(worth) FILTER (NOT is_reversed), 0)::DECIMAL(38, 3) AS net_total
FROM converted
GROUP BY ALL
