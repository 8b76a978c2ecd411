-- The ten largest senders per month and currency.
WITH payments AS (
    SELECT f.*, transaction_dt::DATE AS date_update, currency_code AS currency_from
    FROM fct_trans_amount_status f JOIN dm_currencies USING (currency_id)
    WHERE transaction_status = 'done'
),
senders AS (
    SELECT date_trunc('month', date_update)::DATE AS month_start, currency_from AS currency_code,
        account_number, sum(amount)::DECIMAL(38, 0) AS native_total, count(*) AS payments
    FROM payments JOIN dm_accounts ON account_id = account_from
    GROUP BY ALL
)
SELECT month_start, currency_code,
    (row_number() OVER (market ORDER BY native_total DESC, account_number))::INTEGER AS place,
    account_number, native_total, payments, payments / sum(payments) OVER market AS payment_share
FROM senders
WINDOW market AS (PARTITION BY month_start, currency_code)
QUALIFY place <= 10
