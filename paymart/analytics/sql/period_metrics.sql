-- Totals and distinct counts per week or month and currency.
WITH payments AS (
    SELECT f.*, transaction_dt::DATE AS date_update, currency_code AS currency_from
    FROM fct_trans_amount_status f JOIN dm_currencies USING (currency_id)
    WHERE transaction_status = 'done'
),
periods AS (SELECT *, unnest(['week', 'month']) AS grain FROM payments)
SELECT grain, date_trunc(grain, date_update)::DATE AS period_start, currency_from,
    sum(amount)::DECIMAL(38, 0) AS native_total, count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT account_from) AS senders,
    (((200 * transactions) // senders + 1) // 2 * 0.01)::DECIMAL(20, 2) AS transactions_per_sender
FROM periods
GROUP BY grain, period_start, currency_from
