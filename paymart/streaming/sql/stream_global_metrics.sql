-- Daily turnover of all distinct completed events, at each day's latest rate.
WITH payments AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, amount, transaction_dt,
        transaction_dt::DATE AS date_update, currency_code AS currency_from
    FROM payment_events
    WHERE COLUMNS(*) IS NOT NULL AND status = 'done'
        AND account_number_from > 0 AND account_number_to > 0
),
rates AS (
    SELECT currency_code AS code, date_update AS rate_dt, min(currency_with_div) AS rate
    FROM currency_rates
    WHERE COLUMNS(*) IS NOT NULL AND currency_code_with = 420 AND currency_code <> 420
    GROUP BY ALL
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
SELECT date_update, currency_from,
    round(sum(worth), 2)::DECIMAL(16, 2) AS amount_total,
    count(DISTINCT operation_id) AS cnt_transactions,
    (((200 * count(*)) // count(DISTINCT account_number_from) + 1) // 2 * 0.01)::DECIMAL(10, 2)
        AS avg_transactions_per_account,
    count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
FROM converted
GROUP BY date_update, currency_from
