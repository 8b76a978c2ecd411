-- Daily turnover straight from the usable raw events and rates.
WITH usable AS (
    SELECT * FROM payment_events
    WHERE COLUMNS(*) IS NOT NULL AND account_number_from > 0 AND account_number_to > 0
        AND length(operation_id) <= 60
        AND greatest(length(country), length(status), length(transaction_type)) <= 30
),
payments AS (
    SELECT *, transaction_dt::DATE AS date_update, currency_code AS currency_from
    FROM usable
    WHERE status = 'done' AND operation_id IN (SELECT operation_id FROM usable WHERE status = 'queued')
    QUALIFY row_number() OVER (
        PARTITION BY operation_id, account_number_from, account_number_to, currency_code
        ORDER BY transaction_dt, amount
    ) = 1
),
rates AS (
    SELECT currency_code AS code, date_update AS rate_dt, min(currency_with_div) AS rate
    FROM currency_rates
    WHERE COLUMNS(*) IS NOT NULL AND currency_code_with = 420 AND currency_code <> 420
    GROUP BY ALL
),
converted AS (
    SELECT *, amount::DECIMAL(30, 0) * if(currency_from = 420, 1.000, coalesce(rate, 0.000)) AS worth
    FROM payments
    LEFT JOIN rates ON code = currency_from AND rate_dt BETWEEN date_update AND date_update + 1
)
SELECT date_update, currency_from,
    round(sum(worth), 2)::DECIMAL(16, 2) AS amount_total,
    count(DISTINCT operation_id) AS cnt_transactions,
    (((200 * count(*)) // count(DISTINCT account_number_from) + 1) // 2 * 0.01)::DECIMAL(10, 2)
        AS avg_transactions_per_account,
    count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
FROM converted
GROUP BY date_update, currency_from
