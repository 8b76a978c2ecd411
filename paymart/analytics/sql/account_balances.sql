-- Money in, money out and the running position per account, currency and day.
WITH done AS (SELECT * FROM fct_trans_amount_status WHERE transaction_status = 'done'),
movements AS (
    SELECT account_to AS account_id, currency_id, transaction_dt, amount AS money_in, 0 AS money_out
    FROM done
    UNION ALL
    SELECT account_from, currency_id, transaction_dt, 0, amount FROM done
),
days AS (
    SELECT account_id, currency_id, transaction_dt::DATE AS balance_date,
        sum(money_in)::DECIMAL(38, 0) AS received, sum(money_out)::DECIMAL(38, 0) AS sent
    FROM movements
    GROUP BY ALL
)
SELECT *,
    sum(received - sent) OVER (PARTITION BY account_id, currency_id ORDER BY balance_date) AS balance
FROM days
