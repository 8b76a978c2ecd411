-- The payments over three times the mean size of at least three earlier ones.
SELECT id, account_from, currency_id, amount, count(*) OVER earlier AS earlier_payments,
    avg(abs(amount::HUGEINT)) OVER earlier AS earlier_mean
FROM fct_trans_amount_status
WHERE transaction_status = 'done'
WINDOW earlier AS (
    PARTITION BY account_from, currency_id ORDER BY transaction_dt
    RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
)
QUALIFY earlier_payments >= 3
    AND abs(amount::HUGEINT) * earlier_payments > 3 * sum(abs(amount::HUGEINT)) OVER earlier
