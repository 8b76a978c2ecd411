-- Gross and net amounts per day, currency and pair of accounts.
SELECT transaction_dt::DATE AS settle_date, currency_id,
    least(account_from, account_to) AS account_low, greatest(account_from, account_to) AS account_high,
    count(*) AS payments, sum(abs(amount::HUGEINT))::DECIMAL(38, 0) AS gross_amount,
    sum(amount::HUGEINT * if(account_from < account_to, 1, -1))::DECIMAL(38, 0) AS net_amount
FROM fct_trans_amount_status
WHERE transaction_status = 'done' AND account_from <> account_to
GROUP BY ALL
