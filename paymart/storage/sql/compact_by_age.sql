-- The facts grouped by year, month or day according to their age on 2022-11-02.
WITH aged AS (
    SELECT *, CASE WHEN transaction_dt < DATE '2021-01-01' THEN 'year'
        WHEN transaction_dt < DATE '2022-09-01' THEN 'month' ELSE 'day' END AS grain
    FROM fct_trans_amount_status
)
SELECT date_trunc(grain, transaction_dt)::DATE AS bucket_start, grain,
    count(DISTINCT transaction_dt::DATE) AS day_count, count(*) AS row_count,
    sum(amount)::DECIMAL(38, 0) AS amount_sum
FROM aged
GROUP BY ALL
