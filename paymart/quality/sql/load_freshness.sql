-- The facts of each load date and source, and their lag.
SELECT load_dt::DATE AS load_date, load_src, count(*) AS row_count,
    count(DISTINCT transaction_dt::DATE) AS event_days,
    count(*) FILTER (load_dt::DATE - transaction_dt::DATE > 1) AS late_rows,
    max(load_dt::DATE - transaction_dt::DATE)::INTEGER AS max_lag_days
FROM fct_trans_amount_status
GROUP BY ALL
