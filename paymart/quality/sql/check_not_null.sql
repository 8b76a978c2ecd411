-- Rows, nulls and distinct values per date and column.
SELECT event_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM (SELECT transaction_dt::DATE AS event_date, COLUMNS(*)::TEXT FROM payment_events)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (event_date))))
GROUP BY ALL
