-- Each text over the detail layer's limit.
SELECT column_name, too_wide_value, length(too_wide_value)::INTEGER AS width, count(*) AS row_count,
    width <= if(column_name = 'operation_id', 100, 50) AS fits_staging
FROM payment_events
UNPIVOT (too_wide_value FOR column_name IN (operation_id, country, status, transaction_type))
WHERE length(too_wide_value) > if(column_name = 'operation_id', 60, 30)
GROUP BY column_name, too_wide_value
