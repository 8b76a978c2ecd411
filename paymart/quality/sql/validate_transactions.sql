-- The events with a null, and the names of their null columns.
SELECT *, concat_ws(',',
    if(operation_id IS NULL, 'operation_id', NULL),
    if(account_number_from IS NULL, 'account_number_from', NULL),
    if(account_number_to IS NULL, 'account_number_to', NULL),
    if(currency_code IS NULL, 'currency_code', NULL),
    if(country IS NULL, 'country', NULL),
    if(status IS NULL, 'status', NULL),
    if(transaction_type IS NULL, 'transaction_type', NULL),
    if(amount IS NULL, 'amount', NULL),
    if(transaction_dt IS NULL, 'transaction_dt', NULL)
) AS missing_fields
FROM payment_events
WHERE missing_fields <> ''
