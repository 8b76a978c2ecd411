-- The facts with the natural values of all their dimensions.
SELECT id, operation_id, f.account_number AS account_number_from,
    t.account_number AS account_number_to, currency_code, country_name AS country,
    transaction_status AS status, trans_type AS transaction_type, amount, transaction_dt,
    trans_start_ts
FROM fct_trans_amount_status
JOIN dm_transactions USING (transaction_id)
JOIN dm_trans_types USING (trans_type_id)
JOIN dm_accounts f ON f.account_id = account_from
JOIN dm_accounts t ON t.account_id = account_to
JOIN dm_currencies USING (currency_id)
JOIN dm_countries USING (country_id)
