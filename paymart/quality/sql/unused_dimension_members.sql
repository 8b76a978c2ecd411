-- The members that no foreign key points to.
WITH unused (table_name, member_id, natural_key) AS (
    SELECT 'dm_accounts', account_id, account_number::TEXT
    FROM dm_accounts
    WHERE account_id NOT IN (SELECT account_from FROM fct_trans_amount_status)
        AND account_id NOT IN (SELECT account_to FROM fct_trans_amount_status)
    UNION ALL
    SELECT 'dm_countries', country_id, country_name::TEXT
    FROM dm_countries
    WHERE country_id NOT IN (SELECT country_id FROM fct_trans_amount_status)
    UNION ALL
    SELECT 'dm_currencies', currency_id, currency_code::TEXT
    FROM dm_currencies
    WHERE currency_id NOT IN (SELECT currency_id FROM fct_currency_exchange)
        AND currency_id NOT IN (SELECT currency_id_with FROM fct_currency_exchange)
        AND currency_id NOT IN (SELECT currency_id FROM fct_trans_amount_status)
    UNION ALL
    SELECT 'dm_trans_types', trans_type_id, trans_type::TEXT
    FROM dm_trans_types
    WHERE trans_type_id NOT IN (SELECT trans_type_id FROM dm_transactions)
    UNION ALL
    SELECT 'dm_transactions', transaction_id, operation_id::TEXT
    FROM dm_transactions
    WHERE transaction_id NOT IN (SELECT transaction_id FROM fct_trans_amount_status)
)
SELECT * FROM unused
