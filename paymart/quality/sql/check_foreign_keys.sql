-- The rows without a parent, for each of the eight foreign keys.
WITH orphans (child_table, child_column, row_id, missing_id) AS (
    SELECT 'dm_transactions', 'trans_type_id', transaction_id, trans_type_id
    FROM dm_transactions
    WHERE trans_type_id NOT IN (SELECT trans_type_id FROM dm_trans_types)
    UNION ALL
    SELECT 'fct_currency_exchange', 'currency_id', id, currency_id
    FROM fct_currency_exchange
    WHERE currency_id NOT IN (SELECT currency_id FROM dm_currencies)
    UNION ALL
    SELECT 'fct_currency_exchange', 'currency_id_with', id, currency_id_with
    FROM fct_currency_exchange
    WHERE currency_id_with NOT IN (SELECT currency_id FROM dm_currencies)
    UNION ALL
    SELECT 'fct_trans_amount_status', 'transaction_id', id, transaction_id
    FROM fct_trans_amount_status
    WHERE transaction_id NOT IN (SELECT transaction_id FROM dm_transactions)
    UNION ALL
    SELECT 'fct_trans_amount_status', 'account_from', id, account_from
    FROM fct_trans_amount_status
    WHERE account_from NOT IN (SELECT account_id FROM dm_accounts)
    UNION ALL
    SELECT 'fct_trans_amount_status', 'account_to', id, account_to
    FROM fct_trans_amount_status
    WHERE account_to NOT IN (SELECT account_id FROM dm_accounts)
    UNION ALL
    SELECT 'fct_trans_amount_status', 'currency_id', id, currency_id
    FROM fct_trans_amount_status
    WHERE currency_id NOT IN (SELECT currency_id FROM dm_currencies)
    UNION ALL
    SELECT 'fct_trans_amount_status', 'country_id', id, country_id
    FROM fct_trans_amount_status
    WHERE country_id NOT IN (SELECT country_id FROM dm_countries)
)
SELECT * FROM orphans
