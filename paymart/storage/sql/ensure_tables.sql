-- The columns and sizes of the eleven tables, taken from the exports that they mirror.
WITH expected (layer, table_name, export_name, row_count) AS (
    SELECT 'staging', 'transactions', 'payment_events', 0
    UNION ALL SELECT 'staging', 'currencies', 'currency_rates', 0
    UNION ALL SELECT 'detail', 'dm_accounts', NULL, count(*) FROM dm_accounts
    UNION ALL SELECT 'detail', 'dm_countries', NULL, count(*) FROM dm_countries
    UNION ALL SELECT 'detail', 'dm_currencies', NULL, count(*) FROM dm_currencies
    UNION ALL SELECT 'detail', 'dm_trans_types', NULL, count(*) FROM dm_trans_types
    UNION ALL SELECT 'detail', 'dm_transactions', NULL, count(*) FROM dm_transactions
    UNION ALL SELECT 'detail', 'fct_currency_exchange', NULL, count(*) FROM fct_currency_exchange
    UNION ALL SELECT 'detail', 'fct_trans_amount_status', NULL, count(*) FROM fct_trans_amount_status
    UNION ALL SELECT 'mart', 'global_metrics', 'published_metrics', count(*) FROM published_metrics
    UNION ALL SELECT 'mart', 'global_metrics_copy', 'published_metrics', 0
)
SELECT layer, e.table_name, column_name, ordinal_position::INTEGER AS column_no, row_count
FROM expected e
JOIN information_schema.columns c ON c.table_name = coalesce(export_name, e.table_name)
