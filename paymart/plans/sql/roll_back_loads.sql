-- What each table loses and keeps when the loads after 2022-09-28 00:00 are undone.
WITH facts AS (SELECT *, load_dt <= '2022-09-28' AS kept FROM fct_trans_amount_status),
rates AS (SELECT *, load_dt <= '2022-09-28' AS kept FROM fct_currency_exchange),
transactions AS (
    SELECT *, load_dt <= '2022-09-28'
        OR transaction_id IN (SELECT transaction_id FROM facts WHERE kept) AS kept
    FROM dm_transactions
),
affected AS (
    SELECT transaction_dt::DATE AS day FROM facts WHERE NOT kept
    UNION SELECT update_dt::DATE FROM rates WHERE NOT kept
    UNION SELECT (update_dt - INTERVAL 1 MICROSECOND)::DATE FROM rates WHERE NOT kept
),
into_base AS (
    SELECT r.* FROM rates r JOIN dm_currencies t ON t.currency_id = r.currency_id_with
    WHERE kept AND currency_code = 420
),
rebuilt AS (
    SELECT round(sum(
        amount::DECIMAL(30, 0) * if(currency_code = 420, 1.000, coalesce(currency_with_div, 0.000))
    ), 2) AS amount_total
    FROM facts f
    JOIN dm_currencies c ON c.currency_id = f.currency_id
    LEFT JOIN into_base r ON r.currency_id = f.currency_id AND currency_code <> 420
        AND update_dt BETWEEN transaction_dt::DATE AND transaction_dt::DATE + 1
    WHERE f.kept AND transaction_status = 'done' AND transaction_dt::DATE IN (FROM affected)
    GROUP BY transaction_dt::DATE, currency_code
),
all_rows (table_name, kept, amount) AS (
    SELECT 'fct_trans_amount_status', kept, amount::DECIMAL(38, 2) FROM facts
    UNION ALL SELECT 'fct_currency_exchange', kept, 0 FROM rates
    UNION ALL SELECT 'dm_transactions', kept, 0 FROM transactions
    UNION ALL SELECT 'dm_trans_types', load_dt <= '2022-09-28'
        OR trans_type_id IN (SELECT trans_type_id FROM transactions WHERE kept), 0
    FROM dm_trans_types
    UNION ALL SELECT 'dm_countries', load_dt <= '2022-09-28'
        OR country_id IN (SELECT country_id FROM facts WHERE kept), 0
    FROM dm_countries
    UNION ALL SELECT 'dm_accounts', load_dt <= '2022-09-28'
        OR account_id IN (SELECT unnest([account_from, account_to]) FROM facts WHERE kept), 0
    FROM dm_accounts
    UNION ALL SELECT 'dm_currencies', load_dt <= '2022-09-28'
        OR currency_id IN (SELECT currency_id FROM facts WHERE kept)
        OR currency_id IN (SELECT unnest([currency_id, currency_id_with]) FROM rates WHERE kept), 0
    FROM dm_currencies
    UNION ALL SELECT 'global_metrics', date_update NOT IN (FROM affected), amount_total
    FROM published_metrics
    UNION ALL SELECT 'global_metrics', true, amount_total FROM rebuilt
)
SELECT table_name,
    count(*) FILTER (NOT kept) AS rows_removed,
    count(*) FILTER (kept) AS rows_after,
    coalesce(sum(amount) FILTER (kept), 0)::DECIMAL(38, 2) AS amount_after
FROM (
    VALUES ('dm_accounts'), ('dm_countries'), ('dm_currencies'), ('dm_trans_types'),
        ('dm_transactions'), ('fct_currency_exchange'), ('fct_trans_amount_status'),
        ('global_metrics')
) AS names (table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
