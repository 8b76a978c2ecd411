-- The source rows of each date by the first fate that applies to them.
WITH judged AS (
    SELECT *, e AS whole_row,
        (operation_id || account_number_from || account_number_to || currency_code || country
            || status || transaction_type || amount || transaction_dt) IS NULL AS incomplete,
        account_number_from <= 0 OR account_number_to <= 0 AS bad_account
    FROM payment_events e
),
known AS (
    SELECT operation_id FROM dm_transactions
    UNION
    SELECT operation_id FROM judged WHERE status = 'queued' AND NOT incomplete AND NOT bad_account
),
fated AS (
    SELECT *, CASE WHEN incomplete THEN 'incomplete' WHEN bad_account THEN 'bad_account'
        WHEN operation_id IN (FROM known) THEN 'loadable' ELSE 'never_queued' END AS fate
    FROM judged
)
SELECT transaction_dt::DATE AS event_date, fate, count(*) AS row_count,
    count(DISTINCT whole_row) AS distinct_rows, count(DISTINCT operation_id) AS operations
FROM fated
GROUP BY ALL
