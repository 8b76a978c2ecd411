-- The outcome and row counts of each staging run.
WITH runs AS (
    SELECT range::DATE AS load_day FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
),
events AS (
    SELECT * FROM runs JOIN payment_events ON transaction_dt BETWEEN load_day AND load_day + 1
),
judged AS (
    SELECT *,
        (operation_id || account_number_from || account_number_to || currency_code || country
            || status || transaction_type || amount || transaction_dt) IS NULL AS invalid,
        length(operation_id) > 100
            OR greatest(length(country), length(status), length(transaction_type)) > 50 AS too_wide
    FROM events
)
SELECT load_day,
    CASE WHEN count(invalid) = 0 THEN 'skipped' WHEN bool_or(invalid) THEN 'failed' ELSE 'loaded'
        END AS outcome,
    count(invalid) AS rows_extracted,
    count(*) FILTER (invalid) AS rows_invalid,
    if(outcome = 'loaded', count(*) FILTER (too_wide), 0) AS rows_rejected,
    if(outcome = 'loaded', count(*) FILTER (NOT too_wide), 0) AS rows_staged
FROM runs LEFT JOIN judged USING (load_day)
GROUP BY load_day
