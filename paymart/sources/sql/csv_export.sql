-- The CSV record of every event in each day's window.
WITH runs AS (
    SELECT range::DATE AS load_day FROM range(DATE '2022-10-01', DATE '2022-11-03', INTERVAL 1 DAY)
),
events AS (
    SELECT * FROM runs JOIN payment_events ON transaction_dt BETWEEN load_day AND load_day + 1
)
SELECT load_day AS extract_day, array_to_string([
    coalesce(if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', f), '')
    FOR f IN [
        operation_id, account_number_from::TEXT, account_number_to::TEXT, currency_code::TEXT,
        country, status, transaction_type, amount::TEXT,
        replace(strftime(transaction_dt, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
    ]
], ',') AS line
FROM events
