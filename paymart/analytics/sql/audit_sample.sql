-- The five completed payments with the smallest digests per day and currency.
SELECT id, transaction_dt::DATE AS event_date, currency_id, amount,
    count(*) OVER stratum AS group_size, group_size / least(group_size, 5) AS weight
FROM fct_trans_amount_status
WHERE transaction_status = 'done'
WINDOW stratum AS (PARTITION BY transaction_dt::DATE, currency_id)
QUALIFY row_number() OVER (stratum ORDER BY md5(id::TEXT), id) <= 5
