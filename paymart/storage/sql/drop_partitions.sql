-- The volume of each day outside the dropped range.
SELECT transaction_dt::DATE AS event_date, count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount_sum
FROM payment_events
WHERE event_date IS NULL OR event_date NOT BETWEEN DATE '2022-10-17' AND DATE '2022-10-24'
GROUP BY event_date
