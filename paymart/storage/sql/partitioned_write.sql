-- Every event with its date.
SELECT transaction_dt::DATE AS event_date, * FROM payment_events
