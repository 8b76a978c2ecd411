-- Each distinct event.
SELECT DISTINCT * FROM payment_events
