-- The earliest of all times at which each account is exposed.
WITH RECURSIVE usable AS (
    SELECT * FROM payment_events
    WHERE account_number_from > 0 AND account_number_to > 0 AND transaction_dt IS NOT NULL
),
exposed (account_number, exposed_at, is_source) USING KEY (account_number) AS (
    SELECT account_number_to, min(transaction_dt), true FROM usable WHERE status = 'reversed'
    GROUP BY account_number_to
    UNION ALL
    SELECT account_number_to, min(transaction_dt), coalesce(bool_or(held.is_source), false)
    FROM exposed news
    JOIN usable ON account_number_from = news.account_number AND news.exposed_at < transaction_dt
    LEFT JOIN recurring.exposed held ON held.account_number = account_number_to
    WHERE status = 'done' AND amount > 0
        AND (held.exposed_at IS NULL OR transaction_dt < held.exposed_at)
    GROUP BY account_number_to
)
SELECT * FROM exposed
