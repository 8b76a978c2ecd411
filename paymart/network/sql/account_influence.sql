-- Twenty iterations of weighted PageRank.
WITH RECURSIVE weights AS (
    SELECT account_number_from AS source, account_number_to AS target,
        count(DISTINCT operation_id) AS weight
    FROM payment_events
    WHERE status = 'done' AND source > 0 AND target > 0 AND source <> target
        AND operation_id IS NOT NULL
    GROUP BY ALL
),
links AS (SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share FROM weights),
accounts AS (
    SELECT account, count(*) OVER () AS n, account NOT IN (SELECT source FROM links) AS dangles
    FROM (SELECT source AS account FROM links UNION SELECT target FROM links)
),
scores (iteration, account, n, dangles, score) AS (
    SELECT 0, account, n, dangles, 1 / n FROM accounts
    UNION ALL
    SELECT iteration + 1, account, n, dangles,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dangles, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target AS account, sum(score * share) AS received
        FROM scores JOIN links ON source = account
        GROUP BY target
    ) USING (account)
    WHERE iteration < 20
)
SELECT account AS account_number, score FROM scores WHERE iteration = 20
