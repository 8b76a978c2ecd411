-- The smallest account that each account is linked to by any chain.
WITH RECURSIVE links AS (
    SELECT DISTINCT account_number_from AS source, account_number_to AS target
    FROM payment_events
    WHERE status = 'done' AND source > 0 AND target > 0 AND source <> target
),
both_ways AS (SELECT source, target FROM links UNION SELECT target, source FROM links),
smallest (account_number, cluster_id) USING KEY (account_number) AS (
    SELECT DISTINCT source, source FROM both_ways
    UNION ALL
    SELECT target, min(news.cluster_id)
    FROM smallest news
    JOIN both_ways ON source = news.account_number
    JOIN recurring.smallest held ON held.account_number = target
    WHERE news.cluster_id < held.cluster_id
    GROUP BY target
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM smallest
