-- Seven-day totals, weekly change and daily shares of the published mart.
WITH mart AS (SELECT * FROM published_metrics WHERE currency_from <> 0)
SELECT m.date_update, m.currency_from, m.amount_total,
    (
        SELECT sum(w.amount_total) FROM mart w
        WHERE w.currency_from = m.currency_from
            AND w.date_update BETWEEN m.date_update - 6 AND m.date_update
    )::DECIMAL(26, 2) AS total_7d,
    (m.amount_total - e.amount_total) / nullif(e.amount_total, 0) AS week_change,
    m.amount_total / nullif(sum(m.amount_total) OVER (PARTITION BY m.date_update), 0) AS day_share
FROM mart m
LEFT JOIN mart e ON e.currency_from = m.currency_from AND e.date_update = m.date_update - 7
