-- Daily turnover at the best of the shortest chains of rates into the base.
WITH RECURSIVE payments AS (
    SELECT f.*, transaction_dt::DATE AS date_update, currency_code AS currency_from
    FROM fct_trans_amount_status f JOIN dm_currencies USING (currency_id)
    WHERE transaction_status = 'done'
),
totals AS (
    SELECT date_update, currency_from, count(*) AS payments, count(DISTINCT account_from) AS senders,
        sum(amount)::DECIMAL(38, 0) AS native_total
    FROM payments
    GROUP BY ALL
),
quoted AS (
    SELECT update_dt::DATE AS day, f.currency_code AS source, t.currency_code AS target,
        arg_max(currency_with_div, update_dt)::DOUBLE AS rate
    FROM fct_currency_exchange x
    JOIN dm_currencies f ON f.currency_id = x.currency_id
    JOIN dm_currencies t ON t.currency_id = x.currency_id_with
    WHERE currency_with_div > 0 AND source <> target
    GROUP BY ALL
),
links AS (
    SELECT * FROM quoted
    UNION ALL
    SELECT day, target, source, 1 / rate
    FROM quoted q ANTI JOIN quoted r ON r.day = q.day AND r.source = q.target AND r.target = q.source
),
chains (date_update, currency_from, hops, rate) AS (
    SELECT DISTINCT date_update, 420::BIGINT, 0, 1::DOUBLE FROM totals
    UNION ALL
    SELECT day, source, hops + 1, max(links.rate * chains.rate)
    FROM chains JOIN links ON day = date_update AND target = currency_from
    WHERE hops < (SELECT count(*) FROM dm_currencies)
    GROUP BY ALL
),
shortest AS (
    SELECT * FROM chains QUALIFY hops = min(hops) OVER (PARTITION BY date_update, currency_from)
)
SELECT date_update, currency_from, hops, rate, native_total * rate AS amount_total
FROM totals LEFT JOIN shortest USING (date_update, currency_from)
