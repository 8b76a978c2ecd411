-- Each pair's latest quote on or before every day.
WITH quotes AS (
    SELECT currency_code, currency_code_with, date_update, min(currency_with_div) AS rate,
        count(DISTINCT currency_with_div) AS variants
    FROM currency_rates
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(
        generate_series(min(date_update)::DATE, max(date_update)::DATE, INTERVAL 1 DAY)
    )::DATE AS rate_date
    FROM quotes
)
SELECT currency_code, currency_code_with, rate_date, arg_max(rate, date_update) AS rate,
    max(date_update) AS quoted_at, (rate_date - quoted_at::DATE)::INTEGER AS age_days
FROM calendar JOIN quotes ON date_update::DATE <= rate_date
GROUP BY currency_code, currency_code_with, rate_date
