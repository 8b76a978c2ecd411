-- The quotes that conflict, are not positive or move by more than a tenth.
WITH quotes AS (
    SELECT currency_code, currency_code_with, date_update, min(currency_with_div) AS rate,
        count(DISTINCT currency_with_div) AS variants
    FROM currency_rates
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT currency_code, currency_code_with, date_update, rate,
    lag(rate) OVER (PARTITION BY currency_code, currency_code_with ORDER BY date_update)
        AS previous_rate,
    variants, variants > 1 AS is_conflict, rate <= 0 AS is_nonpositive,
    coalesce(previous_rate > 0 AND 10 * abs(rate - previous_rate) > previous_rate, false) AS is_jump
FROM quotes
QUALIFY is_conflict OR is_nonpositive OR is_jump
