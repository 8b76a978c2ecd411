-- The staged rates plus every well-formed line of the rate file.
WITH split AS (
    SELECT *, [
        nullif(if(part LIKE '"%', replace(part[2:-2], '""', '"'), part), '')
        FOR part IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] AS f, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)*') AS well_quoted
    FROM rate_lines
),
parsed AS (
    SELECT f,
        if(regexp_full_match(f[3], '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?'),
            try_cast(f[3] AS TIMESTAMP), NULL) AS date_update,
        if(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS BIGINT), NULL) AS currency_code,
        if(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS BIGINT), NULL) AS currency_code_with,
        if(regexp_full_match(f[4], '[+-]?\d+(\.\d+)?'), try_cast(f[4] AS DECIMAL(18, 3)), NULL) AS rate
    FROM split
    WHERE well_quoted AND len(f) = 4
)
SELECT * FROM currency_rates
UNION ALL
SELECT date_update, currency_code, currency_code_with, try_cast(rate AS DECIMAL(5, 3))
FROM parsed
WHERE (f[1] IS NULL OR currency_code IS NOT NULL)
    AND (f[2] IS NULL OR currency_code_with IS NOT NULL)
    AND (f[3] IS NULL OR date_update IS NOT NULL)
    AND (f[4] IS NULL OR abs(rate) < 100)
