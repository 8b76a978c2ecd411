-- The typed values of every well-formed extract line.
WITH split AS (
    SELECT *, [
        nullif(if(part LIKE '"%', replace(part[2:-2], '""', '"'), part), '')
        FOR part IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] AS f, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)*') AS well_quoted
    FROM extract_lines
),
parsed AS (
    SELECT file_name, line_no, raw_line,
        f[1] AS operation_id,
        if(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS BIGINT), NULL) AS account_number_from,
        if(regexp_full_match(f[3], '[+-]?\d+'), try_cast(f[3] AS BIGINT), NULL) AS account_number_to,
        if(regexp_full_match(f[4], '[+-]?\d+'), try_cast(f[4] AS BIGINT), NULL) AS currency_code,
        f[5] AS country, f[6] AS status, f[7] AS transaction_type,
        if(regexp_full_match(f[8], '[+-]?\d+'), try_cast(f[8] AS BIGINT), NULL) AS amount,
        if(regexp_full_match(f[9], '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?'),
            try_cast(f[9] AS TIMESTAMP), NULL) AS transaction_dt,
        well_quoted AND len(f) = 9
            AND (f[2] IS NULL OR account_number_from IS NOT NULL)
            AND (f[3] IS NULL OR account_number_to IS NOT NULL)
            AND (f[4] IS NULL OR currency_code IS NOT NULL)
            AND (f[8] IS NULL OR amount IS NOT NULL)
            AND (f[9] IS NULL OR transaction_dt IS NOT NULL)
            AND greatest(length(f[1]), 0) <= 100
            AND greatest(length(f[5]), length(f[6]), length(f[7]), 0) <= 50 AS good
    FROM split
)
SELECT * EXCLUDE (file_name, line_no, raw_line, good) FROM parsed WHERE good
