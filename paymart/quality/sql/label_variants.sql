-- The spellings that share a normal form.
WITH spellings AS (
    SELECT column_name, spelling, nfc_normalize(lower(trim(spelling, ' '))) AS normal_form,
        count(*) AS row_count
    FROM payment_events UNPIVOT (spelling FOR column_name IN (country, status, transaction_type))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (form ORDER BY row_count DESC, spelling) AS preferred
FROM spellings
WINDOW form AS (PARTITION BY column_name, normal_form)
QUALIFY count(*) OVER form > 1
