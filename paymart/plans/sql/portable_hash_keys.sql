-- Each fact's keys, recomputed from its natural values.
WITH stored AS (
    SELECT operation_id, f.account_number AS account_number_from,
        t.account_number AS account_number_to, currency_code, transaction_status AS status,
        id, transaction_dt AS stored_dt, amount AS stored_amount
    FROM fct_trans_amount_status
    JOIN dm_transactions USING (transaction_id)
    JOIN dm_accounts f ON f.account_id = account_from
    JOIN dm_accounts t ON t.account_id = account_to
    JOIN dm_currencies USING (currency_id)
),
keyed AS (
    SELECT id AS old_id, status,
        ('0x' || left(md5(length(operation_id::TEXT) || ':' || operation_id), 15))::BIGINT
            AS transaction_key,
        ('0x' || left(md5(length(account_number_from::TEXT) || ':' || account_number_from), 15))::BIGINT
            AS account_from_key,
        ('0x' || left(md5(length(account_number_to::TEXT) || ':' || account_number_to), 15))::BIGINT
            AS account_to_key,
        ('0x' || left(md5(length(currency_code::TEXT) || ':' || currency_code), 15))::BIGINT
            AS currency_key
    FROM stored
)
SELECT old_id,
    ('0x' || left(md5(concat(
        coalesce(length(transaction_key::TEXT) || ':' || transaction_key, '-'),
        coalesce(length(account_from_key::TEXT) || ':' || account_from_key, '-'),
        coalesce(length(account_to_key::TEXT) || ':' || account_to_key, '-'),
        coalesce(length(currency_key::TEXT) || ':' || currency_key, '-'),
        coalesce(length(status::TEXT) || ':' || status, '-')
    )), 15))::BIGINT AS fact_key,
    transaction_key, account_from_key, account_to_key, currency_key
FROM keyed
