-- Positions in each type's sorted list of latencies.
WITH latencies AS (
    SELECT trans_type, min(epoch_us(transaction_dt) - epoch_us(trans_start_ts)) AS latency
    FROM dm_transactions
    JOIN dm_trans_types USING (trans_type_id)
    JOIN fct_trans_amount_status USING (transaction_id)
    WHERE transaction_status = 'done'
    GROUP BY transaction_id, trans_type
),
sorted AS (
    SELECT trans_type, count(*) AS transactions, list(latency ORDER BY latency) AS micros
    FROM latencies
    WHERE latency >= 0
    GROUP BY trans_type
)
SELECT trans_type, transactions,
    micros[ceil(0.50 * transactions)::BIGINT] AS p50_micros,
    micros[ceil(0.95 * transactions)::BIGINT] AS p95_micros,
    micros[ceil(0.99 * transactions)::BIGINT] AS p99_micros,
    micros[-1] AS max_micros
FROM sorted
