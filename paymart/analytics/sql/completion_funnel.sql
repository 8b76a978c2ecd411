-- The transactions of each start date and type by the statuses they reached.
WITH reached AS (
    SELECT transaction_id, trans_start_ts::DATE AS start_date, trans_type,
        list(transaction_status) AS statuses
    FROM dm_transactions
    JOIN dm_trans_types USING (trans_type_id)
    LEFT JOIN fct_trans_amount_status USING (transaction_id)
    GROUP BY ALL
)
SELECT start_date, trans_type, count(*) AS transactions,
    count(*) FILTER (list_contains(statuses, 'in_progress')) AS started,
    count(*) FILTER (list_contains(statuses, 'done')) AS completed,
    count(*) FILTER (list_contains(statuses, 'blocked')) AS blocked,
    count(*) FILTER (NOT list_has_any(statuses, ['done', 'blocked'])) AS unfinished,
    completed / transactions AS completion_rate
FROM reached
GROUP BY start_date, trans_type
