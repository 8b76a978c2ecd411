"""Distribute the large detail tables by natural key and join events against their key indexes."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.keys import hash_key
from paymart.operators.lookup import aggregate_with_dimension_ids
from paymart.session import run_concurrently
from paymart.storage.key_index import KeyIndex
from paymart.storage.spec import TableSpec
from paymart.storage.warehouse import Warehouse

DISTRIBUTED_TABLES = (schema.ACCOUNTS, schema.TRANSACTIONS, schema.FACTS)

# SQL equivalent of the counts in `match_events`, to run against a snapshot.
MATCHING_EVENTS_SQL = """
SELECT 'dm_accounts' AS table_name, account_id AS row_id, count(named) AS source_rows
FROM dm_accounts
LEFT JOIN (
    SELECT unnest(list_distinct([account_number_from, account_number_to])) AS named
    FROM payment_events
) ON named = account_number
GROUP BY account_id
UNION ALL
SELECT 'dm_transactions', transaction_id, count(e.operation_id)
FROM dm_transactions t LEFT JOIN payment_events e ON e.operation_id = t.operation_id
GROUP BY transaction_id
UNION ALL
SELECT 'fct_trans_amount_status', id, count(e.operation_id)
FROM fct_trans_amount_status f
LEFT JOIN dm_transactions t USING (transaction_id)
LEFT JOIN dm_currencies c USING (currency_id)
LEFT JOIN dm_accounts sender ON sender.account_id = account_from
LEFT JOIN dm_accounts receiver ON receiver.account_id = account_to
LEFT JOIN payment_events e
    ON e.operation_id = t.operation_id AND e.currency_code = c.currency_code
    AND account_number_from = sender.account_number AND account_number_to = receiver.account_number
    AND status IS NOT DISTINCT FROM transaction_status
GROUP BY id
"""


def distribute_by_key(warehouse: Warehouse, segments: int | None = None) -> None:
    """Build key indexes for accounts, transactions and status facts. Later loads maintain them.

    Loads also build the index automatically once a table is large enough.
    """
    tasks = [
        partial(KeyIndex.build, warehouse.table(spec), segments)
        for spec in DISTRIBUTED_TABLES
    ]
    run_concurrently(warehouse.spark, tasks)


def match_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return each indexed row with its `segment` and matching event count (`source_rows`)."""
    event_count = F.count("*").alias("source_rows")
    account_numbers = F.explode(
        F.array_distinct(F.array("account_number_from", "account_number_to"))
    )
    status_df = events.withColumnRenamed("status", "transaction_status")
    counts = [
        events.select(account_numbers.alias("account_number"))
        .groupBy("account_number")
        .agg(event_count),
        events.groupBy("operation_id").agg(event_count),
        aggregate_with_dimension_ids(
            status_df, warehouse, schema.FACT_GRAIN, schema.FACTS.key, [event_count]
        ),
    ]
    return reduce(
        DataFrame.union,
        map(partial(_join_event_counts, warehouse), DISTRIBUTED_TABLES, counts),
    )


def _join_event_counts(
    warehouse: Warehouse, spec: TableSpec, counts: DataFrame
) -> DataFrame:
    index = warehouse.key_index(spec)
    key = F.struct(*spec.key)
    if index is None:
        raise ValueError(f"{spec.name} has not been distributed by key")
    # `slot` must be the only join key to avoid shuffling the index. Compare full keys afterwards.
    counts_by_slot = counts.groupBy(hash_key(*spec.key).alias("slot")).agg(
        F.collect_list(F.struct(key.alias("key"), "source_rows")).alias("keys")
    )
    matching_entry = F.get(F.filter("keys", lambda entry: entry["key"] == key), 0)
    return (
        index.entries()
        .join(index.dealt(counts_by_slot), "slot", "left")
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id).alias("row_id"),
            F.coalesce(matching_entry["source_rows"], F.lit(0)).alias("source_rows"),
            "segment",
            "slot",
        )
        .distinct()
        .drop("slot")
    )
