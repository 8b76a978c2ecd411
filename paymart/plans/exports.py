"""Export tables derived from the detail layer: denormalized facts and portable hash keys."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.keys import hash_key
from paymart.operators.lookup import with_dimension_values
from paymart.storage.spec import Field, TableSpec
from paymart.storage.warehouse import TableSource, Warehouse

log = logging.getLogger(__name__)

FLAT_FACTS = TableSpec(
    "flat_facts",
    (
        schema.FACTS.field("id"),
        *schema.STAGED_EVENTS.fields,
        schema.TRANSACTIONS.field("trans_start_ts"),
    ),
    key=("id",),
    dated_by="transaction_dt",
    sorted_by=("transaction_dt",),
)

KEY_NAMES = {
    schema.OPERATION_FK: "transaction_key",
    schema.SENDER_FK: "account_from_key",
    schema.RECEIVER_FK: "account_to_key",
    schema.CURRENCY_FK: "currency_key",
}
KEY_MAP = TableSpec(
    "fact_key_map",
    tuple(
        Field(name, schema.INTEGER)
        for name in ("old_id", "fact_key", *KEY_NAMES.values())
    ),
    key=("old_id",),
    bookkeeping=(schema.FACTS.field("transaction_status"),),
)
KEY_COLLISIONS = TableSpec(
    "key_collisions",
    (
        Field("table_name", schema.TEXT),
        Field("shared_key", schema.INTEGER),
        Field("natural_values", schema.INTEGER),
    ),
)


def denormalize_facts(warehouse: Warehouse, detail: TableSource | None = None) -> int:
    """Write the facts joined to their dimensions, dropping facts with a missing dimension row."""
    detail = detail or warehouse
    facts = detail.read(schema.FACTS).withColumnRenamed("transaction_status", "status")
    denormalized_df = with_dimension_values(
        facts, detail, [*schema.FACTS.foreign_keys, schema.TYPE_FK]
    )
    return warehouse.table(FLAT_FACTS).replace(denormalized_df)


def write_key_map(
    warehouse: Warehouse,
    detail: TableSource | None = None,
    key_of: Callable[..., Column] = hash_key,
) -> int:
    """Map each fact id to hashes of its natural keys and return the number of key collisions.

    The hash keys match those assigned by a load into an empty warehouse. Collisions are written
    to a separate table and must be resolved before a migration.
    """
    detail = detail or warehouse
    key_map_df = detail.read(schema.FACTS).withColumnRenamed("id", "old_id")
    for fk, key_name in KEY_NAMES.items():
        dimension_df = detail.read(fk.parent).select(
            F.col(fk.parent.id).alias(fk.column), key_of(*fk.parent.key).alias(key_name)
        )
        key_map_df = key_map_df.join(dimension_df, fk.column)
    grain_columns = [*KEY_NAMES.values(), "transaction_status"]
    key_map_df = key_map_df.withColumn("fact_key", key_of(*grain_columns))
    warehouse.table(KEY_MAP).replace(key_map_df, gather=False)

    collisions_df = _find_key_collisions(
        schema.FACTS, warehouse.read(KEY_MAP), F.col("fact_key"), grain_columns
    )
    for spec in (schema.TRANSACTIONS, schema.ACCOUNTS, schema.CURRENCIES):
        collisions_df = collisions_df.union(
            _find_key_collisions(spec, detail.read(spec), key_of(*spec.key), spec.key)
        )
    collision_count = warehouse.table(KEY_COLLISIONS).replace(collisions_df)
    log.log(
        logging.WARNING if collision_count else logging.INFO,
        "%d keys are shared",
        collision_count,
    )
    return collision_count


def _find_key_collisions(
    spec: TableSpec, df: DataFrame, key: Column, natural_key: Sequence[str]
) -> DataFrame:
    # Hash keys are uniformly distributed, so one shuffle on the key serves both aggregation steps.
    return (
        df.select(key.alias("shared_key"), F.struct(*natural_key).alias("value"))
        .repartition("shared_key")
        .groupBy("shared_key")
        .agg(F.count_distinct("value").alias("natural_values"))
        .where(F.col("natural_values") > 1)
        .withColumn("table_name", F.lit(spec.name))
    )
