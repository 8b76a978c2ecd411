"""Queries that run each table operation on a working copy of a snapshot and return the result."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions import money
from paymart.functions.times import date_of
from paymart.periods import CATCH_UP
from paymart.sources.snapshot import Snapshot
from paymart.storage import catalog, maintenance
from paymart.storage.spec import TableSpec
from paymart.storage.table import Table
from paymart.storage.warehouse import Warehouse

SEPTEMBER_SWAP_RANGES = (
    (date(2022, 9, 1), date(2022, 9, 20)),
    (date(2022, 9, 15), date(2022, 9, 25)),
)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's columns and row count, registering twice to exercise idempotency."""
    warehouse = Warehouse.working_copy(
        Snapshot(spark, folder), *schema.DETAIL_TABLES, schema.MART
    )
    namespaces = catalog.Namespaces.unused()
    catalog.register_tables(warehouse, namespaces)
    catalog.register_tables(warehouse, namespaces)
    summary_dfs = []
    for layer, specs in schema.LAYERS.items():
        for spec in specs:
            internal_columns = {
                spec.partition_name,
                *(field.name for field in spec.bookkeeping),
            }
            table_df = spark.table(namespaces.name_of(spec))
            summary_df = table_df.select(
                F.lit(layer).alias("layer"),
                F.lit(spec.name).alias("table_name"),
                F.lit(
                    [name for name in table_df.columns if name not in internal_columns]
                ).alias("columns"),
                F.count("*").alias("row_count"),
            )
            summary_dfs.append(summary_df)
    return (
        reduce(DataFrame.union, summary_dfs)
        .select("*", F.posexplode("columns").alias("position", "column_name"))
        .withColumn("column_no", F.col("position") + 1)
        .select("layer", "table_name", "column_name", "column_no", "row_count")
    )


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the event log, partitioned by date and sorted within files, and read it back."""
    table = _create_working_copy(spark, folder, schema.STAGED_EVENTS)
    return maintenance.with_stored_period(table).select(
        F.col("bucket_start").alias("event_date"), *schema.EVENTS.columns
    )


def drop_partitions(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2022, 10, 17),
    last_day: date = date(2022, 10, 24),
) -> DataFrame:
    """Return daily staging totals after dropping a date range twice; the second drop is a no-op."""
    table = _create_working_copy(spark, folder, schema.STAGED_EVENTS)
    maintenance.drop_partitions(table, first_day, last_day)
    maintenance.drop_partitions(table, first_day, last_day)
    return (
        table.read()
        .groupBy(date_of("transaction_dt").alias("event_date"))
        .agg(*_volume_aggs())
    )


def compact_by_age(
    spark: SparkSession, folder: str, as_of: date = CATCH_UP.last_day
) -> DataFrame:
    """Compact old status fact partitions into months and years, and return per-partition totals."""
    table = _create_working_copy(spark, folder, schema.FACTS)
    maintenance.compact_by_age(table, as_of)
    return (
        maintenance.with_stored_period(table)
        .groupBy("bucket_start", "grain")
        .agg(
            F.count_distinct(date_of("transaction_dt")).alias("day_count"),
            *_volume_aggs()
        )
    )


def _create_working_copy(spark: SparkSession, folder: str, spec: TableSpec) -> Table:
    return Warehouse.working_copy(Snapshot(spark, folder), spec).table(spec)


def _volume_aggs() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        money.total(money.to_decimal("amount")).alias("amount_sum"),
    ]
