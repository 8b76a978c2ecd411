"""Approximate queries that run on a snapshot or a live warehouse."""

from pyspark.sql import DataFrame, SparkSession

from paymart import schema
from paymart.sketches import activity, membership
from paymart.sources.snapshot import open_tables, read_events
from paymart.storage.scratch import new_scratch_location
from paymart.storage.table import Table


def approx_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct senders and operations per day, week and month from stored sketches."""
    sketch_table = Table(
        spark, activity.DAILY_ACTIVITY, new_scratch_location(spark, "sketches")
    )
    sketch_table.append(
        activity.build_daily_activity_sketches(read_events(spark, folder)), gather=False
    )
    return activity.estimate_activity(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payment amount quantiles per currency and transaction type, for setting limits."""
    return activity.estimate_amount_quantiles(read_events(spark, folder))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that dominate event traffic, as sender or as receiver."""
    return activity.find_heavy_hitters(read_events(spark, folder))


def approx_known_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Flag incoming operations that may already be stored; false means definitely new."""
    filter_table = Table(
        spark,
        membership.KNOWN_OPERATIONS,
        new_scratch_location(spark, "known-operations"),
    )
    membership.write_operations_bloom_filter(
        filter_table, open_tables(spark, folder).read(schema.TRANSACTIONS)
    )
    return membership.probe_operations_bloom_filter(
        filter_table, read_events(spark, folder)
    )
