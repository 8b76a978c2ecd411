"""Entry points for running each data quality check on a snapshot or a live warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paymart import schema
from paymart.periods import CUTOVER
from paymart.plans.turnover import RateMatch
from paymart.quality import source, warehouse
from paymart.sources.snapshot import open_tables, read_events, read_facts
from paymart.storage.scratch import new_scratch_location
from paymart.storage.table import Table


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the source rows that would fail an extract, listing their null fields."""
    quarantine = Table(
        spark, source.INCOMPLETE_EVENTS, new_scratch_location(spark, "quarantine")
    )
    source.validate_transactions(read_events(spark, folder), quarantine)
    return quarantine.read()


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column by day to show when and where nulls occur."""
    return source.profile_completeness(read_events(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys with conflicting source rows, which can fail a daily load."""
    return source.find_key_conflicts(read_events(spark, folder))


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source strings that exceed the detail tables' length limits."""
    return source.find_oversized_values(read_events(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return country, status and type spellings that would create duplicate dimension members."""
    return source.find_label_variants(read_events(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows that reference a missing dimension member."""
    return warehouse.find_broken_foreign_keys(open_tables(spark, folder))


def unused_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension members that no stored row references."""
    return warehouse.find_unused_members(open_tables(spark, folder))


def load_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact count and ingestion lag of each load."""
    return warehouse.compute_load_freshness(read_facts(spark, folder))


def dropped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows that the detail load would accept or drop, by day and reason."""
    transactions_df = open_tables(spark, folder).read(schema.TRANSACTIONS)
    return warehouse.count_event_outcomes(read_events(spark, folder), transactions_df)


def late_event_days(
    spark: SparkSession, folder: str, loaded_until: date = CUTOVER
) -> DataFrame:
    """Report late-arriving events and corrections for days that are already loaded."""
    events_df = read_events(spark, folder)
    tables = open_tables(spark, folder)
    return warehouse.late_event_days(events_df, tables, loaded_until).drop(
        "queued_events"
    )


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the published mart against metrics recomputed from the stored facts."""
    return warehouse.reconcile_mart(open_tables(spark, folder), RateMatch.WINDOW)
