"""Build the whole warehouse from raw data in one run, quarantining invalid rows instead of failing."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.events import has_valid_accounts
from paymart.operators.insert_only import Audit
from paymart.plans.detail import Intake, load_clean_rows
from paymart.plans.mart import publish_days
from paymart.plans.staging import stage_or_quarantine
from paymart.plans.turnover import RateMatch, global_metrics
from paymart.session import run_concurrently
from paymart.storage.maintenance import run_maintenance
from paymart.storage.manifest import IdempotencyToken
from paymart.storage.warehouse import Warehouse

REBUILD_TOKEN = IdempotencyToken("rebuild")


def rejection_reason() -> Column:
    """Return the reason an event cannot be loaded into the detail layer, or null if it is valid."""
    invalid_account_reason = F.when(
        ~has_valid_accounts(), "an account number is below 1"
    )
    return F.coalesce(schema.LOADABLE_EVENTS.violation(), invalid_account_reason)


def source_to_mart(
    warehouse: Warehouse,
    events: DataFrame,
    quotes: DataFrame,
    rule: RateMatch,
    audit: Audit | None = None,
    as_of: date | None = None,
) -> None:
    """Populate an empty warehouse: load staging, then detail, then publish the mart.

    Every table write is idempotent, so calling this again resumes an interrupted run. If `as_of`
    is set, partitions are then regrouped by age.
    """
    warehouse.ensure_tables()
    _stage_sources(warehouse, events, quotes)
    batch = Intake(
        warehouse.read(schema.STAGED_EVENTS), warehouse.read(schema.STAGED_QUOTES)
    )
    load_clean_rows(warehouse, batch, audit or Audit(), REBUILD_TOKEN)
    publish_days(
        warehouse, global_metrics(warehouse, rule), warehouse.table(schema.FACTS).days()
    )
    run_maintenance(warehouse, as_of)


def _stage_sources(warehouse: Warehouse, events: DataFrame, quotes: DataFrame) -> None:
    events = events.withColumn("reason", rejection_reason())
    quotes = quotes.withColumn("reason", schema.QUOTES.violation())
    feeds = [
        (schema.STAGED_EVENTS, schema.QUARANTINED_EVENTS, events),
        (schema.STAGED_QUOTES, schema.QUARANTINED_QUOTES, quotes),
    ]
    tasks = [
        partial(
            stage_or_quarantine,
            warehouse.table(staging_spec),
            warehouse.table(quarantine_spec),
            df,
            [REBUILD_TOKEN],
        )
        for staging_spec, quarantine_spec, df in feeds
        if not warehouse.table(staging_spec).manifest().has(REBUILD_TOKEN)
    ]
    run_concurrently(warehouse.spark, tasks)
