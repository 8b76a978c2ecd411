"""Roll back detail loads made after a cutoff timestamp so that a bad load can be rerun."""

import logging
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.times import date_of, load_window_dates
from paymart.operators.insert_only import ROW_COUNTS_METADATA_KEY
from paymart.plans.detail import STAGES
from paymart.plans.mart import publish_days
from paymart.plans.turnover import RateMatch, global_metrics
from paymart.session import run_concurrently
from paymart.storage.scratch import ScratchSpace
from paymart.storage.spec import TableSpec
from paymart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

STALE_DAYS_METADATA_KEY = "days awaiting a rollback"


def roll_back_loads(
    warehouse: Warehouse, cutoff: datetime, rule: RateMatch
) -> list[date]:
    """Delete detail rows loaded strictly after `cutoff` and return the rebuilt mart days.

    Facts are deleted first, and dimension rows that are still referenced are kept. Affected mart
    days are recorded in the manifest before any delete, so a rerun resumes an interrupted rollback.
    Days with no deleted rows are not rewritten.
    """
    is_recent = F.col("load_dt") > F.lit(cutoff.isoformat()).cast(schema.TIME)
    mart = warehouse.table(schema.MART).ensure()
    pending_days = set(
        map(date.fromisoformat, mart.manifest().notes.get(STALE_DAYS_METADATA_KEY, []))
    )
    days = sorted(pending_days | _find_affected_days(warehouse, is_recent))
    if days:
        mart.publish(
            mart.manifest(), notes={STALE_DAYS_METADATA_KEY: list(map(str, days))}
        )
    for stage in reversed(STAGES):
        run_concurrently(
            warehouse.spark,
            [
                partial(_delete_recent_rows, warehouse, spec, is_recent)
                for spec in stage
            ],
        )
    if days:
        publish_days(warehouse, global_metrics(warehouse, rule, days), days)
        mart.publish(mart.manifest(), notes={STALE_DAYS_METADATA_KEY: []})
    return days


def _find_affected_days(warehouse: Warehouse, recent: Column) -> set[date]:
    """Return the days that have a recently loaded fact, or a recently loaded rate in their window."""
    facts, rates = (
        warehouse.read(spec).where(recent) for spec in (schema.FACTS, schema.RATES)
    )
    rate_days_df = rates.select(F.explode(load_window_dates("update_dt")))
    days_df = facts.select(date_of("transaction_dt")).union(rate_days_df)
    return {day for (day,) in days_df.distinct().collect()}


def _delete_recent_rows(warehouse: Warehouse, spec: TableSpec, recent: Column) -> None:
    table = warehouse.table(spec)
    references = [
        warehouse.read(child).select(F.explode(F.array(*fk_columns)).alias(spec.id))
        for child in schema.DETAIL_TABLES
        if (fk_columns := [fk.column for fk in child.foreign_keys if fk.parent == spec])
    ]
    to_delete = table.read().where(recent).select(spec.id, spec.dated_by or "load_dt")
    if references:
        to_delete = to_delete.join(
            reduce(DataFrame.union, references).distinct(), spec.id, "left_anti"
        )
    with ScratchSpace(warehouse.spark) as scratch:
        to_delete = scratch.save(to_delete)
        if to_delete.count:
            days = table.days_of(to_delete.rows) if spec.dated_by else None
            df = table.read(days)
            retained_df = (
                df.join(to_delete.rows, spec.id, "left_anti")
                if references
                else df.where(~recent)
            )
            table.replace(retained_df, days, notes={ROW_COUNTS_METADATA_KEY: {}})
    log.info("%s: %d rows removed", spec.name, to_delete.count)
