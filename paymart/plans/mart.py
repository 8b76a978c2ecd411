"""Publish the daily mart: build partitions in the shadow table, validate them and swap them in."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.times import days_between
from paymart.plans.turnover import RateMatch, global_metrics
from paymart.storage.maintenance import run_maintenance
from paymart.storage.swaps import finish_swap, swap_days, undo_swap
from paymart.storage.warehouse import TableSource, Warehouse

log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def refresh_mart(
    warehouse: Warehouse,
    day: date,
    rule: RateMatch,
    detail: TableSource | None = None,
    as_of: date | None = None,
) -> None:
    """Rebuild one day of the mart from `detail`, which defaults to the warehouse's detail layer."""
    backfill_mart(warehouse, day, day, rule, detail, as_of)


def backfill_mart(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    rule: RateMatch,
    detail: TableSource | None = None,
    as_of: date | None = None,
) -> None:
    """Rebuild a date range in a single aggregation. Days with no completed payments are cleared.

    If `as_of` is set, partitions are then regrouped by age.
    """
    days = days_between(first_day, last_day)
    publish_days(warehouse, global_metrics(detail or warehouse, rule, days), days)
    run_maintenance(warehouse, as_of)


def repair_interrupted_refreshes(
    warehouse: Warehouse, rule: RateMatch, detail: TableSource | None = None
) -> list[date]:
    """Rebuild and return the days that still have a placeholder row in the live mart.

    These jobs never write placeholders, but a mart restored from elsewhere may contain them.
    """
    live_df = warehouse.read(schema.MART)
    placeholder_df = live_df.where(
        F.col("currency_from") == schema.PLACEHOLDER_CURRENCY
    )
    days = sorted(placeholder_df.agg(F.collect_set("date_update")).first()[0])
    if days:
        publish_days(warehouse, global_metrics(detail or warehouse, rule, days), days)
    log.info("repaired days: %s", ", ".join(map(str, days)) or "none")
    return days


def roll_back(warehouse: Warehouse) -> list[date]:
    """Restore the rows replaced by the latest publish and return the affected days."""
    days = undo_swap(warehouse.table(schema.MART), warehouse.table(schema.MART_SHADOW))
    log.info("%s: rolled back %d days", schema.MART.name, len(days))
    return days


def publish_days(warehouse: Warehouse, df: DataFrame, days: Sequence[date]) -> None:
    """Atomically replace `days` in the live mart with `df`, moving old rows to the shadow table.

    The live mart is not modified until the swap, so an earlier failure causes no data loss.
    """
    live_table = warehouse.table(schema.MART).ensure()
    shadow_table = warehouse.table(schema.MART_SHADOW).ensure()
    finish_swap(live_table, shadow_table)
    row_count = shadow_table.replace(df, days)
    _validate_constraints(shadow_table.read(days))
    swap_days(live_table, shadow_table, days)
    log.info(
        "%s: published %d rows for %d days", live_table.spec.name, row_count, len(days)
    )


def _validate_constraints(df: DataFrame) -> None:
    duplicate_key_error = F.when(F.count("*") > 1, "the key is not unique")
    checks_df = df.groupBy(*schema.MART.key).agg(
        F.coalesce(F.min(schema.MART.violation()), duplicate_key_error).alias("fault")
    )
    if violation := checks_df.where(F.col("fault").isNotNull()).first():
        raise ConstraintError(f"{schema.MART.name} was not published: {violation}")
