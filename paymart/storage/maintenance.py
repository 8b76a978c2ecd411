"""Table maintenance: dropping partitions, compacting old ones, and finding orphaned folders."""

from collections import Counter
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.times import days_between
from paymart.session import run_concurrently
from paymart.storage.key_index import unused_parts
from paymart.storage.manifest import (
    PERIOD_LENGTHS,
    NULL_DATE_PARTITION,
    Manifest,
    Partition,
    get_partition_days,
)
from paymart.storage.swaps import finish_swap, given_away
from paymart.storage.table import Table
from paymart.storage.warehouse import Warehouse

# Age in calendar months at which days compact into months, and in years for months into years.
MONTHS_APART, YEARS_APART = 3, 2
DROPPED_DAYS_METADATA_KEY = "dropped days"


def drop_partitions(table: Table, first_day: date, last_day: date) -> None:
    """Drop an inclusive date range. Other days are not rewritten; missing days are ignored."""
    days = days_between(first_day, last_day)
    base_manifest = table.isolate(days)
    if partitions_to_drop := base_manifest.covering(days):
        dropped_days = get_dropped_days(base_manifest).union(
            get_partition_days(partitions_to_drop)
        )
        table.publish(
            base_manifest,
            remove=partitions_to_drop,
            notes={DROPPED_DAYS_METADATA_KEY: sorted(map(str, dropped_days))},
        )


def get_dropped_days(manifest: Manifest) -> set[date]:
    """Return the days dropped from a table, so that jobs can detect which need reloading."""
    return set(
        map(date.fromisoformat, manifest.notes.get(DROPPED_DAYS_METADATA_KEY, []))
    )


def get_age_group(period: str, as_of: date, months: int, years: int) -> str:
    """Return the year or month that a period compacts into, or the period itself if it is recent.

    `months` and `years` are the age thresholds, in calendar months and years.
    """
    year = period[: PERIOD_LENGTHS["year"]]
    month = period[: PERIOD_LENGTHS["month"]]
    age_years = as_of.year - int(year)
    if period == year or age_years >= years:
        return year
    return month if 12 * age_years + as_of.month - int(month[-2:]) >= months else period


def compact_by_age(
    table: Table, as_of: date, months: int = MONTHS_APART, years: int = YEARS_APART
) -> list[str]:
    """Compact to one folder per year, month or day depending on age; return the rewritten periods.

    Periods that are already compacted are skipped, so the operation is idempotent.
    """
    base_manifest = table.manifest()
    age_groups = _assign_age_groups(base_manifest.partitions, as_of, months, years)
    folder_counts = Counter(age_groups.values())
    to_compact = {
        partition: group
        for partition, group in age_groups.items()
        if partition.period != group or folder_counts[group] > 1
    }
    if to_compact:
        table.regroup(base_manifest, to_compact)
    return sorted(set(to_compact.values()))


def regroup_by_age(table: Table, as_of: date) -> None:
    """Roll up aged partitions, including late appends to old days, into their month or year.

    Unlike `compact_by_age`, this does not rewrite data already in the target period.
    """
    base_manifest = table.manifest()
    age_groups = _assign_age_groups(
        base_manifest.partitions, as_of, MONTHS_APART, YEARS_APART
    )
    if to_regroup := {
        partition: group
        for partition, group in age_groups.items()
        if partition.period != group
    }:
        table.regroup(base_manifest, to_regroup)
        table.merge_small_folders()


def run_maintenance(warehouse: Warehouse, as_of: date | None) -> None:
    """Run end-of-job maintenance, regrouping every layer's tables by age if `as_of` is given.

    Also completes any catalog update left unfinished by an interrupted job.
    """

    def maintain_table(table: Table) -> None:
        if as_of:
            regroup_by_age(table, as_of)
        table.update_catalog()

    if as_of:
        finish_swap(warehouse.table(schema.MART), warehouse.table(schema.MART_SHADOW))
    specs = [
        spec
        for layer in (*schema.LAYERS.values(), schema.ERROR_TABLES)
        for spec in layer
    ]
    run_concurrently(
        warehouse.spark,
        [partial(maintain_table, warehouse.table(spec)) for spec in specs],
    )


def regroup_written_tables(warehouse: Warehouse, today: date) -> None:
    """After a micro-batch, regroup each written table as of its latest day, capped at `today`."""
    for table in warehouse.written_tables():
        if days := table.days():
            regroup_by_age(table, min(days[-1], today))


def with_stored_period(table: Table) -> DataFrame:
    """Read the table, adding the `grain` and `bucket_start` of each row's storage partition."""
    period = F.substring_index(F.substring_index(F.input_file_name(), "=", -1), "/", 1)
    grain_cases = [
        F.when(F.length("period") == length, grain)
        for grain, length in PERIOD_LENGTHS.items()
    ]
    return (
        table.read()
        .withColumn("period", period)
        .withColumn("grain", F.coalesce(*grain_cases))
        .withColumn("bucket_start", F.col("period").try_cast("date"))
        .drop("period")
    )


def find_orphaned_folders(warehouse: Warehouse) -> list[str]:
    """Return the data folders that neither a table nor the catalog references.

    These come from obsolete partitions and interrupted writes, and no job deletes them. They are
    safe to delete once no job is writing and all reads started before the last commit have ended.
    """
    tables = warehouse.stored_tables()
    # Partitions that an interrupted swap has detached but not yet reattached are still in use.
    referenced_partitions = [
        (*table.manifest().partitions, *table.shown_partitions(), *given_away(table))
        for table in tables
    ]
    referenced_paths = {
        partition.path
        for partitions in referenced_partitions
        for partition in partitions
    }
    written_paths = {folder for table in tables for folder in table.written_folders()}
    return sorted(
        written_paths.difference(referenced_paths).union(*map(unused_parts, tables))
    )


def _assign_age_groups(
    partitions: Iterable[Partition], as_of: date, months: int, years: int
) -> dict[Partition, str]:
    dated_partitions = [
        partition for partition in partitions if partition.period != NULL_DATE_PARTITION
    ]
    return {
        partition: get_age_group(partition.period, as_of, months, years)
        for partition in dated_partitions
    }
