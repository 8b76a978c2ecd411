"""Staging layer: ingest source events and CSV files, quarantining or rejecting invalid input."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.events import all_not_null
from paymart.functions.times import date_of
from paymart.operators.runs import DailyRuns, RunOutcome
from paymart.sources import csv_lines, text_files
from paymart.storage.maintenance import (
    DROPPED_DAYS_METADATA_KEY,
    get_dropped_days,
    run_maintenance,
)
from paymart.storage.manifest import NULL_DATE_PARTITION, Partition, IdempotencyToken
from paymart.storage.scratch import ScratchSpace
from paymart.storage.spec import Field, TableSpec
from paymart.storage.table import Table
from paymart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Partition directory that holds the quarantined rows of a staging write.
QUARANTINE_FOLDER = "quarantine"


@dataclass(frozen=True)
class StagingRun:
    """Run log entry for one load day."""

    load_day: date
    outcome: RunOutcome
    rows_extracted: int
    rows_invalid: int
    rows_rejected: int
    rows_staged: int


@dataclass(frozen=True)
class LineCounts:
    """Accepted and rejected line counts for a bulk load."""

    accepted: int
    rejected: int


@dataclass(frozen=True)
class Feed:
    """CSV feed definition: its schema, staging table and reject table."""

    layout: Sequence[Field]
    staged: TableSpec
    rejected: TableSpec


EVENT_FEED = Feed(
    csv_lines.EVENT_LAYOUT, schema.STAGED_EVENTS, schema.REJECTED_EVENT_LINES
)
QUOTE_FEED = Feed(
    csv_lines.QUOTE_LAYOUT, schema.STAGED_QUOTES, schema.REJECTED_QUOTE_LINES
)


def build_run_log(source_df: DataFrame, runs: DailyRuns) -> DataFrame:
    """Return each run's row counts and outcome: skipped if empty, failed on any null, else loaded."""
    counts_df = (
        runs.assign(source_df, "transaction_dt")
        .groupBy("load_day")
        .agg(
            F.count("*").alias("rows_extracted"),
            F.count_if(~all_not_null(schema.EVENTS.columns)).alias("rows_invalid"),
            F.count(schema.STAGED_EVENTS.violation()).alias("too_wide"),
        )
    )
    extracted, invalid, oversized = map(
        F.col, ("rows_extracted", "rows_invalid", "too_wide")
    )
    outcome = (
        F.when(extracted == 0, RunOutcome.SKIPPED.value)
        .when(invalid > 0, RunOutcome.FAILED.value)
        .otherwise(RunOutcome.LOADED.value)
    )
    return (
        runs.calendar(source_df.sparkSession)
        .join(counts_df, "load_day", "left")
        .fillna(0)
        .select(
            "load_day",
            outcome.alias("outcome"),
            extracted,
            invalid,
            F.when(invalid == 0, oversized).otherwise(0).alias("rows_rejected"),
            F.when(invalid == 0, extracted - oversized)
            .otherwise(0)
            .alias("rows_staged"),
        )
    )


def stage_transactions(
    warehouse: Warehouse,
    source_df: DataFrame,
    runs: DailyRuns,
    force: bool = False,
    skip_days: Collection[date] = (),
    as_of: date | None = None,
) -> list[StagingRun]:
    """Validate each run's extract as a batch, then append the valid extracts in a single write.

    Rows that exceed the staging length limits are quarantined, and empty strings become null.

    Days that are already staged and have not been dropped are not reloaded and report their
    original counts, so a range is safe to retry after a failure or interruption. Set `force` to
    re-extract those days and pick up late-arriving rows; the detail load ignores the duplicates.
    Days in `skip_days` are neither run nor reported. If `as_of` is set, this job,
    `load_transactions_csv` and `stage_rates` also regroup the warehouse's partitions by age.
    """
    staging = warehouse.table(schema.STAGED_EVENTS).ensure()
    quarantine = warehouse.table(schema.QUARANTINED_EVENTS).ensure()
    prior_metadata = staging.manifest().notes
    dropped_days = get_dropped_days(staging.manifest())
    run_log, tokens, metadata = [], {}, {}
    for row in sorted(
        row
        for row in build_run_log(source_df, runs).collect()
        if row.load_day not in skip_days
    ):
        run = StagingRun(**row.asDict() | {"outcome": RunOutcome(row.outcome)})
        writer_id = f"run of {run.load_day} over {runs.window_days} days"
        if (
            writer_id in prior_metadata
            and run.load_day not in dropped_days
            and not force
        ):
            run = _reconcile_staged_run(
                run, prior_metadata.get(f"counts of {writer_id}", astuple(run)[2:])
            )
        elif run.outcome is RunOutcome.LOADED:
            tokens[run.load_day] = IdempotencyToken(
                writer_id, prior_metadata.get(writer_id, -1) + 1
            )
            metadata[f"counts of {writer_id}"] = astuple(run)[2:]
        log.log(
            logging.WARNING if run.outcome is RunOutcome.FAILED else logging.INFO,
            "%s",
            run,
        )
        run_log.append(run)

    if tokens:
        reason = schema.STAGED_EVENTS.violation().alias("reason")
        is_valid = F.col("reason").isNull()
        batch_df = runs.assign(
            source_df.select(*schema.EVENTS.columns, reason), "transaction_dt", tokens
        )
        quarantine_manifest = quarantine.manifest()
        pending_days = [
            day for day, token in tokens.items() if not quarantine_manifest.has(token)
        ]
        batch_df = batch_df.where(
            is_valid | F.col("load_day").isin(pending_days)
        ).withColumns(_empty_text_as_null(is_valid))
        metadata[DROPPED_DAYS_METADATA_KEY] = sorted(
            map(str, dropped_days - tokens.keys())
        )
        stage_or_quarantine(staging, quarantine, batch_df, tokens.values(), metadata)
    run_maintenance(warehouse, as_of)
    return run_log


def load_transactions_csv(
    warehouse: Warehouse, folder: str, as_of: date | None = None
) -> LineCounts:
    """Bulk-load a folder of event extracts, rejecting malformed lines without failing the load."""
    return _stage_files(warehouse, EVENT_FEED, folder, as_of)


def stage_rates(
    warehouse: Warehouse, location: str, as_of: date | None = None
) -> LineCounts:
    """Append the valid lines of a rate history file without deduplicating against staging."""
    return _stage_files(warehouse, QUOTE_FEED, location, as_of)


def stage_or_quarantine(
    staging: Table,
    quarantine: Table,
    rows: DataFrame,
    stamps: Collection[IdempotencyToken],
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Append rows with a non-null `reason` to the quarantine table and the rest to staging.

    Both tables share a single write, so the source is scanned once. The quarantine table is
    committed first; that commit is skipped if it already has all the idempotency tokens.
    """
    reason_field = quarantine.spec.field("reason")
    spec = staging.spec
    combined_spec = replace(spec, bookkeeping=(*spec.bookkeeping, reason_field))
    partition_date = date_of(spec.dated_by).cast("string")
    partition_key = F.when(F.col("reason").isNull(), partition_date).otherwise(
        QUARANTINE_FOLDER
    )
    staging_manifest = staging.manifest()
    quarantine_manifest = quarantine.manifest()
    partitions = (
        Table(staging.spark, combined_spec, staging.location)
        .write_aside(rows, partition_key)
        .partitions
    )
    if not all(map(quarantine_manifest.has, stamps)):
        quarantine_partitions = [
            Partition(NULL_DATE_PARTITION, path)
            for period, path in partitions
            if period == QUARANTINE_FOLDER
        ]
        quarantine.extend(quarantine_manifest, quarantine_partitions, stamps)
    staging_partitions = [
        partition for partition in partitions if partition.period != QUARANTINE_FOLDER
    ]
    staging.extend(staging_manifest, staging_partitions, stamps, notes)


def stage_lines(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, stamp: IdempotencyToken
) -> LineCounts:
    """Parse the lines once, appending valid ones to staging and the rest to the reject table."""
    staging = warehouse.table(feed.staged)
    rejects = warehouse.table(feed.rejected)
    is_valid = F.col("reason").isNull()
    parsed_df = csv_lines.parse_lines(text_files.with_positions(lines), feed.layout)
    parsed_df = parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
    with ScratchSpace(warehouse.spark) as scratch:
        materialized = scratch.save(
            parsed_df, accepted=F.count_if(is_valid), rejected=F.count_if(~is_valid)
        )
        rejects.append(
            text_files.with_line_numbers(materialized.rows, ~is_valid), stamp
        )
        staging.append(materialized.rows.where(is_valid), stamp)
    counts = LineCounts(**materialized.figures)
    log.info("%s: %s", staging.spec.name, counts)
    return counts


def reject_lines(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> int:
    """Validate numbered lines and write only the reject table, to preview a load's rejections."""
    malformed_df = csv_lines.parse_lines(lines, feed.layout).dropna(subset="reason")
    return warehouse.table(feed.rejected).append(malformed_df)


def reprocess_rejects(
    warehouse: Warehouse,
    feed: Feed,
    repair: Callable[[Column], Column] = csv_lines.mended,
) -> LineCounts:
    """Stage the rejected lines that are valid after `repair`. The rest stay rejected, unchanged."""
    staging = warehouse.table(feed.staged)
    rejects = warehouse.table(feed.rejected)
    # The version advances only once the repaired lines are removed, so a retry cannot restage them.
    token = IdempotencyToken(
        f"mended {feed.rejected.name}", rejects.manifest().rows_version
    )
    lines_df = rejects.read().select(
        "file_name",
        repair(F.col("raw_line")).alias("raw_line"),
        F.struct("*").alias("rejected"),
    )
    parsed_df = csv_lines.parse_lines(lines_df, feed.layout)
    is_valid = F.col("reason").isNull()
    accepted_count = staging.append(parsed_df.where(is_valid), token)
    counts = LineCounts(
        accepted_count, rejects.replace(parsed_df.where(~is_valid).select("rejected.*"))
    )
    log.info("%s: %s", feed.rejected.name, counts)
    return counts


def _stage_files(
    warehouse: Warehouse, feed: Feed, location: str, as_of: date | None
) -> LineCounts:
    # The token advances only once the valid lines are committed, so a retry cannot duplicate rejects.
    writer_id = f"lines of {location}"
    token = IdempotencyToken(
        writer_id, warehouse.table(feed.staged).manifest().notes.get(writer_id, -1) + 1
    )
    counts = stage_lines(
        warehouse, feed, text_files.read_lines(warehouse.spark, location), token
    )
    run_maintenance(warehouse, as_of)
    return counts


def _reconcile_staged_run(run: StagingRun, counts: Sequence[int]) -> StagingRun:
    """Return a staged day's original log entry, warning if the extract's row count has changed."""
    staged_run = StagingRun(run.load_day, RunOutcome.LOADED, *counts)
    if run.rows_extracted != staged_run.rows_extracted:
        message = "the extract of %s now has %d rows, but had %d when it was staged"
        log.warning(
            message, run.load_day, run.rows_extracted, staged_run.rows_extracted
        )
    return staged_run


def _empty_text_as_null(condition: Column) -> dict[str, Column]:
    string_columns = [
        field.name for field in schema.EVENTS.fields if field.type == schema.TEXT
    ]
    return {
        name: F.when(~condition | (F.col(name) != ""), F.col(name))
        for name in string_columns
    }
