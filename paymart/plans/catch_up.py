"""Strict loads across all three layers: date range backfills and reloads of late-arriving events."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from paymart import schema
from paymart.functions.keys import content_digest
from paymart.operators.insert_only import Audit, TableLoadResult
from paymart.operators.runs import DailyRuns, RunOutcome
from paymart.plans.detail import backfill_detail, with_input_fingerprint
from paymart.plans.mart import publish_days
from paymart.plans.staging import StagingRun, stage_transactions
from paymart.plans.turnover import RateMatch, global_metrics
from paymart.quality.warehouse import late_event_days
from paymart.storage.maintenance import run_maintenance
from paymart.storage.warehouse import Warehouse

LOG_SCHEMA = (
    "load_day date, layer string, table_name string, outcome string, reason string, "
    "rows_written bigint"
)
# Post-reload fingerprint of each day that still has late events; null until the reload completes.
RELOADED_DAYS_METADATA_KEY = "reloaded days"


class StepResult(NamedTuple):
    """Outcome of one day's run for one table. `reason` explains a failure."""

    load_day: date
    layer: str
    table_name: str
    outcome: RunOutcome
    reason: str | None = None


@dataclass(frozen=True)
class CatchUpResult:
    """Per-layer results of a backfill."""

    staging: list[StagingRun]
    detail: list[TableLoadResult]
    published: list[date]

    @property
    def has_failures(self) -> bool:
        return any(step.outcome is RunOutcome.FAILED for step in self.steps())

    def steps(self) -> Iterator[StepResult]:
        """Yield each day's steps in the order that sequential daily runs would execute them."""
        for run in self.staging:
            day = run.load_day
            failed = run.outcome is RunOutcome.FAILED
            staging_error = (
                f"{run.rows_invalid} rows have a null field" if failed else None
            )
            yield StepResult(
                day, "staging", schema.STAGED_EVENTS.name, run.outcome, staging_error
            )
            for load in self.detail:
                detail_error = load.failures.get(day)
                yield StepResult(
                    day, "detail", load.table_name, load.outcome(day), detail_error
                )
            mart_outcome = (
                RunOutcome.LOADED if day in self.published else RunOutcome.SKIPPED
            )
            yield StepResult(day, "mart", schema.MART.name, mart_outcome)

    def log(self, warehouse: Warehouse) -> DataFrame:
        """Return one row per step. `rows_written` includes the day's writes before a restart."""
        mart_counts_df = (
            warehouse.read(schema.MART, self.published).groupBy("date_update").count()
        )
        row_counts = {
            schema.STAGED_EVENTS.name: {
                run.load_day: run.rows_staged for run in self.staging
            },
            **{load.table_name: load.rows_by_day for load in self.detail},
            schema.MART.name: dict(mart_counts_df.collect()),
        }
        steps = list(self.steps())
        columns = {
            name: [getattr(step, name) for step in steps] for name in StepResult._fields
        }
        columns["rows_written"] = [
            row_counts[step.table_name].get(step.load_day, 0) for step in steps
        ]
        return warehouse.spark.createDataFrame(pa.table(columns), LOG_SCHEMA)


def backfill_all_layers(
    warehouse: Warehouse,
    source_df: DataFrame,
    runs: DailyRuns,
    rate_match: RateMatch,
    audit: Audit | None = None,
    restage: bool = False,
    skip_days: Collection[date] = (),
    as_of: date | None = None,
) -> CatchUpResult:
    """Stage, load and publish each day, producing the same result as sequential daily runs.

    Rates must already be staged. A day stops at its first failure and keeps its existing mart rows;
    later days still proceed. After an interruption, or after fixing a day's null fields in the
    source, rerun with the same range: completed work is not duplicated. `restage` is passed to
    `stage_transactions`. With `as_of`, a final maintenance step groups the warehouse data by age.
    """
    staging_runs = stage_transactions(warehouse, source_df, runs, restage, skip_days)
    excluded_days = {
        *skip_days,
        *(run.load_day for run in staging_runs if run.outcome is RunOutcome.FAILED),
    }
    runs = with_input_fingerprint(runs, warehouse)
    detail_loads = backfill_detail(warehouse, runs, audit=audit, skip=excluded_days)
    excluded_days = excluded_days.union(*(load.failures for load in detail_loads))
    loaded_days = [day for day in runs.days if day not in excluded_days]
    if loaded_days:
        publish_days(
            warehouse,
            global_metrics(warehouse, rate_match, loaded_days, runs=runs),
            loaded_days,
        )
    run_maintenance(warehouse, as_of)
    return CatchUpResult(staging_runs, detail_loads, loaded_days)


def reload_late_days(
    warehouse: Warehouse,
    source_df: DataFrame,
    loaded_until: date,
    rate_match: RateMatch,
    audit: Audit | None = None,
    as_of: date | None = None,
) -> CatchUpResult:
    """Rerun all layers for previously loaded days that have late-arriving events.

    These days are found by comparing the source, up to 00:00 on `loaded_until`, with the facts.
    A day remains late if its reload fails or it has an event whose operation was not queued. It is
    not retried until its source rows change or more of its late events become loadable.
    """
    staging_table = warehouse.table(schema.STAGED_EVENTS).ensure()
    previous_states = staging_table.manifest().notes.get(RELOADED_DAYS_METADATA_KEY, {})
    current_states = _fingerprint_late_days(warehouse, source_df, loaded_until)
    pending_days = {
        day
        for day, state in current_states.items()
        if previous_states.get(day) != state
    }
    pending_days |= {day for day, state in previous_states.items() if state is None}
    if not pending_days:
        return CatchUpResult([], [], [])
    staging_table.publish(
        staging_table.manifest(),
        notes={
            RELOADED_DAYS_METADATA_KEY: previous_states | dict.fromkeys(pending_days)
        },
    )
    reload_days = set(map(date.fromisoformat, pending_days))
    runs = DailyRuns(min(reload_days), max(reload_days))
    skip_days = set(runs.days) - reload_days
    result = backfill_all_layers(
        warehouse, source_df, runs, rate_match, audit, True, skip_days, as_of
    )
    current_states = _fingerprint_late_days(warehouse, source_df, loaded_until)
    updated_states = {
        day: state for day, state in previous_states.items() if day not in pending_days
    }
    updated_states |= {
        day: state for day, state in current_states.items() if day in pending_days
    }
    staging_table.publish(
        staging_table.manifest(), notes={RELOADED_DAYS_METADATA_KEY: updated_states}
    )
    return result


def _fingerprint_late_days(
    warehouse: Warehouse, source_df: DataFrame, loaded_until: date
) -> dict[str, str]:
    """Return a fingerprint per day with late events. It changes whenever a retry could load more."""
    late_days = (
        late_event_days(source_df, warehouse, loaded_until)
        .where("needs_rerun")
        .collect()
    )
    loadable_counts = {
        row.event_date: row.queued_events
        for row in late_days
        if row.event_date < loaded_until
    }
    if not loadable_counts:
        return {}
    extracts_df = DailyRuns(min(loadable_counts), max(loadable_counts)).assign(
        source_df, "transaction_dt", loadable_counts
    )
    digests_df = extracts_df.groupBy("load_day").agg(
        content_digest(*schema.EVENTS.columns)
    )
    return {
        str(day): f"{digest} {loadable_counts[day]}"
        for day, digest in digests_df.collect()
    }
