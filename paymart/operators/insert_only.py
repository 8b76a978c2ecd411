"""Load insert-only, hash-keyed tables. The first row loaded for a key is never updated."""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.keys import hash_key
from paymart.operators.history import TableHistory
from paymart.operators.ids import with_unique_ids
from paymart.operators.lookup import aggregate_with_dimension_ids
from paymart.operators.runs import DailyRuns, RunOutcome, is_known_on
from paymart.storage.manifest import IdempotencyToken
from paymart.storage.scratch import Checkpoint, ScratchSpace
from paymart.storage.spec import TableSpec
from paymart.storage.table import Table
from paymart.storage.warehouse import TableSource

log = logging.getLogger(__name__)

# Manifest entry with per-run inserted row counts for the latest run range, keyed by its label.
ROW_COUNTS_METADATA_KEY = "rows loaded"


@dataclass(frozen=True)
class Audit:
    """Audit columns added to every new row: the source system and the load timestamp (UTC)."""

    load_src: str = "payments-db"
    load_dt: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    def __post_init__(self):
        if len(self.load_src) > (width := schema.FACTS.field("load_src").width):
            raise ValueError(
                f"the source label {self.load_src!r} is over {width} characters"
            )

    def columns(self) -> dict[str, Column]:
        load_dt = F.lit(self.load_dt.isoformat()).cast(schema.TIME)
        return {"load_dt": load_dt, "load_src": F.lit(self.load_src)}


@dataclass(frozen=True)
class TableLoadResult:
    """Result of loading one table over a run range. `failures` maps each failed day to its reason.

    `rows_added` counts this call only; `rows_by_day` includes rows inserted before a restart.
    """

    table_name: str
    rows_added: int = 0
    loaded: tuple[date, ...] = ()
    failures: dict[date, str] = field(default_factory=dict)
    rows_by_day: dict[date, int] = field(default_factory=dict)

    def outcome(self, day: date) -> RunOutcome:
        if day in self.failures:
            return RunOutcome.FAILED
        return RunOutcome.LOADED if day in self.loaded else RunOutcome.SKIPPED


@dataclass(frozen=True)
class InsertOnlyLoader:
    """Loads source rows into a detail table, resolving their natural keys against `dimensions`.

    Source rows may duplicate each other or existing rows. Rows with no dimension match are dropped.
    A concurrent write to the table fails the load, to avoid inserting duplicate keys.
    """

    table: Table
    dimensions: TableSource
    audit: Audit

    def append_strictly(
        self, source_df: DataFrame, runs: DailyRuns, skip_days: Collection[date] = ()
    ) -> TableLoadResult:
        """Append the rows that sequential daily runs would insert, in one pass and one write.

        `load_day` assigns each row of `source_df` to a run. A run ignores existing keys. It fails
        and inserts nothing if any remaining row violates a constraint or conflicts with another
        row for the same key; later runs still proceed.
        """
        table, spec = self.table.ensure(), self.table.spec
        days = [day for day in runs.days if day not in skip_days]
        if not days:
            return TableLoadResult(spec.name)
        if skip_days:
            source_df = source_df.where(F.col("load_day").isin(days))
        history = lookup_history = TableHistory.for_loading(table, source_df)
        if spec.dated_by in spec.key:
            # The key includes the timestamp, so only the date partitions the runs read can match.
            lookup_history = TableHistory.for_writing(table, runs.days_read)
        base_manifest = table.manifest()
        row_counts = Counter(
            base_manifest.notes.get(ROW_COUNTS_METADATA_KEY, {}).get(runs.label)
        )
        with ScratchSpace(table.spark, compact=True) as scratch:
            deduped_df = self._one_per_key(
                source_df, _attribute_conflict_aggs(spec), runs
            )
            deduped_df = lookup_history.prepared(deduped_df, scratch)
            candidates = _save_candidates(deduped_df, lookup_history, runs, scratch)
            failures = _find_failed_runs(candidates, days)
            loaded_days, rows_added = [day for day in days if day not in failures], 0
            if insert_days := set(loaded_days) & set(
                candidates.figures["days_with_news"]
            ):
                new_df = _select_first_candidates(candidates.rows, loaded_days)
                new_df = new_df.withColumns(
                    {**self.audit.columns(), "load_range": F.lit(runs.label)}
                )
                new_df = with_unique_ids(new_df, history, scratch)
                spans_many_partitions = (
                    self._is_split_by_event_date and len(runs.days_read) > 2
                )
                count_aggs = {
                    str(day): F.count_if(F.col("load_day") == day)
                    for day in insert_days
                }
                written = table.write_aside(
                    new_df, gather=spans_many_partitions, **count_aggs
                )
                row_counts.update(written.figures)
                metadata = {
                    ROW_COUNTS_METADATA_KEY: {runs.label: row_counts},
                    **history.notes_for(written),
                }
                table.extend(base_manifest, written.partitions, notes=metadata)
                rows_added = written.row_count
        for day, reason in failures.items():
            log.warning("%s: the run of %s failed: %s", spec.name, day, reason)
        log.info(
            "%s: %d rows added by %d runs", spec.name, rows_added, len(loaded_days)
        )
        rows_by_day = {
            date.fromisoformat(day): count for day, count in row_counts.items()
        }
        return TableLoadResult(
            spec.name, rows_added, tuple(loaded_days), failures, rows_by_day
        )

    def append_first(
        self,
        source_df: DataFrame,
        token: IdempotencyToken | None = None,
        order_by: Sequence[str] = (),
    ) -> int:
        """Append one source row per new key and return the number of rows inserted.

        Deduplication keeps the earliest row for each key, breaking ties by the smallest measures.
        Columns in `order_by` take precedence over both and are compared in ascending order.
        The rows must already satisfy the table's null and width constraints.
        """
        table, spec = self.table.ensure(), self.table.spec
        if table.manifest().has(token):
            return 0
        history = TableHistory.for_loading(table, source_df)
        base_manifest = table.manifest()
        with ScratchSpace(table.spark, compact=True) as scratch:
            deduped_df = self._one_per_key(
                source_df, _first_attribute_aggs(spec, order_by)
            )
            deduped_df = history.prepared(deduped_df, scratch)
            existing_keys_df = history.keys_like(deduped_df).select(*spec.key)
            new_df = _join_on_key(deduped_df, existing_keys_df, spec, "left_anti")
            new_df, id_exprs = new_df.withColumns(self.audit.columns()), {
                spec.id: hash_key(*spec.key)
            }
            # Check ids on the written files, and rewrite them only if there is a hash collision.
            written = table.write_aside(
                new_df, gather=self._is_split_by_event_date, derived=id_exprs
            )
            if not written.row_count:
                return 0
            uncommitted_df = table.scan(written.partitions)
            if (
                unique_ids_df := with_unique_ids(uncommitted_df, history, scratch)
            ) is not uncommitted_df:
                superseded, written = written, table.write_aside(
                    unique_ids_df, gather=False
                )
                superseded.folder.discard()
        table.extend(
            base_manifest, written.partitions, [token], history.notes_for(written)
        )
        return written.row_count

    @property
    def _is_split_by_event_date(self) -> bool:
        """True for fact tables only. New dimension rows all go to the load date's partition."""
        return self.table.spec not in schema.DIMENSIONS

    def _one_per_key(
        self,
        source_df: DataFrame,
        agg_exprs: Sequence[Column],
        runs: DailyRuns | None = None,
    ) -> DataFrame:
        """Deduplicate by key, or by key and run, replacing natural keys with dimension ids."""
        spec = self.table.spec
        group_by = [*spec.key, "load_day"] if runs else spec.key
        return aggregate_with_dimension_ids(
            source_df, self.dimensions, spec.foreign_keys, group_by, agg_exprs, runs
        )


def _attribute_conflict_aggs(spec: TableSpec) -> list[Column]:
    """Build aggregates for a key's attributes, plus a `conflict` if any is null or inconsistent."""
    attribute_cols = spec.attributes
    null_checks = [
        F.when(F.count(name) < F.count("*"), f"{name} is null")
        for name in attribute_cols
    ]
    mismatch_checks = [
        F.when(F.min(name) != F.max(name), f"rows with one key differ in {name}")
        for name in attribute_cols
    ]
    conflict = F.coalesce(*null_checks, *mismatch_checks, F.lit(None).cast(schema.TEXT))
    return [
        conflict.alias("conflict"),
        *(F.min(name).alias(name) for name in attribute_cols),
    ]


def _first_attribute_aggs(spec: TableSpec, order_by: Sequence[str]) -> list[Column]:
    """Build aggregates that select a key's first row by `order_by`, time, measures, then ids."""
    id_cols = [fk.column for fk in spec.foreign_keys]
    sort_cols = sorted(
        spec.attributes,
        key=lambda name: (spec.field(name).type != schema.TIME, name in id_cols),
    )
    return [
        F.min(F.struct(*order_by, *sort_cols))[name].alias(name) for name in sort_cols
    ]


def _join_on_key(
    df: DataFrame, existing_df: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Join on the table's key, treating nulls as equal.

    Nullable columns are compared inside an array. Unlike null-safe equality, this leaves the rows
    partitioned by the non-nullable columns only. A window over the key then needs no extra shuffle,
    and a payment's status rows stay adjacent, so their shared ids compress well.
    """
    aliases = {name: f"stored_{name}" for name in spec.key}
    join_conditions = [
        (
            F.size(F.array_distinct(F.array(name, alias))) == 1
            if spec.field(name).nullable
            else F.col(name) == F.col(alias)
        )
        for name, alias in aliases.items()
    ]
    return df.join(existing_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _save_candidates(
    deduped_df: DataFrame, history: TableHistory, runs: DailyRuns, scratch: ScratchSpace
) -> Checkpoint:
    """Checkpoint one row per run and key new to that run, with `fault` and `offered_before`.

    A key can be new to a run and still exist in the table, if a later run in the same range
    inserted it before a restart.
    """
    spec = history.spec
    known_from = runs.known_from().alias("known_from")
    existing_keys_df = history.keys_like(deduped_df).select(*spec.key, known_from)
    existing_keys_df = existing_keys_df.withColumn("found", F.lit(True))
    is_stored = F.col("found").isNotNull()
    candidates_df = (
        _join_on_key(deduped_df, existing_keys_df, spec, "left")
        .where(~(is_stored & is_known_on("load_day")))
        .withColumn("fault", F.coalesce(spec.violation(*spec.key), "conflict"))
        .select(
            hash_key(*spec.key).alias(spec.id),
            *spec.key,
            *spec.attributes,
            "load_day",
            "fault",
            is_stored.alias("is_stored"),
            _earlier_valid_runs(spec, runs).alias("offered_before"),
        )
    )
    violation = F.struct(
        "load_day", "fault", (F.size("offered_before") == 0).alias("certain")
    )
    return scratch.save(
        candidates_df,
        faults=F.collect_set(F.when(F.col("fault").isNotNull(), violation)),
        days_with_news=F.collect_set(F.when(~F.col("is_stored"), F.col("load_day"))),
    )


def _earlier_valid_runs(spec: TableSpec, runs: DailyRuns) -> Column:
    """Collect the earlier runs with a valid row for the same key. A single run needs no window."""
    if runs.first_day == runs.last_day:
        return _day_array([])
    key_window = Window.partitionBy(*spec.key).orderBy("load_day")
    valid_days = F.collect_list(F.when(F.col("fault").isNull(), F.col("load_day")))
    return valid_days.over(key_window.rowsBetween(Window.unboundedPreceding, -1))


def _seen_in_runs(days: list[date]) -> Column:
    return F.arrays_overlap("offered_before", _day_array(days))


def _day_array(days: list[date]) -> Column:
    return F.lit(days).cast("array<date>")


def _select_first_candidates(
    candidates_df: DataFrame, loaded_days: list[date]
) -> DataFrame:
    """Return each new key's row from the earliest successful run that contains it."""
    is_first = F.col("load_day").isin(loaded_days) & ~_seen_in_runs(loaded_days)
    return candidates_df.where(is_first & ~F.col("is_stored"))


def _find_failed_runs(candidates: Checkpoint, days: list[date]) -> dict[date, str]:
    """Return the failure reason for each failed run, keyed by day.

    A violation fails its run unless an earlier successful run inserted the key, so it always fails
    if no earlier run has a valid row for that key. Each failure can expose violations in later
    runs, so the remaining violations are rechecked until no more runs fail.
    """
    violations = sorted(candidates.figures["faults"], reverse=True)
    failures = {
        violation.load_day: violation.fault
        for violation in violations
        if violation.certain
    }
    new_failures = failures
    while new_failures and (
        unresolved_days := {violation.load_day for violation in violations}
        - failures.keys()
    ):
        passing_days = [day for day in days if day not in failures]
        new_failures = dict(
            candidates.rows.where(F.col("fault").isNotNull())
            .where(
                F.col("load_day").isin(unresolved_days) & ~_seen_in_runs(passing_days)
            )
            .groupBy("load_day")
            .agg(F.min("fault"))
            .collect()
        )
        failures = failures | new_failures
    return dict(sorted(failures.items()))
