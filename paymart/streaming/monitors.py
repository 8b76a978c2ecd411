"""Streaming monitors for operations: settlement latency, overdue alerts and block rate."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart import schema
from paymart.analytics.operations import STATUS_EVENT_COLUMNS, get_status_events
from paymart.functions.events import (
    BLOCKED,
    DONE,
    QUEUED,
    first_status_time,
    has_status,
)
from paymart.functions.times import (
    MICROSECOND,
    date_of,
    days_around,
    explode_date_range,
    epoch_micros,
    micros_between,
)
from paymart.limits import SHUFFLE_PARTITIONS
from paymart.operators.joins import prefilter_history
from paymart.operators.merge import merge_rows
from paymart.operators.skew import split_hot_groups
from paymart.storage.manifest import IdempotencyToken
from paymart.storage.scratch import ScratchSpace
from paymart.storage.spec import Field, TableSpec
from paymart.storage.warehouse import Warehouse
from paymart.streaming.run import DeduplicatedBatch, StreamRun

SEEN_MILESTONES = TableSpec(
    "seen_milestones",
    tuple(map(schema.EVENTS.field, STATUS_EVENT_COLUMNS)),
    dated_by="transaction_dt",
)
COMPLETIONS = TableSpec(
    "completions",
    (
        Field("operation_id", schema.TEXT),
        Field("queued_at", schema.TIME),
        Field("done_at", schema.TIME),
        Field("latency_micros", schema.INTEGER),
    ),
    key=("operation_id", "queued_at", "done_at"),
)
SEEN_OUTCOMES = TableSpec(
    "seen_outcomes",
    (*SEEN_MILESTONES.fields, schema.EVENTS.field("country")),
    dated_by="transaction_dt",
)
BLOCK_RATES = TableSpec(
    "block_rates",
    (
        Field("window_start", schema.TIME),
        Field("country", schema.TEXT),
        Field("finished", schema.INTEGER),
        Field("blocked", schema.INTEGER),
        Field("block_rate", "double"),
    ),
    key=("window_start", "country"),
    dated_by="window_start",
    sorted_by=("window_start", "country"),
    small_days=True,
)
OVERDUE_ALERTS = TableSpec(
    "overdue_alerts",
    (
        Field("operation_id", schema.TEXT),
        Field("queued_at", schema.TIME),
        Field("deadline", schema.TIME),
        Field("finished_at", schema.TIME, nullable=True),
    ),
    key=("operation_id",),
    dated_by="queued_at",
    indexed=True,
)
# Unfinished operations whose deadline has not yet passed in event time.
PENDING_ALERTS = replace(
    OVERDUE_ALERTS, name="pending_alerts", dated_by=None, indexed=False
)


def stream_completion_match(
    warehouse: Warehouse,
    events: DataFrame,
    run: StreamRun,
    within: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Append pairs of a 'queued' and a 'done' event up to `within` later, in any arrival order."""
    seen_table = warehouse.table(SEEN_MILESTONES)
    completions_table = warehouse.table(COMPLETIONS)

    def append_completions(batch: DeduplicatedBatch) -> None:
        lookup_days = days_around(batch.days, before=within, after=within)
        history_df = prefilter_history(
            seen_table.read(lookup_days), batch.rows, ["operation_id"]
        )
        completions_table.append(
            _match_new_completions(batch.rows, history_df, within),
            batch.stamp,
            gather=False,
        )

    return run.for_new_rows(
        get_status_events(events).where(has_status(QUEUED, DONE)),
        seen_table,
        append_completions,
    )


def _match_new_completions(
    new_df: DataFrame, history_df: DataFrame, within: timedelta
) -> DataFrame:
    combined_df = new_df.withColumn("is_new", F.lit(True)).union(
        history_df.withColumn("is_new", F.lit(False))
    )
    regular_df, skewed_df = split_hot_groups(combined_df, ["operation_id"])
    pairs_df = _pair_events_with_salting(regular_df, within, 1)
    num_partitions = SHUFFLE_PARTITIONS.of(new_df.sparkSession)
    return (
        pairs_df
        if skewed_df is None
        else pairs_df.union(
            _pair_events_with_salting(skewed_df, within, num_partitions)
        )
    )


def _pair_events_with_salting(
    events: DataFrame, within: timedelta, num_salts: int
) -> DataFrame:
    """Join 'queued' to 'done' events, salting each operation's join key into `num_salts` buckets."""
    queued_df, done_df = (
        events.where(has_status(status))
        .select("operation_id", "transaction_dt", "is_new")
        .toDF("operation_id", f"{status}_at", f"{status}_is_new")
        for status in (QUEUED, DONE)
    )
    queued_at = F.col("queued_at")
    done_at = F.col("done_at")
    deadline = queued_at + F.lit(within)
    done_df = done_df.withColumns(
        {"day": date_of("done_at"), "salt": F.pmod(F.hash(done_at), num_salts)}
    )
    # Include the day in the join key so that only events close in time are compared.
    return (
        queued_df.withColumn(
            "day", explode_date_range(date_of("queued_at"), deadline.cast("date"))
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
        .join(done_df, ["operation_id", "day", "salt"])
        .where(
            done_at.between(queued_at, deadline)
            & (F.col("queued_is_new") | F.col("done_is_new"))
        )
        .withColumn("latency_micros", micros_between(queued_at, done_at))
    )


def stream_block_rate(
    warehouse: Warehouse,
    events: DataFrame,
    run: StreamRun,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Maintain the ratio of blocked to finished events per country and sliding window."""
    rates_table = warehouse.table(BLOCK_RATES)
    durations = [
        f"{duration // MICROSECOND} microseconds" for duration in (length, slide)
    ]
    window_start = F.window("transaction_dt", *durations).start.alias("window_start")

    def update_block_rates(batch: DeduplicatedBatch) -> None:
        increments_df = batch.rows.groupBy(window_start, "country").agg(
            F.count("*").alias("finished"),
            F.count_if(has_status(BLOCKED)).alias("blocked"),
        )
        affected_days = days_around(batch.days, before=length)
        rates_df = (
            increments_df.unionByName(
                rates_table.read(affected_days).drop("block_rate")
            )
            .groupBy(*BLOCK_RATES.key)
            .agg(F.sum("finished").alias("finished"), F.sum("blocked").alias("blocked"))
            .withColumn("block_rate", F.col("blocked") / F.col("finished"))
        )
        rates_table.replace(rates_df, affected_days, batch.stamp)

    finished_df = events.where(has_status(DONE, BLOCKED)).dropna(
        subset=SEEN_OUTCOMES.columns
    )
    return run.for_new_rows(
        finished_df, warehouse.table(SEEN_OUTCOMES), update_block_rates
    )


def stream_overdue_operations(
    warehouse: Warehouse,
    events: DataFrame,
    run: StreamRun,
    within: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain an alert for each operation that misses its deadline in event time.

    An alert is raised when the maximum event time passes the deadline, even if the operation has
    no new events. Late-arriving events can update or retract the alert.
    """
    alerts_table = warehouse.table(OVERDUE_ALERTS)
    pending_table = warehouse.table(PENDING_ALERTS)
    operations_df = (
        get_status_events(events)
        .groupBy("operation_id")
        .agg(
            first_status_time(QUEUED).alias("queued_at"),
            first_status_time(DONE, BLOCKED).alias("finished_at"),
            F.max(epoch_micros("transaction_dt")).alias("last_seen"),
        )
        .withColumn("deadline", F.col("queued_at") + F.lit(within))
    )
    is_unfinished_or_late = F.col("finished_at").isNull() | (
        F.col("finished_at") > F.col("deadline")
    )

    def update_alerts(
        changed_df: DataFrame, last_seen: int, token: IdempotencyToken
    ) -> None:
        max_event_time = max(
            last_seen, pending_table.manifest().notes.get("clock", last_seen)
        )
        is_past_deadline = epoch_micros("deadline") < max_event_time
        unchanged_df = pending_table.read().join(
            changed_df, "operation_id", "left_anti"
        )
        candidates_df = unchanged_df.unionByName(changed_df.drop("last_seen"))
        merge_rows(
            alerts_table, candidates_df, is_unfinished_or_late & is_past_deadline, token
        )
        pending_table.replace(
            candidates_df.where(is_unfinished_or_late & ~is_past_deadline),
            stamp=token,
            notes={"clock": max_event_time},
        )

    def process_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        # Materialize the batch so that repeated reads do not rerun the state store update.
        with ScratchSpace(warehouse.spark) as scratch:
            changed = scratch.save(batch_df, last_seen=F.max("last_seen"))
            if changed.count:
                update_alerts(changed.rows, changed.figures["last_seen"], token)

    return run.for_each_batch(operations_df, process_batch, "update")
