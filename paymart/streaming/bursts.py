"""Sessionize each sender's submissions into bursts, handling arbitrarily late data.

Spark's session windows require a watermark and process all of a sender's rows in one task. Instead,
rows are aggregated into time buckets as wide as the gap, so rows in one bucket always share a burst.
This leaves at most one row per sender and bucket to sort, even for high-volume senders.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart import schema
from paymart.analytics.accounts import get_queued_events
from paymart.functions.times import date_of, days_around, days_between, time_bucket
from paymart.operators.history import TableHistory
from paymart.operators.joins import prefilter_history
from paymart.storage.scratch import ScratchSpace
from paymart.storage.spec import Field, TableSpec
from paymart.storage.warehouse import Warehouse
from paymart.streaming.run import DeduplicatedBatch, StreamRun

SEEN_SUBMISSIONS = TableSpec(
    "seen_submissions",
    (
        Field("account_number", schema.INTEGER),
        Field("operation_id", schema.TEXT),
        Field("queued_at", schema.TIME),
    ),
    key=("account_number", "operation_id"),
    dated_by="queued_at",
    indexed=True,
)
BURSTS = TableSpec(
    "sender_bursts",
    (
        Field("account_number", schema.INTEGER),
        Field("burst_start", schema.TIME),
        Field("burst_end", schema.TIME),
        Field("operations", schema.INTEGER),
    ),
    key=("account_number", "burst_end"),
    dated_by="burst_end",
)
BURST_KEY = ["account_number", "burst_start", "burst_end"]


def stream_sender_bursts(
    warehouse: Warehouse,
    events: DataFrame,
    run: StreamRun,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain a table of bursts: sessions of a sender's submissions at most `gap` apart."""
    seen_table = warehouse.table(SEEN_SUBMISSIONS)
    bursts_table = warehouse.table(BURSTS)

    def upsert_bursts(batch: DeduplicatedBatch) -> None:
        lookback_start = days_around(batch.days, before=gap)[0]
        stored_df = bursts_table.read(
            [day for day in bursts_table.days() if day >= lookback_start]
        )
        stored_df = prefilter_history(stored_df, batch.rows, ["account_number"])
        with ScratchSpace(warehouse.spark) as scratch:
            span = F.struct(
                date_of("start").alias("first"), date_of("end").alias("last")
            )
            segments = scratch.save(
                _assign_segments_to_bursts(stored_df, batch.rows, gap),
                cores=F.collect_set(F.when(F.col("is_core"), span)),
                others=F.collect_set(
                    F.when(F.col("is_stored") & ~F.col("is_core"), span)
                ),
                last_days=F.collect_set(date_of("end")),
            )
            submissions_df = seen_table.read(
                _get_days_in_spans(segments.figures["others"])
            ).union(batch.rows)
            core_history = TableHistory.of(
                warehouse,
                SEEN_SUBMISSIONS,
                _get_days_in_spans(segments.figures["cores"]),
            )
            non_core_df = core_history.prepared(
                _get_non_core_operations(segments.rows, submissions_df, gap), scratch
            )
            updated_df = _update_operation_counts(
                non_core_df, core_history.rows_like(non_core_df)
            )
            # Bursts are partitioned by end date, so the other days they span need no rewrite.
            affected_days = segments.figures["last_days"]
            superseded_df = segments.rows.where("is_stored").withColumn(
                "burst_end", F.col("end")
            )
            unchanged_df = bursts_table.read(affected_days).join(
                superseded_df, list(BURSTS.key), "left_anti"
            )
            bursts_table.replace(
                unchanged_df.unionByName(updated_df), affected_days, batch.stamp
            )

    return run.for_new_rows(get_queued_events(events), seen_table, upsert_bursts)


def _assign_segments_to_bursts(
    stored_df: DataFrame, batch_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Assign each segment (a new time bucket or an affected stored burst) to its merged burst.

    A burst's `core` is the longest stored burst it contains, if any.
    """
    buckets_df = batch_df.groupBy("account_number", time_bucket("queued_at", gap)).agg(
        F.min("queued_at").alias("start"), F.max("queued_at").alias("end")
    )
    buckets_df = buckets_df.select(
        "account_number", "start", "end", F.lit(0).alias("operations")
    )
    segments_df = buckets_df.union(stored_df.select(BURSTS.columns))
    duration = F.col("end") - F.col("start")
    core_candidate = F.when(
        F.col("is_stored"), F.struct(duration, "start", "end", "operations")
    )
    sender_window = Window.partitionBy("account_number").orderBy("start", "is_stored")
    previous_max_end = F.max("end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = F.coalesce(
        F.col("start") > previous_max_end + F.lit(gap), F.lit(True)
    )
    burst_window = Window.partitionBy("account_number", "burst_no")
    return (
        segments_df.withColumn("is_stored", F.col("operations") > 0)
        .withColumn("opens", is_burst_start)
        .withColumn("burst_no", F.count_if("opens").over(sender_window))
        .withColumns(
            {
                "burst_start": F.min("start").over(burst_window),
                "burst_end": F.max("end").over(burst_window),
                "core": F.max(core_candidate).over(burst_window),
                "untouched": F.bool_and("is_stored").over(burst_window),
            }
        )
        .where(~F.col("untouched"))
        .withColumn(
            "is_core", F.col("is_stored") & (F.col("start") == F.col("core.start"))
        )
        .select(*BURST_KEY, "core", "start", "end", "is_stored", "is_core")
    )


def _get_non_core_operations(
    segments_df: DataFrame, submissions_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the distinct operations in each burst's non-core segments."""
    bucket = F.explode(F.sequence(time_bucket("start", gap), time_bucket("end", gap)))
    buckets_df = segments_df.where(~F.col("is_core")).select(
        *BURST_KEY, "core", bucket.alias("slot")
    )
    join_keys = ["account_number", "slot"]
    submissions_df = prefilter_history(
        submissions_df.withColumn("slot", time_bucket("queued_at", gap)),
        buckets_df,
        join_keys,
    )
    return (
        buckets_df.join(submissions_df, join_keys)
        .select(*BURST_KEY, "core", "operation_id")
        .distinct()
    )


def _update_operation_counts(
    non_core_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Increment each core's count by its new operations, avoiding a full rescan of the core.

    A retried operation may already be in the core, so it is looked up by key in `history_df`.
    """
    history_df = history_df.select(SEEN_SUBMISSIONS.columns).toDF(
        "sender", "operation", "queued_at"
    )
    in_core_condition = [
        F.col("account_number") == F.col("sender"),
        F.col("operation_id") == F.col("operation"),
        F.col("queued_at").between(F.col("core.start"), F.col("core.end")),
    ]
    core_count = F.coalesce(F.max("core.operations"), F.lit(0))
    total_count = core_count + F.count_if(F.col("operation").isNull())
    return (
        non_core_df.join(history_df, in_core_condition, "left")
        .groupBy(BURST_KEY)
        .agg(total_count.alias("operations"))
    )


def _get_days_in_spans(spans: list[Row]) -> set[date]:
    return {
        day
        for first_day, last_day in spans
        for day in days_between(first_day, last_day)
    }
