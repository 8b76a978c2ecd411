"""Queries that replay a snapshot through each stream in micro-batches and return the final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart import schema
from paymart.functions import money
from paymart.plans.detail import facts_to_events
from paymart.sources import text_files
from paymart.sources.snapshot import Snapshot
from paymart.storage.scratch import new_scratch_location
from paymart.storage.warehouse import Warehouse
from paymart.streaming import bursts, loads, monitors
from paymart.streaming.feed import files_per_batch, replay_events
from paymart.streaming.run import StreamRun

REPLAY_BATCH_COUNT = 3


def stream_stage_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream extracts into staging; return staged and rejected counts and total amount per file."""
    warehouse, input_dir, run = _open(spark)
    text_files.write_lines(
        Snapshot(spark, folder).read(schema.EXTRACT_LINES), input_dir
    )
    batch_size = files_per_batch(
        text_files.read_lines(spark, input_dir), REPLAY_BATCH_COUNT
    )
    lines = text_files.watch_lines(spark, input_dir, batch_size)
    loads.stream_stage_extracts(warehouse, lines, run).awaitTermination()
    return (
        warehouse.read(schema.STAGED_EVENTS)
        .unionByName(
            warehouse.read(schema.REJECTED_EVENT_LINES), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("staged_rows"),
            F.count("reason").alias("rejected_rows"),
            money.total(money.to_decimal("amount")).alias("amount_sum"),
        )
    )


def stream_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source events after streaming deduplication."""
    warehouse = _replay_snapshot(spark, folder, loads.stream_dedup_events)
    return warehouse.table(loads.DISTINCT_EVENTS).read()


def stream_detail_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts from the streaming load, with surrogate keys resolved to natural keys."""
    warehouse = _replay_snapshot(spark, folder, loads.stream_detail_load)
    return facts_to_events(warehouse.read(schema.FACTS), warehouse)


def stream_global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incrementally updated daily mart, restated for late-arriving events."""
    start_stream = partial(loads.stream_global_metrics, staging=Snapshot(spark, folder))
    return (
        _replay_snapshot(spark, folder, start_stream)
        .read(loads.RUNNING_MART)
        .select(schema.MART.columns)
    )


def stream_completion_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return 'done' events paired with their operation's 'queued' events up to a day earlier."""
    warehouse = _replay_snapshot(spark, folder, monitors.stream_completion_match)
    return warehouse.table(monitors.COMPLETIONS).read()


def stream_overdue_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active alerts for operations not finished within an hour of being queued."""
    warehouse = _replay_snapshot(spark, folder, monitors.stream_overdue_operations)
    return warehouse.table(monitors.OVERDUE_ALERTS).read()


def stream_block_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the block rate per country over one-hour sliding windows."""
    warehouse = _replay_snapshot(spark, folder, monitors.stream_block_rate)
    return warehouse.table(monitors.BLOCK_RATES).read()


def stream_sender_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sender's submission bursts for abuse monitoring."""
    warehouse = _replay_snapshot(spark, folder, bursts.stream_sender_bursts)
    return warehouse.table(bursts.BURSTS).read()


def _open(spark: SparkSession) -> tuple[Warehouse, str, StreamRun]:
    root = new_scratch_location(spark, "stream")
    return Warehouse(spark, root), f"{root}/inbox", StreamRun(f"{root}/checkpoint")


def _replay_snapshot(
    spark: SparkSession,
    folder: str,
    start_stream: Callable[[Warehouse, DataFrame, StreamRun], StreamingQuery],
) -> Warehouse:
    """Replay the snapshot's events through a stream and return the new warehouse it wrote to."""
    snapshot, (warehouse, input_dir, run) = Snapshot(spark, folder), _open(spark)
    events_path = snapshot.location(schema.EVENTS)
    replay_events(
        spark,
        events_path,
        input_dir,
        REPLAY_BATCH_COUNT,
        lambda events: start_stream(warehouse, events, run),
    )
    return warehouse
