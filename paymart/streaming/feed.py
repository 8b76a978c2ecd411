"""Streaming event sources: incoming files or a replay of a stored log."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart import schema
from paymart.operators.joins import broadcast_if_few_rows
from paymart.storage.layout import build_compressed_writer
from paymart.storage.scratch import ScratchSpace


def watch_events(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from Parquet files as they arrive in `folder`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema.EVENTS.schema).options(**options).parquet(folder)
    )


def replay_events(
    spark: SparkSession,
    log_path: str,
    landing_dir: str,
    num_batches: int,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay a stored event log through a stream in equal batches, preserving arrival order.

    Each batch is written to `landing_dir`, a new directory, and `start_query` resumes the stream to
    process it. Batch boundaries depend on row order, not on the number of source files.
    """
    events_df = spark.read.schema(schema.EVENTS.schema).parquet(log_path)
    events_df = events_df.select("*", "_metadata.file_path", "_metadata.row_index")
    row_offset = F.sum("count").over(Window.orderBy("file_path")) - F.col("count")
    with ScratchSpace(spark) as scratch:
        file_offsets = (
            events_df.groupBy("file_path").count().withColumn("rows_before", row_offset)
        )
        file_offsets = scratch.save(file_offsets, total=F.sum("count"))
        indexed_df = events_df.join(
            broadcast_if_few_rows(file_offsets.rows, file_offsets.count), "file_path"
        )
        global_index = F.col("rows_before") + F.col("row_index")
        total_rows = file_offsets.figures["total"] or 0
        for batch_index in range(num_batches):
            start, end = (
                batch_index * total_rows // num_batches,
                (batch_index + 1) * total_rows // num_batches,
            )
            batch_df = indexed_df.where(global_index.between(start, end - 1)).select(
                schema.EVENTS.columns
            )
            build_compressed_writer(batch_df).mode("append").parquet(landing_dir)
            start_query(watch_events(spark, landing_dir)).awaitTermination()


def files_per_batch(df: DataFrame, num_batches: int) -> int:
    """Return the number of files per batch needed to read `df` in at most `num_batches` batches."""
    return max(math.ceil(len(df.inputFiles()) / num_batches), 1)
