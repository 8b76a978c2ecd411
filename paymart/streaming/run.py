"""Start and resume streaming queries with exactly-once table writes."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from paymart.limits import is_small_table
from paymart.operators.history import TableHistory
from paymart.operators.joins import find_new_rows
from paymart.session import default_settings
from paymart.storage.manifest import IdempotencyToken, get_partition_days
from paymart.storage.scratch import ScratchSpace
from paymart.storage.table import Table, UncommittedWrite

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class DeduplicatedBatch:
    """A micro-batch's distinct, previously unseen rows and their partition dates."""

    rows: DataFrame
    days: list[date]
    stamp: IdempotencyToken


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an `interval`, such as "1 minute", the query processes all available input and stops.
    Restarting with the same checkpoint resumes it. `upkeep` is called after every micro-batch.
    """

    checkpoint: str
    interval: str | None = None
    upkeep: Callable[[], object] | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, IdempotencyToken], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` per micro-batch, with a token that makes its writes idempotent."""
        spark = stream_df.sparkSession

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it has the same lifetime as the batch IDs.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(batch_df, IdempotencyToken(f"stream {query_id}", batch_id))
            if self.upkeep:
                self.upkeep()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        with default_settings(spark, STATE_STORE_CONFIG):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def for_new_rows(
        self,
        stream_df: DataFrame,
        seen_table: Table,
        handler: Callable[[DeduplicatedBatch], object] | None = None,
    ) -> StreamingQuery:
        """Deduplicate the stream into `seen_table` and pass the new rows to `handler`.

        New rows are committed only after `handler` returns, so it sees only earlier batches in
        `seen_table` and receives the same rows again if an interrupted batch is retried.
        """

        def deduplicate_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
            if seen_table.manifest().has(token):
                return
            days = (
                seen_table.days_of(batch_df) if seen_table.manifest().partitions else []
            )
            history = TableHistory.for_writing(seen_table, days)
            base_manifest = seen_table.manifest()
            uncommitted = _write_new_rows(batch_df, history.rows, seen_table)
            if (new_partitions := uncommitted.partitions) and handler:
                handler(
                    DeduplicatedBatch(
                        seen_table.scan(new_partitions),
                        get_partition_days(new_partitions),
                        token,
                    )
                )
            seen_table.extend(
                base_manifest, new_partitions, [token], history.notes_for(uncommitted)
            )

        return self.for_each_batch(
            stream_df.select(seen_table.spec.columns), deduplicate_batch
        )


def _write_new_rows(
    batch_df: DataFrame, history_df: DataFrame, seen_table: Table
) -> UncommittedWrite:
    """Write new rows without committing. Large batches are range-partitioned by time in one shuffle."""
    if is_small_table(batch_df):
        return seen_table.write_aside(find_new_rows(batch_df, history_df))
    with ScratchSpace(seen_table.spark, compact=True) as scratch:
        return seen_table.write_aside(
            find_new_rows(batch_df, history_df, seen_table.spec.dated_by, scratch),
            gather=False,
        )
