"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates lineage. Unlike a native Spark checkpoint
it also has accurate size statistics, so a later join broadcasts it only if it really is small.
"""

import tempfile
from dataclasses import dataclass
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paymart.storage.files import UniqueFolder
from paymart.storage.layout import build_compressed_writer


@dataclass(frozen=True)
class Checkpoint:
    """A materialized DataFrame, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paymart-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def save(rows: DataFrame, **figures: Column) -> Checkpoint:
    """Materialize a DataFrame that must outlive the call that produced it.

    `figures` are aggregate metrics over all rows. They need no second pass and must be small.
    """
    return _write_checkpoint(
        rows.sparkSession,
        new_scratch_location(rows.sparkSession, "saved"),
        rows,
        figures,
    )


class ScratchSpace(UniqueFolder):
    """Context manager that stores a job's intermediate results and deletes them on exit.

    If `compact` is set, they use the same compression as tables.
    """

    def __init__(self, spark: SparkSession, compact: bool = False):
        super().__init__(spark, get_checkpoint_dir(spark), "scratch-")
        self._spark = spark
        self._compact = compact

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def save(self, rows: DataFrame, **figures: Column) -> Checkpoint:
        """Like the module-level `save`, but the result is readable only inside the `with` block."""
        location = f"{self.location}/{uuid4().hex}"
        return _write_checkpoint(self._spark, location, rows, figures, self._compact)


def _write_checkpoint(
    spark: SparkSession,
    location: str,
    rows: DataFrame,
    figures: dict,
    compact: bool = False,
) -> Checkpoint:
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in figures.items()]
    observed_df = rows.observe(
        observation, F.count("*").alias("row_count"), *metric_exprs
    )
    (build_compressed_writer(observed_df) if compact else observed_df.write).parquet(
        location
    )
    metrics = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    return Checkpoint(materialized_df, metrics.pop("row_count"), metrics)
