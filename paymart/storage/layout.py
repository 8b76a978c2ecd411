"""Write partitioning and file layout helpers that limit small files and skew between days."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from paymart.limits import is_small_table

HOURS_PER_PART = 6
# Maximum number of folders per period, regardless of how many appends it receives.
MAX_FOLDERS = 8


def repartition_by_day(
    df: DataFrame, day_col: str, timestamp_col: str, small_days: bool = False
) -> DataFrame:
    """Repartition rows for a write partitioned by `day_col`.

    For a small input, or with `small_days`, each day gets one file; opening files dominates the
    cost, so it is spread across all cores. Otherwise days are split by time of day, and adaptive
    query execution coalesces small partitions and splits skewed ones.
    """
    if small_days or is_small_table(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, day_col)
    binned_df = df.withColumn(
        "part_of_day", F.floor(F.hour(timestamp_col) / HOURS_PER_PART)
    )
    return binned_df.hint("rebalance", day_col, "part_of_day").drop("part_of_day")


def build_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's codec, or zstd, as Snappy cannot compress random ids."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def select_folders_to_merge[T](sizes: Mapping[T, int]) -> list[T]:
    """Select the folders to compact into one so that at most `MAX_FOLDERS` remain; usually none.

    Picks the smallest first, then any folder no larger than the running total. This avoids
    rewriting a large folder for a few new rows.
    """
    if len(sizes) <= MAX_FOLDERS:
        return []
    selected, total_size = [], 0
    for folder in sorted(sizes, key=sizes.get):
        if len(sizes) - len(selected) < MAX_FOLDERS and sizes[folder] > total_size:
            break
        selected.append(folder)
        total_size += sizes[folder]
    return selected
