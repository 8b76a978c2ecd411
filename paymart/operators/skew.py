"""Helpers for keeping tasks balanced on skewed data.

Skewed groups are detected by sampling. Results are exact regardless of which groups are detected.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.limits import (
    SKEWED_GROUP_ROWS,
    SHUFFLE_PARTITIONS,
    TASK_ROWS,
    is_small_table,
)

# Expected number of sampled rows for a group exactly at the skew threshold.
SAMPLED_ROWS = 50

Transform = Callable[[DataFrame], DataFrame]


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-skewed and skewed groups. The latter is None if no skew is detected.

    The number of skewed groups is capped at the shuffle partition count, since any other group fits
    in an average partition. `df` is read more than once, so it should be a direct file scan.
    """
    spark = df.sparkSession
    group_hash = F.xxhash64(*keys)
    skew_threshold = SKEWED_GROUP_ROWS.of(spark)
    skewed_groups = (
        df.select(*keys)
        .sample(min(1.0, SAMPLED_ROWS / skew_threshold), seed=0)
        .groupBy(group_hash.alias("group"))
        .count()
        .where(F.col("count") >= min(skew_threshold, SAMPLED_ROWS))
        .orderBy(F.desc("count"))
        .take(SHUFFLE_PARTITIONS.of(spark))
    )
    if not skewed_groups:
        return df, None
    is_skewed = group_hash.isin([row.group for row in skewed_groups])
    return df.where(~is_skewed), df.where(is_skewed)


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a shuffle partition count that scales with the row count to bound task size.

    Adaptive query execution sizes partitions by compressed bytes and never adds any, while each
    downstream sort and aggregation keeps its own copy of a partition's rows in memory.
    """
    spark = df.sparkSession
    return max(
        math.ceil(df.count() / TASK_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition non-skewed groups by `keys` into partitions of bounded size."""
    return (
        df.repartition(*keys)
        if is_small_table(df)
        else df.repartition(estimate_num_partitions(df), *keys)
    )


def summarise_groups(
    df: DataFrame, keys: Sequence[str], aggregate: Transform
) -> DataFrame:
    """Apply a chain of aggregations whose grouping columns all include `keys`.

    Non-skewed groups are shuffled once by `keys`, and the whole chain reuses that partitioning.
    Skewed groups are shuffled at each step, after map-side partial aggregation.
    """
    regular_df, skewed_df = split_hot_groups(df, keys)
    summary_df = aggregate(repartition_by_keys(regular_df, keys))
    return (
        summary_df
        if skewed_df is None
        else summary_df.unionByName(aggregate(skewed_df))
    )
