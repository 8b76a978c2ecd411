"""Exact percentiles of groups too large to sort."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.ordered import OrderedGroups
from paymart.storage.scratch import save

# Log-scale width: each bucket spans a 1% range, so 9,000 buckets cover all 64-bit integers.
BUCKET_WIDTH = 0.01


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's `row_count` n and, per named percentile p, the ceil(p * n / 100)-th value.

    A histogram locates the bucket containing each percentile, and only rows in those buckets are
    shuffled and ranked. `df` is read several times, so it should be materialized first.
    """
    signed_log = F.signum(value_col) * F.log1p(F.abs(F.col(value_col).cast("double")))
    bucketed_df = df.select(
        *keys, value_col, F.floor(signed_log / BUCKET_WIDTH).alias("bucket")
    )
    bucket_keys = [*keys, "bucket"]
    target_buckets_df = save(
        _find_percentile_buckets(bucketed_df, keys, list(percentiles.values()))
    ).rows
    ranked_groups = OrderedGroups.of(
        bucketed_df.join(target_buckets_df, bucket_keys),
        bucket_keys,
        [value_col],
        lambda subset_df: subset_df.groupBy(subset_df.columns).count(),
    ).with_running_sums(rank_in_bucket=F.col("count"))
    rank = F.col("rows_before") + F.col("rank_in_bucket")
    return ranked_groups.rows.groupBy(*keys, "row_count").agg(
        *(
            F.min(
                F.when(_reaches_percentile(rank, percentile), F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _find_percentile_buckets(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    rows_before = F.col("rows_before")
    rows_through = F.col("rows_through")
    conditions = [
        _reaches_percentile(rows_through, p) & ~_reaches_percentile(rows_before, p)
        for p in percentiles
    ]
    return (
        df.groupBy(*keys, "bucket")
        .count()
        .withColumn("row_count", F.sum("count").over(group_window))
        .withColumn("rows_through", F.sum("count").over(group_window.orderBy("bucket")))
        .withColumn("rows_before", rows_through - F.col("count"))
        .where(reduce(or_, conditions))
        .select(*keys, "bucket", "rows_before", "row_count")
    )


def _reaches_percentile(rank: Column, percentile: int) -> Column:
    return rank * 100 >= F.col("row_count") * percentile
