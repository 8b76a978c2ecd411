"""Join helpers for inputs of very different sizes. Each picks its strategy from a measured size."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.limits import (
    BROADCAST_ROWS,
    get_bloom_filter_words,
    is_bulk_batch,
    is_large,
    is_small_table,
)
from paymart.operators.bloom import BloomFilter
from paymart.operators.skew import split_hot_groups, estimate_num_partitions
from paymart.storage.scratch import ScratchSpace


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast `df` if all its input files are small; otherwise let Spark choose the strategy.

    Spark overestimates the size of a DataFrame after a lookup join. It would only detect that the
    result is small after starting to shuffle the other side.
    """
    return F.broadcast(df) if is_small_table(df) else df


def broadcast_if_few_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known row count is small; otherwise let Spark choose."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS.of(df.sparkSession) else df


def prefilter_history(
    history_df: DataFrame,
    batch_df: DataFrame,
    join_keys: Sequence[str],
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return the history rows that may match the batch on `join_keys`, including false positives.

    Intended for tables without a key index. A bounded-size Bloom filter built from the batch prunes
    most of a large table before the shuffle. The batch is read twice.

    Bulk batches skip the filter and get the full table. Their filter would pass through the driver
    and save at most a few times the shuffle that the batch needs anyway.

    Every job that reads the result sends the filter through the driver again. If the result is
    read more than once, pass `scratch` to checkpoint the filtered rows.
    """
    if not is_large(history_df):
        return history_df
    keys_df = batch_df.select(
        *(F.col(name).cast(history_df.schema[name].dataType) for name in join_keys)
    )
    row_count = keys_df.count()
    if is_bulk_batch(row_count, history_df):
        return history_df
    bloom_filter = BloomFilter.of(
        keys_df, join_keys, get_bloom_filter_words(row_count, history_df.sparkSession)
    )
    filtered_df = replace(bloom_filter, words=F.broadcast(bloom_filter.words)).keep(
        history_df, join_keys
    )
    return scratch.save(filtered_df).rows if scratch else filtered_df


def find_new_rows(
    df: DataFrame,
    existing_df: DataFrame,
    range_col: str | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing_df`, treating nulls as equal.

    Uses a single aggregation instead of a join, so duplicates are combined before the shuffle.

    With `range_col`, rows are range-partitioned on that column instead, so a date-partitioned write
    needs no second shuffle. Skewed values are still pre-aggregated and spread across tasks. Finding
    the range bounds takes several jobs; pass `scratch` to prefilter `existing_df` only once.
    """
    prefiltered_df = prefilter_history(
        existing_df.select(df.columns), df, df.columns, scratch
    )
    combined_df = prefiltered_df.withColumn("is_new", F.lit(False)).union(
        df.withColumn("is_new", F.lit(True))
    )

    def select_new_rows(flagged_df: DataFrame) -> DataFrame:
        distinct_df = flagged_df.groupBy(df.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )
        return distinct_df.where("is_new").drop("is_new")

    if range_col is None:
        return select_new_rows(combined_df)
    regular_df, skewed_df = split_hot_groups(combined_df, [range_col])
    new_df = select_new_rows(
        regular_df.repartitionByRange(estimate_num_partitions(regular_df), range_col)
    )
    return new_df if skewed_df is None else new_df.union(select_new_rows(skewed_df))
