"""Session-configurable size thresholds that select execution strategies. None affects results."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

MEBIBYTE = 2**20


class IntSetting(NamedTuple):
    """An integer Spark session setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Tables up to this size can be broadcast, and each day of their data fits in a single task.
SMALL_TABLE_BYTES = IntSetting("spark.paymart.smallTableBytes", 16 * MEBIBYTE)
# Broadcast threshold for DataFrames with a known row count, such as a search frontier.
BROADCAST_ROWS = IntSetting("spark.paymart.broadcastRows", 250_000)
# Stored tables above this size get a key index where supported. Otherwise they are prefiltered
# with a Bloom filter before being joined to a batch.
LARGE_TABLE_BYTES = IntSetting("spark.paymart.largeTableBytes", 128 * MEBIBYTE)
# Maximum Bloom filter size in 64-bit words. Caps the broadcast size regardless of batch size.
BLOOM_FILTER_WORDS = IntSetting("spark.paymart.filterWords", 4_000_000)
# A batch above this row count is a bulk load, unless the table has over `BULK_RATIO` times as many.
BULK_ROWS = IntSetting("spark.paymart.bulkRows", 250_000)
BULK_RATIO = 8
# Number of keys per Bloom filter word for large batches.
BLOOM_KEYS_PER_WORD = 4
# Approximate row count at which a group is treated as skewed and split across tasks.
SKEWED_GROUP_ROWS = IntSetting("spark.paymart.hotGroupRows", 50_000)
# Target row count for a task that sorts or aggregates whole groups.
TASK_ROWS = IntSetting("spark.paymart.taskRows", 500_000)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)


def is_small_table(df: DataFrame) -> bool:
    """Check whether a DataFrame's estimated size fits comfortably in a single task."""
    return _estimate_size_in_bytes(df) <= SMALL_TABLE_BYTES.of(df.sparkSession)


def is_large(df: DataFrame) -> bool:
    """Check whether a file-backed table is large enough to justify steps that avoid a shuffle."""
    return _estimate_size_in_bytes(df) > LARGE_TABLE_BYTES.of(df.sparkSession)


def is_bulk_batch(batch_row_count: int, table_df: DataFrame) -> bool:
    """Check whether a batch is large enough to justify shuffling the table along with it."""
    exceeds_threshold = batch_row_count > BULK_ROWS.of(table_df.sparkSession)
    return exceeds_threshold and table_df.count() <= BULK_RATIO * batch_row_count


def get_bloom_filter_words(num_keys: int, spark: SparkSession) -> int:
    """Return the Bloom filter size for a batch, in 64-bit words.

    The entire filter passes through the driver. Small batches get one word per key, because the
    table may be arbitrarily larger. Large batches use several keys per word, at the cost of a
    false positive rate of about 0.4%.
    """
    target_words = max(
        min(num_keys, BULK_ROWS.of(spark)), num_keys // BLOOM_KEYS_PER_WORD
    )
    return min(target_words + 1, BLOOM_FILTER_WORDS.of(spark))


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the size estimate from `explain("cost")`, capped at the total input file size.

    Spark estimates a join's size as the product of its inputs. The joins measured here are
    lookups, which add no rows.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    plan_size, *scan_sizes = (
        int(str(node.stats().sizeInBytes()))
        for node in (plan, *map(scans.apply, range(scans.size())))
    )
    return min(plan_size, sum(scan_sizes))
