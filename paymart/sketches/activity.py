"""Approximate distinct counts, quantiles and heavy hitters of events, using mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.events import (
    DONE,
    all_not_null,
    has_status,
    is_valid_account,
    has_valid_accounts,
)
from paymart.functions.times import date_of, explode_periods
from paymart.storage.spec import Field, TableSpec

# 2^15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
HLL_BITS = 15
# A KLL sketch of this size has a rank error of about 0.05%.
KLL_SIZE = 8000
# With this many counters, a frequent item's count error is below 0.03% of the total row count.
TRACKED_ACCOUNTS = 10_000
# Fan-in of the two-stage sketch merge, sized for up to a million input splits.
MERGE_GROUPS = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ROLES = {"sender": "account_number_from", "receiver": "account_number_to"}

DAILY_ACTIVITY = TableSpec(
    "daily_activity_sketches",
    (
        Field("event_date", schema.DATE),
        Field("currency_code", schema.INTEGER),
        Field("senders", "binary"),
        Field("operations", "binary"),
    ),
    sorted_by=("event_date",),
)


def build_daily_activity_sketches(events: DataFrame) -> DataFrame:
    """Build sender and operation HLL sketches from completed events, per day and currency.

    Late-arriving events need no recomputation: their sketches can be appended to the same day.
    """
    has_required_fields = all_not_null(
        ["operation_id", "currency_code", "transaction_dt"]
    )
    completed_df = events.where(
        has_status(DONE) & has_valid_accounts() & has_required_fields
    )
    # Hash the operation id first, because the sketch ignores empty strings.
    sketch_inputs = {
        "senders": F.col("account_number_from"),
        "operations": F.xxhash64("operation_id"),
    }
    return _aggregate_sketches(
        completed_df.withColumn("event_date", date_of("transaction_dt")),
        ["event_date", "currency_code"],
        build=[
            F.hll_sketch_agg(column, HLL_BITS).alias(name)
            for name, column in sketch_inputs.items()
        ],
        merge=[F.hll_union_agg(name).alias(name) for name in sketch_inputs],
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders and operations per day, week and month from the daily sketches."""
    return (
        sketches.select(
            "*", explode_periods(F.col("event_date"), "day", "week", "month")
        )
        .groupBy("grain", "period_start", "currency_code")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders"),
            F.hll_sketch_estimate(F.hll_union_agg("operations")).alias("operations"),
        )
    )


def estimate_amount_quantiles(
    events: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of the absolute amount of completed payments, per currency and type.

    Each estimate is an observed value, not an interpolation.
    """
    group_cols = ["currency_code", "transaction_type"]
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in quantiles.items()
    ]
    # abs() overflows on the minimum bigint, so clamp it to yield the maximum bigint instead.
    abs_amount = F.abs(F.greatest("amount", F.lit(1 - 2**63)))
    return _aggregate_sketches(
        events.where(has_status(DONE) & all_not_null([*group_cols, "amount"])),
        group_cols,
        build=[F.kll_sketch_agg_bigint(abs_amount, KLL_SIZE).alias("sketch")],
        merge=[F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch")],
    ).select(*group_cols, "row_count", *estimates)


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the accounts that appear in at least `min_share` of rows, as sender or as receiver.

    The threshold is lowered by 10%, which exceeds the sketch's error, to avoid false negatives.
    """
    threshold = 0.9 * min_share
    num_counters = max(TRACKED_ACCOUNTS, round(50 / min_share))
    accounts = (
        events.select(*(F.col(column).alias(role) for role, column in ROLES.items()))
        .unpivot([], list(ROLES), "account_role", "account_number")
        .where(is_valid_account("account_number"))
    )
    sketches = _aggregate_sketches(
        accounts,
        ["account_role"],
        build=[
            F.expr(f"approx_top_k_accumulate(account_number, {num_counters}) AS sketch")
        ],
        merge=[F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch")],
    )
    return (
        sketches.select(
            "*",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {round(2 / threshold)})")),
        )
        .where(F.col("count") >= threshold * F.col("row_count"))
        .select("account_role", "item", "count", "row_count")
        .toDF("account_role", "account_number", "estimated_rows", "total_rows")
    )


def _aggregate_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    build: Sequence[Column],
    merge: Sequence[Column],
) -> DataFrame:
    """Aggregate sketches and `row_count` per group in two stages, so no task merges every split."""
    return (
        df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(*group_cols, "merge_group")
        .agg(F.count("*").alias("row_count"), *build)
        .groupBy(*group_cols)
        .agg(F.sum("row_count").alias("row_count"), *merge)
    )
