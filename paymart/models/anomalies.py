"""Score and rank daily sender activity by its deviation from the sender's own history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.events import (
    QUEUED,
    all_not_null,
    has_status,
    has_valid_accounts,
)
from paymart.functions.money import log_magnitude
from paymart.functions.times import date_of
from paymart.operators.ordered import OrderedGroups
from paymart.storage.scratch import save

BEHAVIOR_FEATURES = ("hour", "country", "receiver", "amount")
ACCOUNT_DAY_KEYS = ["account_number", "activity_date"]


def compute_anomaly_scores(events: DataFrame) -> DataFrame:
    """Score each sender's daily activity against its history and rank senders within each day.

    For each feature, a payment's surprisal is ln((m + 1) / (c + 1)), where c counts the sender's
    prior payments with the same value and m is the mean of that count over the values it has used.
    A first foreign payment therefore scores high after years of domestic ones, while a new receiver
    does not for a sender that always pays new ones. Daily surprisal is the mean over the day's
    payments, floored at 0, and the score sums the four features. Senders with no history score 0.
    """
    surprisal_columns = [f"{feature}_surprise" for feature in BEHAVIOR_FEATURES]
    daily_scores = (
        _compute_surprisal(_count_daily_feature_values(events))
        .groupBy(*ACCOUNT_DAY_KEYS, "payments", "earlier_payments")
        .agg(
            *(
                F.max(F.when(F.col("habit") == feature_index, F.col("surprise"))).alias(
                    name
                )
                for feature_index, name in enumerate(surprisal_columns)
            )
        )
        .withColumn("score", sum(map(F.col, surprisal_columns)))
    )
    scores = save(daily_scores).rows.withColumn("descending", -F.round("score", 9))
    ordered_scores = OrderedGroups.of(
        scores, ["activity_date"], ["descending", "account_number"]
    )
    return ordered_scores.with_running_sums(rank_in_day=F.lit(1)).rows.drop(
        "descending"
    )


def _count_daily_feature_values(events: DataFrame) -> DataFrame:
    """Count payments by sender, day, feature and feature value."""
    payment_columns = [
        "account_number_from",
        "account_number_to",
        "country",
        "currency_code",
        "amount",
    ]
    feature_exprs = {
        "hour": F.floor(F.hour("queued_at") / 4),
        "country": F.xxhash64("country"),
        "receiver": F.col("account_number_to"),
        "amount": F.xxhash64("currency_code", F.floor(log_magnitude("amount"))),
    }
    return (
        events.where(
            has_status(QUEUED)
            & has_valid_accounts()
            & all_not_null(schema.EVENTS.columns)
        )
        .groupBy("operation_id", *payment_columns)
        .agg(F.min("transaction_dt").alias("queued_at"))
        .select(
            F.col("account_number_from").alias("account_number"),
            date_of("queued_at").alias("activity_date"),
            F.posexplode(
                F.array(*(feature_exprs[feature] for feature in BEHAVIOR_FEATURES))
            ).alias("habit", "value"),
        )
        .groupBy(*ACCOUNT_DAY_KEYS, "habit", "value")
        .agg(F.count("*").alias("uses"))
    )


def _compute_surprisal(value_counts: DataFrame) -> DataFrame:
    prior_count = F.col("earlier_uses")
    mean_prior_count = F.try_divide(
        "earlier_payments", _before("new_values", "account_number", "habit")
    )
    surprisal = F.log1p(mean_prior_count) - F.col("familiarity") / F.col("payments")
    return (
        value_counts.withColumn(
            "earlier_uses", _before("uses", "account_number", "habit", "value")
        )
        .groupBy(*ACCOUNT_DAY_KEYS, "habit")
        .agg(
            F.sum("uses").alias("payments"),
            F.count_if(prior_count == 0).alias("new_values"),
            F.sum(F.col("uses") * F.log1p(prior_count)).alias("familiarity"),
        )
        .withColumn("earlier_payments", _before("payments", "account_number", "habit"))
        .withColumn("surprise", F.greatest(surprisal, F.lit(0.0)))
    )


def _before(column: str, *partition_keys: str) -> Column:
    """Sum `column` over prior days. One row per day keeps even the busiest sender's window small."""
    window = Window.partitionBy(*partition_keys).orderBy("activity_date")
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
