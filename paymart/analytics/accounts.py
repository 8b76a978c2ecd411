"""Account reports: balances, netting, top senders, activity and risk indicators."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions import money
from paymart.functions.events import (
    DONE,
    QUEUED,
    all_not_null,
    fact_has_status,
    has_status,
    is_valid_account,
    has_valid_accounts,
)
from paymart.functions.times import date_of, explode_date_range, epoch_micros
from paymart.operators.lookup import with_dimension_values
from paymart.operators.ordered import OrderedGroups, with_preceding_sums
from paymart.plans.turnover import get_completed_payments
from paymart.storage.warehouse import TableSource


def compute_account_balances(facts: DataFrame) -> DataFrame:
    """Compute inflows, outflows and the running balance per account, currency and day."""
    amount = money.to_decimal("amount")

    def build_leg(account_col: str, received: Column, sent: Column) -> Column:
        return F.struct(
            F.col(account_col).alias("account_id"),
            received.alias("in"),
            sent.alias("out"),
        )

    legs = F.array(
        build_leg("account_to", amount, F.lit(0)),
        build_leg("account_from", F.lit(0), amount),
    )
    # The window runs over daily aggregates, so even a high-volume account has one row per day.
    balance_window = Window.partitionBy("account_id", "currency_id").orderBy(
        "balance_date"
    )
    return (
        facts.where(fact_has_status(DONE))
        .select(
            "currency_id",
            date_of("transaction_dt").alias("balance_date"),
            F.inline(legs),
        )
        .groupBy("account_id", "currency_id", "balance_date")
        .agg(
            money.total(F.col("in")).alias("received"),
            money.total(F.col("out")).alias("sent"),
        )
        .withColumn(
            "balance", F.sum(F.col("received") - F.col("sent")).over(balance_window)
        )
    )


def compute_bilateral_netting(facts: DataFrame) -> DataFrame:
    """Net daily payments per account pair and currency to what the lower ID owes the higher ID."""
    sender = F.col("account_from")
    receiver = F.col("account_to")
    amount = money.to_decimal("amount")
    return (
        facts.where(fact_has_status(DONE) & (sender != receiver))
        .groupBy(
            date_of("transaction_dt").alias("settle_date"),
            "currency_id",
            F.least(sender, receiver).alias("account_low"),
            F.greatest(sender, receiver).alias("account_high"),
        )
        .agg(
            F.count("*").alias("payments"),
            money.total(F.abs(amount)).alias("gross_amount"),
            money.total(F.when(sender < receiver, amount).otherwise(-amount)).alias(
                "net_amount"
            ),
        )
    )


def get_top_senders(tables: TableSource, top_n: int = 10) -> DataFrame:
    """Return the top senders by amount per month and currency, with their payment count share."""
    group_cols = ["month_start", "currency_code"]
    totals = (
        get_completed_payments(tables)
        .groupBy(
            F.trunc("date_update", "month").alias("month_start"),
            F.col("currency_from").alias("currency_code"),
            "account_from",
        )
        .agg(
            money.total(money.to_decimal("amount")).alias("native_total"),
            F.count("*").alias("payments"),
        )
    )
    senders = with_dimension_values(
        totals, tables, [schema.SENDER_FK]
    ).withColumnRenamed("account_number_from", "account_number")
    # Spark pushes the row_number limit down to each task before the shuffle.
    rank_window = Window.partitionBy(group_cols).orderBy(
        F.desc("native_total"), "account_number"
    )
    share = (F.col("payments") / F.col("all_payments")).alias("payment_share")
    return (
        senders.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(
            senders.groupBy(group_cols).agg(F.sum("payments").alias("all_payments")),
            group_cols,
        )
        .select(
            *group_cols, "place", "account_number", "native_total", "payments", share
        )
    )


def get_queued_events(events: DataFrame) -> DataFrame:
    """Return `account_number`, `operation_id` and `queued_at` for each valid 'queued' event."""
    is_valid = is_valid_account("account_number_from") & all_not_null(
        ["operation_id", "transaction_dt"]
    )
    return events.where(has_status(QUEUED) & is_valid).select(
        F.col("account_number_from").alias("account_number"),
        "operation_id",
        F.col("transaction_dt").alias("queued_at"),
    )


def compute_sender_velocity(events: DataFrame) -> DataFrame:
    """Compute each sender's peak operation count in a rolling hour and when it first occurred.

    Each operation emits +1 when queued and -1 an hour later, so the rolling count is a running
    sum of these deltas. A sliding window frame would rescan the hour for every row.
    """

    def build_deltas(queued: DataFrame) -> DataFrame:
        expiry = F.col("at") + F.lit(timedelta(hours=1))
        return (
            queued.groupBy("account_number", "operation_id")
            .agg(F.min("queued_at").alias("at"))
            .withColumn("step", F.explode(F.lit([1, -1])))
            .withColumn("at", F.when(F.col("step") > 0, F.col("at")).otherwise(expiry))
            .select(
                "account_number", "at", "step", F.hash("operation_id").alias("tiebreak")
            )
        )

    # Expiries sort first on timestamp ties, so the running sum never overstates the true count.
    return (
        OrderedGroups.of(
            get_queued_events(events),
            ["account_number"],
            ["at", "step", "tiebreak"],
            build_deltas,
        )
        .with_running_sums(load=F.col("step"))
        .rows.where(F.col("step") > 0)
        .groupBy("account_number")
        .agg(
            F.count("*").alias("operations"),
            F.max("load").alias("peak_per_hour"),
            F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"),
        )
    )


def find_unusual_amounts(
    facts: DataFrame, factor: int = 3, min_prior_payments: int = 3
) -> DataFrame:
    """Find completed payments above `factor` times the sender's prior mean, by absolute amount."""
    payments = facts.where(fact_has_status(DONE)).select(
        "id",
        "account_from",
        "currency_id",
        "amount",
        epoch_micros("transaction_dt").alias("at"),
    )
    abs_amount = F.abs(money.to_decimal("amount"))
    prior_count = F.col("earlier_payments")
    group_cols = ["account_from", "currency_id"]
    history = with_preceding_sums(
        payments, group_cols, "at", earlier_payments=F.lit(1), earlier_size=abs_amount
    )
    prior_mean = (F.col("earlier_size").cast("double") / prior_count).alias(
        "earlier_mean"
    )
    return history.where(
        (prior_count >= min_prior_payments)
        & (abs_amount * prior_count > F.col("earlier_size") * factor)
    ).select(
        "id", "account_from", "currency_id", "amount", "earlier_payments", prior_mean
    )


def count_rolling_active_senders(
    events: DataFrame,
    first_day: date,
    last_day: date,
    window_sizes: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Count exact distinct senders per currency and date over trailing N-day windows.

    Each activity record is valid only until the sender's next active day. No sender is counted
    twice on a date, so the distinct counts reduce to sums over a small pre-aggregated table.
    """
    daily_activity = (
        _get_completed_events(events)
        .dropna(subset="currency_code")
        .select("currency_code", "sender", "day")
        .distinct()
    )
    next_day = F.lead("day").over(
        Window.partitionBy("currency_code", "sender").orderBy("day")
    )
    validity_days = F.least(F.datediff(next_day, "day"), F.lit(max(window_sizes)))
    sender_counts = (
        daily_activity.withColumn("days", validity_days)
        .groupBy("currency_code", "day", "days")
        .count()
    )
    age_days = F.datediff("report_date", "day")

    def count_senders(window_size: int) -> Column:
        in_window = (age_days >= 0) & (age_days < F.least("days", F.lit(window_size)))
        return F.sum(F.when(in_window, F.col("count")).otherwise(0)).alias(
            f"senders_{window_size}d"
        )

    return (
        sender_counts.withColumn("report_date", explode_date_range(first_day, last_day))
        .groupBy("report_date", "currency_code")
        .agg(*map(count_senders, window_sizes))
    )


def compute_sender_retention(events: DataFrame) -> DataFrame:
    """Compute weekly sender retention, with cohorts based on the first completed payment."""
    weekly_activity = (
        _get_completed_events(events)
        .select("sender", F.trunc("day", "week").alias("week"))
        .distinct()
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        weekly_activity.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("sender"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_senders"))
        .withColumn(
            "cohort_size",
            F.max("active_senders").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_senders") / F.col("cohort_size"))
    )


def _get_completed_events(events: DataFrame) -> DataFrame:
    is_valid = has_valid_accounts() & all_not_null(["transaction_dt"])
    return events.where(has_status(DONE) & is_valid).select(
        "currency_code",
        F.col("account_number_from").alias("sender"),
        date_of("transaction_dt").alias("day"),
    )
