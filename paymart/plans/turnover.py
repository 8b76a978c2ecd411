"""Daily mart metrics: completed turnover per currency, converted to the base currency."""

from collections.abc import Collection
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions import money
from paymart.functions.events import DONE, fact_has_status
from paymart.functions.times import date_of, days_around, load_window_dates
from paymart.operators.joins import broadcast_if_small
from paymart.operators.lookup import with_dimension_values
from paymart.operators.runs import DailyRuns, is_known_on
from paymart.storage.warehouse import TableSource

DAY_AND_CURRENCY = list(schema.MART.key)


class RateMatch(StrEnum):
    """Strategy for matching exchange rates to a payment.

    WINDOW matches every rate from the day's midnight through the next, and counts the payment once
    per rate. With one quote at each midnight this roughly doubles the turnover, but it is how the
    published history was computed. SAME_DAY matches only the latest rate on the payment's date.
    """

    WINDOW = "window"
    SAME_DAY = "same_day"


def get_completed_payments(
    tables: TableSource, days: Collection[date] | None = None
) -> DataFrame:
    """Return 'done' facts in a known currency, adding `currency_from` (its code) and `date_update`."""
    completed_df = tables.read(schema.FACTS, days).where(fact_has_status(DONE))
    return (
        with_dimension_values(completed_df, tables, [schema.CURRENCY_FK])
        .withColumnRenamed("currency_code", "currency_from")
        .withColumn("date_update", date_of("transaction_dt"))
    )


def get_rates_to_base(
    tables: TableSource,
    base: int = schema.BASE_CURRENCY,
    days: Collection[date] | None = None,
    runs: DailyRuns | None = None,
) -> DataFrame:
    """Return direct rates from other currencies to the base: `currency_from`, `rate_dt`, `rate`.

    If `runs` is set, also add `known_from`, the first of those runs in which the rate was available.
    """
    quotes_df = with_dimension_values(
        tables.read(schema.RATES, days), tables, schema.RATES.foreign_keys
    )
    extra_columns = [runs.known_from().alias("known_from")] if runs else []
    rates_df = get_quotes_to_base(
        quotes_df.withColumnRenamed("update_dt", "date_update"), base, *extra_columns
    )
    return broadcast_if_small(rates_df)


def get_quotes_to_base(
    quotes_df: DataFrame, base: int = schema.BASE_CURRENCY, *extra_columns: Column
) -> DataFrame:
    """Return direct rates like `get_rates_to_base`, but from quotes in the staging schema."""
    converts_to_base = (F.col("currency_code_with") == base) & (
        F.col("currency_code") != base
    )
    return quotes_df.where(converts_to_base).select(
        F.col("currency_code").alias("currency_from"),
        F.col("date_update").alias("rate_dt"),
        F.col("currency_with_div").alias("rate"),
        *extra_columns,
    )


def match_rates(rates_df: DataFrame, rate_match: RateMatch) -> DataFrame:
    """Return one row per `date_update`, `currency_from` and rate applicable to that day's payments."""
    use_window = RateMatch(rate_match) is RateMatch.WINDOW
    payment_date = (
        F.explode(load_window_dates("rate_dt")) if use_window else date_of("rate_dt")
    )
    matched_df = rates_df.withColumn("date_update", payment_date)
    if "known_from" in rates_df.columns:
        matched_df = matched_df.where(is_known_on("date_update")).drop("known_from")
    if use_window:
        return matched_df
    latest_then_smallest = F.struct("rate_dt", -F.col("rate"))
    return matched_df.groupBy(DAY_AND_CURRENCY).agg(
        F.max("rate_dt").alias("rate_dt"),
        F.max_by("rate", latest_then_smallest).alias("rate"),
    )


def aggregate_daily_rates(rates_df: DataFrame, rate_match: RateMatch) -> DataFrame:
    """Return the count and sum (as `rate`) of the matching rates per day and currency."""
    return (
        match_rates(rates_df, rate_match)
        .groupBy(DAY_AND_CURRENCY)
        .agg(F.count("*").alias("rates_matched"), F.sum("rate").alias("rate"))
    )


def value_in_base(amount: Column, base: int = schema.BASE_CURRENCY) -> Column:
    """Convert an amount at the row's `rate`, using 1 for the base currency and 0 for a null rate."""
    rate = F.when(F.col("currency_from") == base, 1).otherwise(
        F.coalesce("rate", F.lit(0))
    )
    return money.convert_amount(amount, rate)


def convert_to_base(
    tables: TableSource, rate_match: RateMatch, base: int = schema.BASE_CURRENCY
) -> DataFrame:
    """Return the mart's row-level detail: completed payments left-joined to each matching rate."""
    rates_df = match_rates(get_rates_to_base(tables, base), rate_match)
    return (
        get_completed_payments(tables)
        .join(rates_df, DAY_AND_CURRENCY, "left")
        .withColumn("amount_base", value_in_base(money.to_decimal("amount"), base))
    )


def compute_daily_totals(payments_df: DataFrame) -> DataFrame:
    """Aggregate unconverted totals per day and currency. Spark prunes unused aggregates."""
    return payments_df.groupBy(DAY_AND_CURRENCY).agg(
        money.total(money.to_decimal("amount")).alias("native_total"),
        F.count("*").alias("payments"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_distinct("account_from").alias("senders"),
    )


def with_mart_metrics(
    totals_df: DataFrame,
    rates_df: DataFrame,
    rate_match: RateMatch,
    base: int = schema.BASE_CURRENCY,
) -> DataFrame:
    """Add the mart's metric columns to the daily totals, rounding only as the final step.

    Payments with the same day and currency share their rates, so converting the sum equals summing
    the converted rows. This avoids joining the facts to the rates and the resulting fan-out.
    """
    base_total = value_in_base(F.col("native_total"), base)
    total_type = schema.MART.field("amount_total").type
    average_type = schema.MART.field("avg_transactions_per_account").type
    metrics = {
        "amount_total": money.round_to_decimal(base_total, total_type),
        "cnt_transactions": F.col("transactions"),
        "avg_transactions_per_account": money.rounded_ratio(
            "rows", "senders", average_type
        ),
        "cnt_accounts_make_transactions": F.col("senders"),
    }
    return (
        totals_df.join(
            aggregate_daily_rates(rates_df, rate_match), DAY_AND_CURRENCY, "left"
        )
        .withColumn("rows", F.col("payments") * F.coalesce("rates_matched", F.lit(1)))
        .withColumns(metrics)
    )


def global_metrics(
    tables: TableSource,
    rate_match: RateMatch,
    days: Collection[date] | None = None,
    base: int = schema.BASE_CURRENCY,
    runs: DailyRuns | None = None,
) -> DataFrame:
    """Compute the mart rows for the given days, or for the full history if `days` is None.

    If `runs` is set, each day uses only the rates stored as of the end of its own run.
    """
    totals_df = compute_daily_totals(get_completed_payments(tables, days))
    rate_days = None if days is None else days_around(days, after=timedelta(days=1))
    rates_df = get_rates_to_base(tables, base, rate_days, runs)
    return with_mart_metrics(totals_df, rates_df, rate_match, base).select(
        schema.MART.columns
    )
