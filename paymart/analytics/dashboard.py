"""Dashboard reports: turnover at grains beyond the daily mart, trends and audit samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions import money
from paymart.functions.events import DONE, REVERSED, fact_has_status
from paymart.functions.times import date_of, explode_periods
from paymart.operators.cube import cube_count_distinct
from paymart.operators.lookup import with_dimension_values
from paymart.plans.turnover import (
    DAY_AND_CURRENCY,
    RateMatch,
    get_completed_payments,
    convert_to_base,
    aggregate_daily_rates,
    get_rates_to_base,
    value_in_base,
)
from paymart.storage.scratch import ScratchSpace, save
from paymart.storage.warehouse import TableSource


def turnover_cube(tables: TableSource) -> DataFrame:
    """Build a base-currency turnover cube by month, country and type with exact distinct counts."""
    dimensions = ["month_start", "country_name", "trans_type"]
    converted = convert_to_base(tables, RateMatch.SAME_DAY)
    payments = (
        with_dimension_values(
            converted, tables, [schema.COUNTRY_FK, schema.OPERATION_FK, schema.TYPE_FK]
        )
        .withColumn("month_start", F.trunc("date_update", "month"))
        .withColumnsRenamed(
            {"country": "country_name", "transaction_type": "trans_type"}
        )
        .select(*dimensions, "transaction_id", "account_from", "amount_base")
    )
    with ScratchSpace(tables.spark) as scratch:
        return save(_aggregate_metrics(scratch.save(payments).rows, dimensions)).rows


def _aggregate_metrics(payments: DataFrame, dimensions: list[str]) -> DataFrame:
    group_totals = payments.groupBy(dimensions).agg(
        F.sum("amount_base").alias("amount_total")
    )
    amounts = group_totals.cube(dimensions).agg(
        F.sum("amount_total").alias("amount_total")
    )
    transactions = cube_count_distinct(
        payments, dimensions, "transaction_id", "transactions"
    )
    senders = cube_count_distinct(payments, dimensions, "account_from", "senders")
    return (
        amounts.unionByName(transactions, allowMissingColumns=True)
        .unionByName(senders, allowMissingColumns=True)
        .groupBy(dimensions)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("amount_total", "transactions", "senders")
            )
        )
    )


def compute_period_metrics(tables: TableSource) -> DataFrame:
    """Compute weekly and monthly metrics per currency.

    Distinct counts are not additive, so they cannot be rolled up from the daily mart.
    """
    transactions_per_sender = money.rounded_ratio(
        "transactions", "senders", "decimal(20,2)"
    )
    return (
        get_completed_payments(tables)
        .select("*", explode_periods(F.col("date_update"), "week", "month"))
        .groupBy("grain", "period_start", "currency_from")
        .agg(
            money.total(money.to_decimal("amount")).alias("native_total"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.count_distinct("account_from").alias("senders"),
        )
        .withColumn("transactions_per_sender", transactions_per_sender)
    )


def compute_net_turnover(tables: TableSource) -> DataFrame:
    """Compute daily turnover at same-day rates, both gross and net of reversals.

    The mart includes reversed payments. Here each reversal is matched to its payment by
    transaction, accounts and currency, and deducted on the payment's completion date regardless
    of when the reversal occurred.
    """
    join_keys = [foreign_key.column for foreign_key in schema.FACT_GRAIN]
    reversals = (
        tables.read(schema.FACTS).where(fact_has_status(REVERSED)).select(join_keys)
    )
    reversals = save(reversals.distinct().withColumn("is_reversed", F.lit(True))).rows
    amount = money.to_decimal("amount")
    return (
        get_completed_payments(tables)
        .join(reversals, join_keys, "left")
        .groupBy(DAY_AND_CURRENCY)
        .agg(
            F.count("*").alias("payments"),
            F.count("is_reversed").alias("reversed_payments"),
            money.total(amount).alias("gross_total"),
            money.total(F.when(F.col("is_reversed").isNull(), amount)).alias(
                "net_total"
            ),
        )
        .join(
            aggregate_daily_rates(get_rates_to_base(tables), RateMatch.SAME_DAY),
            DAY_AND_CURRENCY,
            "left",
        )
        .withColumns(
            {name: value_in_base(F.col(name)) for name in ("gross_total", "net_total")}
        )
        .drop("rates_matched", "rate")
    )


def compute_turnover_trends(mart: DataFrame) -> DataFrame:
    """Compute rolling seven-day turnover, week-over-week change and daily share per mart row."""
    amount = F.col("amount_total")
    currency_window = Window.partitionBy("currency_from").orderBy(
        F.unix_date("date_update")
    )
    week_ago_amount = F.max(amount).over(currency_window.rangeBetween(-7, -7))
    daily_total = F.sum(amount).over(Window.partitionBy("date_update"))
    week_change = F.try_divide(
        (amount - week_ago_amount).cast("double"), week_ago_amount.cast("double")
    )
    return mart.where(F.col("currency_from") != schema.PLACEHOLDER_CURRENCY).select(
        *schema.MART.key,
        amount,
        F.sum(amount).over(currency_window.rangeBetween(-6, 0)).alias("total_7d"),
        week_change.alias("week_change"),
        F.try_divide(amount.cast("double"), daily_total.cast("double")).alias(
            "day_share"
        ),
    )


def draw_audit_sample(facts: DataFrame, samples_per_group: int = 5) -> DataFrame:
    """Sample completed payments, stratified by day and currency and weighted by group size.

    Rows with the smallest MD5 digests of their IDs are selected, so an auditor can reproduce the
    sample on any system.
    """
    group_cols = ["event_date", "currency_id"]
    payments = facts.where(fact_has_status(DONE)).withColumn(
        "event_date", date_of("transaction_dt")
    )
    sample_window = Window.partitionBy(group_cols).orderBy(
        F.md5(F.col("id").cast("string")), "id"
    )
    weight = F.col("group_size") / F.least("group_size", F.lit(samples_per_group))
    return (
        payments.withColumn("draw", F.row_number().over(sample_window))
        .where(F.col("draw") <= samples_per_group)
        .join(
            payments.groupBy(group_cols).agg(F.count("*").alias("group_size")),
            group_cols,
        )
        .select("id", *group_cols, "amount", "group_size", weight.alias("weight"))
    )
