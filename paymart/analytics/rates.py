"""Exchange rate quality checks and alternatives to the mart's currency conversion."""

from decimal import Decimal
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions import money
from paymart.functions.times import date_of, explode_date_range, midnight
from paymart.operators.as_of import as_of_join
from paymart.operators.lookup import with_dimension_values
from paymart.plans.turnover import (
    DAY_AND_CURRENCY,
    RateMatch,
    get_completed_payments,
    compute_daily_totals,
    aggregate_daily_rates,
    get_rates_to_base,
    value_in_base,
)
from paymart.storage.scratch import save
from paymart.storage.warehouse import TableSource

CURRENCY_PAIR_COLUMNS = ["currency_code", "currency_code_with"]


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Return the minimum `rate` and distinct rate count (`variants`) per pair and timestamp."""
    return (
        quotes.dropna()
        .groupBy(*CURRENCY_PAIR_COLUMNS, "date_update")
        .agg(
            F.min("currency_with_div").alias("rate"),
            F.count_distinct("currency_with_div").alias("variants"),
        )
    )


def find_suspect_quotes(
    quotes: DataFrame, max_relative_change: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find quotes that conflict, are non-positive or deviate too far from the previous quote."""
    rate = F.col("rate")
    previous_rate = F.col("previous_rate")
    is_jump = (previous_rate > 0) & (
        F.abs(rate - previous_rate) > previous_rate * max_relative_change
    )
    flags = {
        "is_conflict": F.col("variants") > 1,
        "is_nonpositive": rate <= 0,
        "is_jump": F.coalesce(is_jump, F.lit(False)),
    }
    pair_window = Window.partitionBy(CURRENCY_PAIR_COLUMNS).orderBy("date_update")
    return (
        deduplicate_quotes(quotes)
        .withColumn("previous_rate", F.lag(rate).over(pair_window))
        .withColumns(flags)
        .where(F.greatest(*flags))
        .select(
            *CURRENCY_PAIR_COLUMNS,
            "date_update",
            "rate",
            "previous_rate",
            "variants",
            *flags,
        )
    )


def build_rate_calendar(quotes: DataFrame) -> DataFrame:
    """Forward-fill each pair's daily closing rate from its first quote to the dataset's last day."""
    last_day = quotes.dropna().select(F.max(date_of("date_update"))).scalar()
    next_day = F.lead(date_of("quoted_at")).over(
        Window.partitionBy(CURRENCY_PAIR_COLUMNS).orderBy("quoted_at")
    )
    age_days = F.datediff("rate_date", date_of("quoted_at"))
    return (
        deduplicate_quotes(quotes)
        .withColumnRenamed("date_update", "quoted_at")
        .withColumn("closes_until", F.coalesce(F.date_sub(next_day, 1), last_day))
        .withColumn(
            "rate_date", explode_date_range(date_of("quoted_at"), F.col("closes_until"))
        )
        .select(
            *CURRENCY_PAIR_COLUMNS,
            "rate_date",
            "rate",
            "quoted_at",
            age_days.alias("age_days"),
        )
    )


def convert_as_of(
    tables: TableSource, base_currency: int = schema.BASE_CURRENCY
) -> DataFrame:
    """Convert each completed payment at the latest rate as of its timestamp.

    There is no staleness limit on rates. The converted amount is null if no rate is available.
    """
    payments = get_completed_payments(tables)
    rates = get_rates_to_base(tables, base_currency)
    identity_rate = F.lit(1).cast(schema.RATE)
    rate = F.when(F.col("currency_from") == base_currency, identity_rate).otherwise(
        F.col("rate")
    )
    return as_of_join(
        payments, rates, "currency_from", "transaction_dt", "rate_dt"
    ).select(
        "id",
        F.col("currency_from").alias("currency_code"),
        "amount",
        rate.alias("rate"),
        "rate_dt",
        money.convert_amount(money.to_decimal("amount"), rate).alias("amount_base"),
    )


def compute_rate_fanout_impact(
    tables: TableSource, base_currency: int = schema.BASE_CURRENCY
) -> DataFrame:
    """Measure overstatement from window versus same-day matching per day and foreign currency."""
    rates = get_rates_to_base(tables, base_currency)
    base_total = value_in_base(F.col("native_total"), base_currency)
    same_day_rates = aggregate_daily_rates(rates, RateMatch.SAME_DAY).drop(
        "rates_matched"
    )
    passthrough_cols = [*DAY_AND_CURRENCY, "native_total", "rates_matched"]
    return (
        compute_daily_totals(_get_foreign_currency_payments(tables, base_currency))
        .join(aggregate_daily_rates(rates, RateMatch.WINDOW), DAY_AND_CURRENCY, "left")
        .select(*passthrough_cols, base_total.alias("window_total"))
        .join(same_day_rates, DAY_AND_CURRENCY, "left")
        .select(*passthrough_cols, "window_total", base_total.alias("same_day_total"))
        .withColumn("overstatement", F.col("window_total") - F.col("same_day_total"))
        .fillna({"rates_matched": 0})
    )


def estimate_missing_rate_exposure(
    tables: TableSource, base_currency: int = schema.BASE_CURRENCY
) -> DataFrame:
    """Estimate daily currency totals that the mart values at zero, using the latest prior rate."""
    rates = get_rates_to_base(tables, base_currency)
    unmatched_payments = _get_foreign_currency_payments(tables, base_currency).join(
        aggregate_daily_rates(rates, RateMatch.WINDOW), DAY_AND_CURRENCY, "left_anti"
    )
    totals = compute_daily_totals(unmatched_payments).withColumn(
        "opening", midnight(F.col("date_update"))
    )
    return as_of_join(totals, rates, "currency_from", "opening", "rate_dt").select(
        *DAY_AND_CURRENCY,
        "payments",
        "senders",
        "native_total",
        F.col("rate_dt").alias("last_rate_dt"),
        money.convert_amount(F.col("native_total"), F.col("rate")).alias(
            "estimated_total"
        ),
    )


def convert_via_cross_rates(
    tables: TableSource, base_currency: int = schema.BASE_CURRENCY
) -> DataFrame:
    """Convert daily turnover to the base currency at the best rate among the shortest paths."""
    is_base = F.col("currency_from") == base_currency
    hops = F.when(is_base, 0).otherwise(F.col("hops"))
    rate = F.when(is_base, 1.0).otherwise(F.col("rate"))
    return (
        compute_daily_totals(get_completed_payments(tables))
        .join(
            compute_cross_rates(_get_daily_conversion_rates(tables), base_currency),
            DAY_AND_CURRENCY,
            "left",
        )
        .select(
            *DAY_AND_CURRENCY,
            hops.alias("hops"),
            rate.alias("rate"),
            (F.col("native_total").cast("double") * rate).alias("amount_total"),
        )
    )


def compute_cross_rates(conversions: DataFrame, base_currency: int) -> DataFrame:
    """Find the shortest conversion path to the base currency for each day and currency.

    Runs a breadth-first search from the base currency for all days at once. Returns the minimum
    `hops` and the highest `rate` among paths of that length.
    """
    edges = save(conversions.where(F.col("currency_from") != base_currency)).rows
    direct_edges = edges.where(F.col("currency_to") == base_currency)
    levels = [direct_edges.select(*DAY_AND_CURRENCY, F.lit(1).alias("hops"), "rate")]
    for hops in count(2):
        visited = reduce(DataFrame.union, levels)
        frontier = (
            levels[-1].drop("hops").toDF("date_update", "currency_to", "onward_rate")
        )
        level = save(
            edges.join(frontier, ["date_update", "currency_to"])
            .join(visited, DAY_AND_CURRENCY, "left_anti")
            .groupBy(*DAY_AND_CURRENCY, F.lit(hops).alias("hops"))
            .agg(F.max(F.col("rate") * F.col("onward_rate")).alias("rate"))
        )
        if not level.count:
            return visited
        levels.append(level.rows)


def _get_daily_conversion_rates(tables: TableSource) -> DataFrame:
    """Return daily closing rates per directed pair, falling back to the inverted reverse quote."""
    rate = F.col("currency_with_div").cast("double")

    def build_edge(source_col: str, target_col: str, edge_rate, is_quoted: bool):
        return F.struct(
            F.col(source_col).alias("currency_from"),
            F.col(target_col).alias("currency_to"),
            edge_rate.alias("rate"),
            F.lit(is_quoted).alias("quoted"),
        )

    edges = F.array(
        build_edge(*CURRENCY_PAIR_COLUMNS, rate, True),
        build_edge(*reversed(CURRENCY_PAIR_COLUMNS), 1 / rate, False),
    )
    return (
        with_dimension_values(
            tables.read(schema.RATES), tables, schema.RATES.foreign_keys
        )
        .where((rate > 0) & (F.col("currency_code") != F.col("currency_code_with")))
        .select(date_of("update_dt").alias("date_update"), "update_dt", F.inline(edges))
        .groupBy(*DAY_AND_CURRENCY, "currency_to")
        .agg(F.max_by("rate", F.struct("quoted", "update_dt")).alias("rate"))
    )


def _get_foreign_currency_payments(
    tables: TableSource, base_currency: int
) -> DataFrame:
    return get_completed_payments(tables).where(F.col("currency_from") != base_currency)
