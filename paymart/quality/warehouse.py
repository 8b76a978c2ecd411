"""Post-load data quality checks: warehouse consistency and reconciliation with the source."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions import money
from paymart.functions.events import (
    QUEUED,
    all_not_null,
    has_status,
    has_valid_accounts,
)
from paymart.functions.times import date_of, midnight
from paymart.limits import is_large
from paymart.operators.history import TableHistory
from paymart.operators.lookup import with_dimension_ids
from paymart.operators.skew import summarise_groups
from paymart.plans import turnover
from paymart.plans.turnover import DAY_AND_CURRENCY, RateMatch
from paymart.storage.scratch import ScratchSpace, save
from paymart.storage.spec import TableSpec
from paymart.storage.warehouse import TableSource

# Composite key that identifies a member across all dimensions.
MEMBER_KEYS = ["table_name", "member_id"]


def find_broken_foreign_keys(tables: TableSource) -> DataFrame:
    """Return referential integrity violations, one per stored row and orphaned foreign key.

    When the dimensions are large, only the distinct key values are shuffled, not the child rows.
    """
    references_df = _get_references(tables)
    members_df = _get_dimension_members(tables).select(MEMBER_KEYS)
    if is_large(members_df):
        missing_keys = save(
            references_df.select(MEMBER_KEYS)
            .distinct()
            .join(members_df, MEMBER_KEYS, "left_anti")
        )
        orphans_df = references_df.join(missing_keys.rows, MEMBER_KEYS, "left_semi")
    else:
        orphans_df = references_df.join(members_df, MEMBER_KEYS, "left_anti")
    missing_id = F.col("member_id").alias("missing_id")
    return orphans_df.select("child_table", "child_column", "row_id", missing_id)


def find_unused_members(tables: TableSource) -> DataFrame:
    """Return the dimension members that no stored row references."""
    used_df = (
        _get_references(tables)
        .select(MEMBER_KEYS)
        .distinct()
        .withColumn("is_used", F.lit(True))
    )
    # Use a left join and filter: Spark would repeat an anti-join, and its scans, for each dimension.
    return (
        _get_dimension_members(tables)
        .join(used_df, MEMBER_KEYS, "left")
        .where("is_used IS NULL")
        .drop("is_used")
    )


def _get_references(tables: TableSource) -> DataFrame:
    """Return all foreign key references to dimension members, scanning each child table once."""

    def read_references(child: TableSpec) -> DataFrame:
        fk_structs = [
            F.struct(
                F.lit(fk.column).alias("child_column"),
                F.lit(fk.parent.name).alias("table_name"),
                F.col(fk.column).alias("member_id"),
            )
            for fk in child.foreign_keys
        ]
        id_columns = F.lit(child.name).alias("child_table"), F.col(child.id).alias(
            "row_id"
        )
        return tables.read(child).select(*id_columns, F.inline(F.array(*fk_structs)))

    return reduce(
        DataFrame.union,
        [
            read_references(child)
            for child in schema.DETAIL_TABLES
            if child.foreign_keys
        ],
    )


def _get_dimension_members(tables: TableSource) -> DataFrame:
    def read_members(dimension: TableSpec) -> DataFrame:
        return tables.read(dimension).select(
            F.lit(dimension.name).alias("table_name"),
            F.col(dimension.id).alias("member_id"),
            F.col(*dimension.key).cast("string").alias("natural_key"),
        )

    return reduce(DataFrame.union, map(read_members, schema.DIMENSIONS))


def compute_load_freshness(
    facts_df: DataFrame, expected_lag_days: int = 1
) -> DataFrame:
    """Return fact counts and the event-to-load lag in days, per load date and source."""
    lag_days = F.datediff(date_of("load_dt"), date_of("transaction_dt"))
    return facts_df.groupBy(date_of("load_dt").alias("load_date"), "load_src").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(date_of("transaction_dt")).alias("event_days"),
        F.count_if(lag_days > expected_lag_days).alias("late_rows"),
        F.max(lag_days).alias("max_lag_days"),
    )


def count_event_outcomes(events: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Count all source rows by date and detail load outcome: loadable, or the drop reason."""
    operation_days_df = summarise_groups(
        events, ["operation_id"], _aggregate_operation_days
    )
    stored_df = transactions_df.select("operation_id", F.lit(True).alias("registers"))
    is_registered = F.bool_or("registers").over(Window.partitionBy("operation_id"))
    outcome = F.coalesce(
        "unusable", F.when(is_registered, "loadable").otherwise("never_queued")
    )
    return (
        operation_days_df.unionByName(stored_df, allowMissingColumns=True)
        .withColumn("fate", outcome)
        .dropna(subset="row_count")
        .groupBy("event_date", "fate")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count("operation_id").alias("operations"),
        )
    )


def _aggregate_operation_days(events: DataFrame) -> DataFrame:
    """Count events per operation, date and category (incomplete, invalid account or valid)."""
    is_complete = all_not_null(schema.EVENTS.columns)
    drop_reason = F.when(~is_complete, "incomplete").when(
        ~has_valid_accounts(), "bad_account"
    )
    return (
        events.groupBy(schema.EVENTS.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns({"event_date": date_of("transaction_dt"), "unusable": drop_reason})
        .groupBy("operation_id", "event_date", "unusable")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.bool_or(F.col("unusable").isNull() & has_status(QUEUED)).alias(
                "registers"
            ),
        )
    )


def late_event_days(
    events: DataFrame, tables: TableSource, loaded_until: date
) -> DataFrame:
    """Count events per date that are loaded, corrected (different timestamp or amount) or missing.

    Only events at or before the start of `loaded_until` are compared. Rerunning a day loads its
    missing events but ignores corrections. `queued_events` counts the missing events whose
    operation is already stored.
    """
    events = events.where(F.col("transaction_dt") <= midnight(loaded_until))
    ignored_columns = ("country", "transaction_type")
    compared_columns = [
        name for name in schema.EVENTS.columns if name not in ignored_columns
    ]
    join_keys = list(schema.FACTS.key)
    version = F.struct("transaction_dt", "amount")
    fact_history = TableHistory.of(tables, schema.FACTS)
    is_late = F.col("stored").isNull()
    versions_df = (
        events.where(has_valid_accounts() & all_not_null(compared_columns))
        .select(compared_columns)
        .distinct()
    )
    with ScratchSpace(tables.spark) as scratch:
        versions_df = with_dimension_ids(
            fact_history.prepared(versions_df, scratch),
            tables,
            schema.FACT_GRAIN,
            "left",
        )
        keyed_df = fact_history.prepared(
            versions_df.withColumnRenamed("status", "transaction_status"), scratch
        )
        return save(
            keyed_df.join(
                fact_history.rows_like(keyed_df).select(
                    *join_keys, version.alias("stored")
                ),
                join_keys,
                "left",
            )
            .groupBy(date_of("transaction_dt").alias("event_date"))
            .agg(
                F.count_if(version == F.col("stored")).alias("loaded_events"),
                F.count_if(version != F.col("stored")).alias("corrected_events"),
                F.count_if(is_late).alias("late_events"),
                F.count_if(is_late & F.col("transaction_id").isNotNull()).alias(
                    "queued_events"
                ),
            )
            .withColumn("needs_rerun", F.col("late_events") > 0)
        ).rows


def reconcile_mart(tables: TableSource, rate_match: RateMatch) -> DataFrame:
    """Compare the published totals and counts with those recomputed from the stored facts."""
    rates_df = turnover.aggregate_daily_rates(
        turnover.get_rates_to_base(tables), rate_match
    )
    base_total = money.round_to_decimal(
        turnover.value_in_base(F.col("native_total")), "decimal(38,2)"
    )
    computed_df = (
        turnover.compute_daily_totals(turnover.get_completed_payments(tables))
        .join(rates_df, DAY_AND_CURRENCY, "left")
        .withColumns(
            {"computed_total": base_total, "computed_count": F.col("transactions")}
        )
    )
    published_df = tables.read(schema.MART).withColumnsRenamed(
        {"amount_total": "published_total", "cnt_transactions": "published_count"}
    )
    totals_match = F.col("published_total") == F.col("computed_total")
    match_status = (
        F.when(F.col("published_count").isNull(), "unpublished")
        .when(F.col("computed_count").isNull(), "unsupported")
        .when(
            totals_match & (F.col("published_count") == F.col("computed_count")),
            "equal",
        )
        .otherwise("different")
    )
    metric_columns = [
        "published_total",
        "computed_total",
        "published_count",
        "computed_count",
    ]
    return published_df.join(computed_df, DAY_AND_CURRENCY, "full").select(
        *DAY_AND_CURRENCY, *metric_columns, match_status.alias("verdict")
    )
