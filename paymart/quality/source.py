"""Pre-load data quality checks that need only the source data."""

import logging
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.events import (
    QUEUED,
    all_not_null,
    has_status,
    has_valid_accounts,
)
from paymart.functions.times import date_of, epoch_micros, load_window_dates
from paymart.operators.skew import summarise_groups
from paymart.storage.spec import Field, TableSpec
from paymart.storage.table import Table

log = logging.getLogger(__name__)

LABEL_COLUMNS = ("country", "status", "transaction_type")
INCOMPLETE_EVENTS = TableSpec(
    "incomplete_events",
    (*schema.STAGED_EVENTS.fields, Field("missing_fields", schema.TEXT)),
)


def validate_transactions(events: DataFrame, quarantine: Table) -> bool:
    """Overwrite the quarantine table with events that have null fields; return True if none do."""
    columns = schema.EVENTS.columns
    missing_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in columns)
    )
    incomplete_df = events.where(~all_not_null(columns)).withColumn(
        "missing_fields", missing_fields
    )
    incomplete_count = quarantine.replace(incomplete_df)
    if incomplete_count:
        log.warning(
            "validation failed: %d events lack a required field", incomplete_count
        )
    else:
        log.info("validation passed")
    return incomplete_count == 0


def profile_completeness(events: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count per date and column."""

    def build_column_struct(field: Field) -> Column:
        value = (
            epoch_micros(field.name) if field.type == schema.TIME else F.col(field.name)
        )
        is_text = field.type == schema.TEXT
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (value if is_text else F.lit(None).cast(schema.TEXT)).alias("text"),
            (F.lit(None).cast(schema.INTEGER) if is_text else value).alias("number"),
        )

    unpivot_expr = F.inline(F.array(*map(build_column_struct, schema.EVENTS.fields)))
    unpivoted_df = events.select(
        date_of("transaction_dt").alias("event_date"), unpivot_expr
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    return (
        unpivoted_df.groupBy(unpivoted_df.columns)
        .count()
        .groupBy("event_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )


def find_key_conflicts(events: DataFrame) -> DataFrame:
    """Return the keys with multiple distinct rows in a single daily load, per target table."""
    valid_df = events.where(
        has_valid_accounts() & all_not_null(["operation_id", "transaction_dt"])
    )
    return summarise_groups(
        valid_df, ["operation_id"], _find_fact_and_transaction_conflicts
    )


def _find_fact_and_transaction_conflicts(events: DataFrame) -> DataFrame:
    events = events.withColumn(
        "load_day", F.explode(load_window_dates("transaction_dt"))
    )
    fact_key = [*(fk.source for fk in schema.FACT_GRAIN), "status"]
    with_currency_df = events.dropna(subset="currency_code")
    queued_df = events.where(has_status(QUEUED))
    return _find_table_conflicts(
        schema.FACTS, with_currency_df, fact_key, ["country", "amount"]
    ).unionByName(
        _find_table_conflicts(
            schema.TRANSACTIONS, queued_df, ["operation_id"], ["transaction_type"]
        ),
        allowMissingColumns=True,
    )


def _find_table_conflicts(
    target: TableSpec, df: DataFrame, key_columns: list[str], value_columns: list[str]
) -> DataFrame:
    return (
        df.select("load_day", *key_columns, *value_columns, "transaction_dt")
        .distinct()
        .groupBy("load_day", *key_columns)
        .agg(F.count("*").alias("variants"))
        .where(F.col("variants") > 1)
        .select(F.lit(target.name).alias("target_table"), "*")
    )


def find_oversized_values(events: DataFrame) -> DataFrame:
    """Return each distinct string over the detail layer's length limit and whether it fits staging."""
    column_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.when(F.length(field.name) > field.width, F.col(field.name)).alias(
                "too_wide_value"
            ),
            schema.STAGED_EVENTS.field(field.name)
            .too_wide()
            .isNull()
            .alias("fits_staging"),
        )
        for field in schema.LOADABLE_EVENTS.fields
        if field.width
    ]
    width_violation = F.coalesce(
        *(f.too_wide() for f in schema.LOADABLE_EVENTS.fields if f.width)
    )
    return (
        events.where(width_violation.isNotNull())
        .select(F.inline(F.array(*column_structs)))
        .dropna(subset="too_wide_value")
        .groupBy(
            "column_name", "too_wide_value", F.length("too_wide_value").alias("width")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.bool_and("fits_staging").alias("fits_staging"),
        )
    )


def find_label_variants(
    events: DataFrame, label_columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels differing only in case, padding or Unicode form, with the most frequent spelling."""

    # Spark has no built-in Unicode normalization. The UDF runs only on the distinct spellings.
    @F.pandas_udf("string")
    def normalize_nfc(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFC")

    variant_window = Window.partitionBy("column_name", "normal_form")
    most_frequent = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    return (
        events.unpivot([], list(label_columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("normal_form", normalize_nfc(F.lower(F.trim("spelling"))))
        .withColumn("spellings", F.count("*").over(variant_window))
        .withColumn("preferred", most_frequent.over(variant_window))
        .where(F.col("spellings") > 1)
        .select("column_name", "spelling", "normal_form", "row_count", "preferred")
    )
