"""As-of join against a sparse time series, such as exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.times import date_of, explode_date_range
from paymart.operators.joins import broadcast_if_few_rows
from paymart.storage.scratch import save


def as_of_join(
    df: DataFrame, series: DataFrame, key: str, ts_col: str, valid_from: str
) -> DataFrame:
    """Left-join each row to its key's latest `series` row with `valid_from` at or before `ts_col`.

    The series' validity intervals are exploded by calendar day, making this an equi-join on key
    and day: each row is compared only with that day's entries, and `df` is never sorted. Rows after
    the end of the series use its last day. A single outlier date can produce many intervals, so
    they are counted before deciding whether to broadcast.
    """
    window = Window.partitionBy(key).orderBy(valid_from)
    last_valid_day = F.coalesce(date_of("valid_to"), date_of(valid_from))
    intervals = save(
        series.withColumn("valid_to", F.lead(valid_from).over(window))
        .withColumn(
            "valid_day", explode_date_range(date_of(valid_from), last_valid_day)
        )
        .withColumnRenamed(key, "series_key")
    )
    by_key = intervals.rows.groupBy(F.col("series_key").alias(key))
    last_days = by_key.agg(F.max("valid_day").alias("last_day"))
    join_conditions = [
        F.col(key) == F.col("series_key"),
        F.least(date_of(ts_col), "last_day") == F.col("valid_day"),
        F.col(valid_from) <= F.col(ts_col),
        F.col("valid_to").isNull() | (F.col(ts_col) < F.col("valid_to")),
    ]
    return (
        df.join(broadcast_if_few_rows(last_days, intervals.count), key, "left")
        .join(
            broadcast_if_few_rows(intervals.rows, intervals.count),
            join_conditions,
            "left",
        )
        .drop("last_day", "series_key", "valid_day", "valid_to")
    )
