import hashlib
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymart.functions import money, times
from paymart.functions.keys import hash_key
from tests.rows import at, make_event, make_df, collect_sorted, october


def evaluate(spark, expression, **columns):
    df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in columns.items()}
    )
    return df.select(expression).first()[0]


def time_literal(text):
    return F.lit(text).cast("timestamp_ntz")


def test_hash_key_is_reproducible_outside_spark(spark):
    digest = hashlib.md5("3:420-0:2:é\U0001f30d".encode()).hexdigest()
    key = hash_key("a", "b", "c", "d")
    assert evaluate(spark, key, a=420, b=None, c="", d="é\U0001f30d") == int(
        digest[:15], 16
    )
    assert evaluate(spark, hash_key("code"), code=420) == 257495381445265380


def test_hash_key_distinguishes_column_boundaries_and_nulls(spark):
    inputs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "-"),
        ("-", None),
        ("", None),
        (None, ""),
    ]
    assert len(
        {evaluate(spark, hash_key("a", "b"), a=a, b=b) for a, b in inputs}
    ) == len(inputs)


@pytest.mark.parametrize(
    ("value", "expected"), [("1.005", "1.01"), ("-1.005", "-1.01")]
)
def test_rounds_half_away_from_zero(spark, value, expected):
    rounded = money.round_to_decimal(F.col("value"), "decimal(16,2)")
    assert evaluate(spark, rounded, value=Decimal(value)) == Decimal(expected)


def test_rounded_ratio_avoids_floating_point_error(spark):
    ratio = money.rounded_ratio("a", "b", "decimal(10,2)")
    assert evaluate(spark, ratio, a=201, b=200) == Decimal("1.01")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_raises(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="does not fit"):
        evaluate(
            spark,
            money.round_to_decimal(F.col("value"), "decimal(4,2)"),
            value=Decimal("99.995"),
        )


def test_total_can_exceed_64_bits(spark):
    amounts_df = spark.range(3).select(F.lit(2**63 - 1).alias("amount"))
    assert amounts_df.agg(money.total(money.to_decimal("amount"))).first()[0] == 3 * (
        2**63 - 1
    )


@pytest.mark.parametrize(
    ("time", "window_days", "days"),
    [("00:00:00", 1, [5, 4]), ("00:00:00.000001", 1, [5]), ("12:00:00", 2, [5, 4])],
)
def test_only_midnight_falls_in_extra_load_window(spark, time, window_days, days):
    window_dates = times.load_window_dates("time", window_days)
    actual = evaluate(spark, window_dates, time=time_literal(f"2022-10-05 {time}"))
    assert actual == [october(day) for day in days]


@pytest.mark.parametrize("text", ["2022-10-02T02:30:00", "2022-10-02T02:30:00.100000"])
def test_iso_timestamp_ignores_session_time_zone(spark, configure, text):
    configure({"spark.sql.session.timeZone": "Australia/Sydney"})
    assert evaluate(spark, times.iso_timestamp("time"), time=time_literal(text)) == text


def test_time_bucket_floors_pre_epoch_timestamps(spark):
    just_before_epoch = datetime(1970, 1, 1) - times.MICROSECOND
    bucket = times.time_bucket("time", timedelta(hours=1))
    assert evaluate(spark, bucket, time=time_literal(str(just_before_epoch))) == -1


def test_is_on_days_supports_non_contiguous_and_null_dates(spark):
    timestamps = [None, "01 00:00", "02 12:00", "03 23:59:59.999999", "04 00:00"]
    events_df = make_df(
        spark, [make_event("a", "done", timestamp) for timestamp in timestamps]
    )
    filtered_df = events_df.where(
        times.is_on_days("transaction_dt", [october(1), october(3), None])
    )
    assert collect_sorted(filtered_df, "transaction_dt") == [
        (at(timestamps[index]),) for index in (0, 1, 3)
    ]
