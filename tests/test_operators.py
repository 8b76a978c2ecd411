"""Tests that compare the operators for large and skewed data with naive implementations."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paymart import limits, schema
from paymart.operators.as_of import as_of_join
from paymart.operators.cube import cube_count_distinct
from paymart.operators.history import TableHistory
from paymart.operators.ids import with_unique_ids
from paymart.operators.joins import prefilter_history, find_new_rows
from paymart.operators.ordered import OrderedGroups, with_preceding_sums
from paymart.operators.percentiles import exact_percentiles
from paymart.operators.runs import DailyRuns
from paymart.operators.skew import split_hot_groups, summarise_groups
from paymart.storage.scratch import ScratchSpace, save
from tests.rows import (
    collect_multiset,
    make_event,
    make_df,
    collect_sorted,
    october,
    quote,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Build 600 rows, unique on `place`. Groups 0 and 1 hold a third each; the rest are small."""
    rng = random.Random(1)
    rows = [
        {
            "group": position % 3 if position % 3 < 2 else 2 + position % 149,
            "place": position,
            "tied": rng.randrange(20),
            "value": rng.choice([0, 7, rng.randrange(-50, 10**12)]),
        }
        for position in rng.sample(range(600), 600)
    ]
    return save(spark.createDataFrame(pa.Table.from_pylist(rows))).rows


def test_splits_hot_groups_from_regular_groups(skewed, as_if_large):
    regular_df, hot_df = split_hot_groups(skewed, ["group"])
    assert collect_multiset(hot_df, "group") == {(0,): 200, (1,): 200}
    assert regular_df.count() == 200


def test_small_table_has_no_hot_groups(skewed):
    assert split_hot_groups(skewed, ["group"])[1] is None


def test_hot_group_is_partitioned_into_small_slices(skewed, as_if_large):
    slice_sizes = collect_multiset(
        OrderedGroups.of(skewed, ["group"], ["place"]).sliced, "group", "slice"
    )
    assert max(slice_sizes.values()) < 20


def test_sliced_windows_match_builtin_window_functions(skewed, as_if_large):
    window = Window.partitionBy("group").orderBy("place")
    expected_df = (
        skewed.withColumn("before", F.lag("value").over(window))
        .where(F.col("tied") > 15)
        .withColumn("after", F.lead("value").over(window))
        .withColumn("sum", F.sum("value").over(window))
    )
    actual = (
        OrderedGroups.of(skewed, ["group"], ["place"])
        .with_previous(before="value")
        .where(F.col("tied") > 15)
        .with_next(after="value")
        .with_running_sums(sum=F.col("value"))
    )
    assert collect_multiset(actual.rows, *expected_df.columns) == collect_multiset(
        expected_df
    )


def test_preceding_sums_exclude_ties(skewed, as_if_large):
    rows = skewed.collect()

    def sum_preceding(row):
        group_rows = [other for other in rows if other.group == row.group]
        return sum(other.value for other in group_rows if other.tied < row.tied)

    result_df = with_preceding_sums(skewed, ["group"], "tied", sum=F.col("value"))
    assert collect_sorted(result_df, "place", "sum") == sorted(
        (row.place, sum_preceding(row)) for row in rows
    )


def test_skew_aware_aggregation_matches_direct_aggregation(skewed, as_if_large):
    def aggregate(df):
        return df.select("group", "tied").distinct().groupBy("group").count()

    assert collect_multiset(
        summarise_groups(skewed, ["group"], aggregate)
    ) == collect_multiset(aggregate(skewed))


def test_exact_percentiles_use_nearest_rank(skewed, as_if_large):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    values_by_group = {}
    for group, value in collect_sorted(skewed, "group", "value"):
        values_by_group.setdefault(group, []).append(value)
    expected = []
    for group, sorted_values in values_by_group.items():
        ranks = [
            math.ceil(percentile * len(sorted_values) / 100)
            for percentile in percentiles.values()
        ]
        expected.append(
            (group, len(sorted_values), *(sorted_values[rank - 1] for rank in ranks))
        )
    assert (
        collect_sorted(exact_percentiles(skewed, ["group"], "value", percentiles))
        == expected
    )


def test_cube_count_distinct_matches_builtin_cube(skewed):
    df = skewed.withColumns({"one": F.col("place") % 2, "other": F.col("tied") % 3})
    expected_df = df.cube("one", "other").agg(F.count_distinct("group"))
    assert collect_multiset(
        cube_count_distinct(df, ["one", "other"], "group", "groups")
    ) == collect_multiset(expected_df)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    batch_df = spark.range(0, 100_000, 100).select(F.col("id").cast("int"))
    candidate_ids = {
        row.id
        for row in prefilter_history(spark.range(100_000), batch_df, ["id"]).collect()
    }
    assert candidate_ids >= set(range(0, 100_000, 100))
    assert len(candidate_ids) < 1100


def test_bloom_filter_at_size_limit_has_no_false_negatives(
    spark, as_if_large, configure
):
    configure({limits.BLOOM_FILTER_WORDS.setting: "25"})
    candidate_ids = {
        row.id
        for row in prefilter_history(
            spark.range(10_000), spark.range(500), ["id"]
        ).collect()
    }
    assert candidate_ids >= set(range(500)) and len(candidate_ids) < 10_000


def test_bulk_load_prefilters_only_when_history_is_much_larger(
    spark, as_if_large, configure, plan_of
):
    configure({limits.BULK_ROWS.setting: "100"})
    assert "Broadcast" not in plan_of(
        prefilter_history(spark.range(1000), spark.range(500), ["id"])
    )
    assert (
        500
        <= prefilter_history(spark.range(10_000), spark.range(500), ["id"]).count()
        < 600
    )


def test_find_new_rows_deduplicates_with_null_safe_equality(spark, as_if_large):
    existing_event = make_event("a", None, None)
    new_event = make_event("a", "", None)
    assert collect_sorted(
        find_new_rows(
            make_df(spark, [existing_event, new_event, new_event]),
            make_df(spark, [existing_event]),
        )
    ) == [new_event]


def test_colliding_ids_are_rehashed_until_unique(spark):
    def weak_hash(*columns):
        return F.pmod(F.xxhash64(*columns), F.lit(64))

    existing_df = spark.range(8).toDF("account_id")
    new_df = (
        spark.range(16)
        .select(weak_hash("id"), "id")
        .toDF("account_id", "account_number")
    )
    assert new_df.select("account_id").union(existing_df).distinct().count() < 24
    with ScratchSpace(spark) as scratch:
        history = TableHistory(schema.ACCOUNTS, existing_df)
        resolved_rows = with_unique_ids(new_df, history, scratch, weak_hash).collect()
    assert sorted(row.account_number for row in resolved_rows) == list(range(16))
    assert len({row.account_id for row in resolved_rows} | set(range(8))) == 24


def test_as_of_join_forward_fills_across_gaps(spark):
    quotes = [
        quote("02 00:00", 410, "1"),
        quote("02 12:00", 410, "2"),
        quote("09 06:00", 410, "3"),
    ]
    expected_rates = {
        "01 23:59": None,
        "02 00:00": 1,
        "02 12:00": 2,
        "09 05:59": 2,
        "31 00:00": 3,
    }
    events = [make_event(time, "done", time, currency=410) for time in expected_rates]
    events.append(make_event("unquoted", "done", "05 00:00", currency=430))
    events_df = make_df(spark, events)
    quotes_df = make_df(spark, quotes, schema.QUOTES)
    joined_df = as_of_join(
        events_df, quotes_df, "currency_code", "transaction_dt", "date_update"
    )
    actual_rates = collect_sorted(joined_df, "operation_id", "currency_with_div")
    assert actual_rates == [*expected_rates.items(), ("unquoted", None)]


def test_daily_runs_overlap_at_midnight_and_exclude_null_timestamps(spark):
    times = [None, "01 00:00", "02 00:00", "02 08:00", "03 00:00", "03 00:00:00.000001"]
    events_df = make_df(spark, [make_event(time, "done", time) for time in times])
    assigned_df = DailyRuns(october(1), october(2)).assign(events_df, "transaction_dt")
    assert collect_sorted(assigned_df, "load_day", "operation_id") == [
        *((october(1), time) for time in times[1:3]),
        *((october(2), time) for time in times[2:5]),
    ]


def test_daily_runs_reject_empty_date_range():
    with pytest.raises(ValueError, match="holds no run"):
        DailyRuns(october(2), october(1))
