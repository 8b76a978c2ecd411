"""Physical plan checks for the properties that determine whether the jobs scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paymart import limits, schema
from paymart.analytics import queries as analytics
from paymart.functions.keys import hash_key
from paymart.network.rings import filter_to_intermediary_edges
from paymart.operators.as_of import as_of_join
from paymart.operators.lookup import aggregate_with_dimension_ids, with_dimension_ids
from paymart.plans import queries as plans
from paymart.plans import turnover
from paymart.quality import queries as quality
from paymart.sources.snapshot import Snapshot, read_events
from paymart.storage.scratch import ScratchSpace
from tests.rows import (
    at,
    collect_multiset,
    make_event,
    make_df,
    october,
    quote,
    write_parquet_file,
)

NO_AUTO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONFIG = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def test_mart_scan_prunes_columns_and_pushes_down_filters(spark, sample, plan_of):
    metrics = turnover.global_metrics(Snapshot(spark, sample), "window", [october(1)])
    (scan,) = [
        line for line in plan_of(metrics).splitlines() if schema.FACTS.name in line
    ]
    assert "EqualTo(transaction_status,done)" in scan
    assert "GreaterThanOrEqual(transaction_dt,2022-10-01T00:00)" in scan
    read_columns = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert "account_to" not in read_columns and len(read_columns) == 6


@pytest.mark.parametrize("query", [plans.convert_to_base, analytics.convert_as_of])
def test_currency_conversion_does_not_shuffle_facts(spark, sample, plan_of, query):
    plan_above_fact_scan = plan_of(query(spark, sample)).split(schema.FACTS.name)[0]
    assert (
        "BroadcastHashJoin" in plan_above_fact_scan
        and "Exchange" not in plan_above_fact_scan
    )


def test_rate_table_over_size_limit_is_not_broadcast(
    spark, sample, plan_of, as_if_large
):
    assert "Broadcast" not in plan_of(plans.convert_to_base(spark, sample))


@pytest.mark.parametrize("query", [analytics.top_senders, analytics.audit_sample])
def test_top_k_applies_partial_limit_before_shuffle(spark, sample, plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query(spark, sample)))


def test_dimension_lookup_uses_skew_join_for_hot_account(
    spark, sample, plan_of, configure
):
    configure(NO_AUTO_BROADCAST_CONFIG | LOW_SKEW_THRESHOLD_CONFIG)
    sender = F.when(F.col("id") % 3 == 0, 900001).otherwise(F.col("id"))
    events = spark.range(100_000).withColumn("account_number_from", sender)
    resolved = with_dimension_ids(events, Snapshot(spark, sample), [schema.SENDER_FK])
    resolved.collect()
    assert "skew=true" in plan_of(resolved)


def test_large_dimension_is_prefiltered_and_joined_after_aggregation(
    spark, sample, plan_of, configure
):
    configure(NO_AUTO_BROADCAST_CONFIG | {limits.LARGE_TABLE_BYTES.setting: "100"})
    events = read_events(spark, sample)
    snapshot = Snapshot(spark, sample)
    result = aggregate_with_dimension_ids(
        events, snapshot, [schema.OPERATION_FK], ["transaction_id"], [F.count("*")]
    )
    operators = re.findall(r"SortMergeJoin|partial_count|LeftSemi", plan_of(result))
    assert operators == ["SortMergeJoin", "partial_count", "LeftSemi"]


def test_aggregation_and_operation_lookup_share_one_shuffle(
    spark, sample, plan_of, configure
):
    events = read_events(spark, sample)
    snapshot = Snapshot(spark, sample)
    group_keys = ["transaction_id", "status"]
    event_count = F.count("*")
    expected = collect_multiset(
        with_dimension_ids(events, snapshot, [schema.OPERATION_FK])
        .groupBy(group_keys)
        .agg(event_count)
    )
    configure(NO_AUTO_BROADCAST_CONFIG | {limits.SMALL_TABLE_BYTES.setting: "0"})
    result = aggregate_with_dimension_ids(
        events,
        snapshot,
        [schema.OPERATION_FK],
        group_keys,
        [event_count.alias("events")],
    )
    assert plan_of(result).split("payment_events")[0].count("Exchange") == 1
    assert collect_multiset(result, *group_keys, "events") == expected


@pytest.mark.parametrize("receiver, joins", [(2, 1), (3, 2), (4, 2), (None, 2)])
def test_ids_are_computed_only_if_all_keys_exist_in_dimension_with_hash_ids(
    spark, warehouse, plan_of, configure, receiver, joins
):
    configure(NO_AUTO_BROADCAST_CONFIG | {limits.SMALL_TABLE_BYTES.setting: "0"})
    account_rows = [(-number, number, at("01 00:00"), "old") for number in (1, 2, 3)]
    account_id = F.when(
        F.col("account_number") < 3, hash_key("account_number")
    ).otherwise(-3)
    accounts = make_df(spark, account_rows, schema.ACCOUNTS).withColumn(
        "account_id", account_id
    )
    warehouse.table(schema.ACCOUNTS).append(accounts)
    events = make_df(
        spark,
        [
            make_event("a", "done", "01 09:00", receiver=account)
            for account in (2, receiver)
        ],
    )
    foreign_keys = [schema.SENDER_FK, schema.RECEIVER_FK]
    group_keys = ["account_from", "account_to"]
    result = aggregate_with_dimension_ids(
        events, warehouse, foreign_keys, group_keys, []
    )
    assert plan_of(result).count("SortMergeJoin") == joins
    assert collect_multiset(result, *group_keys) == collect_multiset(
        with_dimension_ids(events, warehouse, foreign_keys)
        .select(group_keys)
        .distinct()
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.operation_lifecycle,
        analytics.status_history,
        analytics.duplicate_payments,
    ],
)
def test_unskewed_groups_use_one_shuffle_and_no_python_udfs(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_graph_pruning_uses_skew_join_for_hot_sender(spark, plan_of, configure):
    configure(NO_AUTO_BROADCAST_CONFIG | LOW_SKEW_THRESHOLD_CONFIG)
    sender = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("source")
    edges = spark.range(100_000).select(sender, (F.col("id") + 1).alias("target"))
    with ScratchSpace(spark) as scratch:
        pruned_edges = filter_to_intermediary_edges(edges, scratch)
        pruned_edges.collect()
        assert "skew=true" in plan_of(pruned_edges)


def test_as_of_join_counts_days_spanned_against_broadcast_limit(
    spark, plan_of, configure
):
    configure(NO_AUTO_BROADCAST_CONFIG | {limits.BROADCAST_ROWS.setting: "1000"})
    events = make_df(spark, [make_event("a", "done", "02 09:00")])
    base_quote = quote("01 00:00", 420, "1")

    def get_plan_for_quote_year(year: int) -> str:
        quotes = make_df(
            spark,
            [base_quote, base_quote._replace(time=datetime(year, 1, 1))],
            schema.QUOTES,
        )
        series = F.broadcast(quotes)
        return plan_of(
            as_of_join(events, series, "currency_code", "transaction_dt", "date_update")
        )

    assert "Broadcast" in get_plan_for_quote_year(2023)
    assert "Broadcast" not in get_plan_for_quote_year(2100)


@pytest.mark.parametrize(
    "query", [quality.check_foreign_keys, quality.unused_dimension_members]
)
def test_all_foreign_keys_are_checked_in_one_fact_scan(spark, sample, plan_of, query):
    assert plan_of(query(spark, sample)).count(f"{schema.FACTS.name}.parquet") == 1


@pytest.mark.parametrize(
    "query", [analytics.status_transitions, analytics.operation_lifecycle]
)
def test_partition_count_scales_with_event_count(
    spark, tmp_path, plan_of, configure, query
):
    configure({limits.SMALL_TABLE_BYTES.setting: "0", limits.TASK_ROWS.setting: "5"})
    for num_tasks in (300, 900):
        events = [
            make_event(f"op-{i}", "done", "01 09:00") for i in range(5 * num_tasks)
        ]
        write_parquet_file(tmp_path / str(num_tasks) / "payment_events.parquet", events)
        plan = plan_of(query(spark, str(tmp_path / str(num_tasks))))
        assert re.search(
            rf"hashpartitioning\(operation_id#\d+, {num_tasks}\), REPARTITION", plan
        )
