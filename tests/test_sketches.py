"""Compare sketch estimates with exact results on enough rows to force approximation."""

from bisect import bisect_left, bisect_right
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from paymart.sketches import activity, membership, queries
from paymart.sources.snapshot import read_events
from tests.rows import make_event, make_df, collect_sorted
from tests.sql_check import run_sql

ROW_COUNT = 150_000


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory) -> str:
    """Write a skewed event log and return its directory.

    Sender 1 has a third of the events, sender 2 just over 0.5% and sender 3 just under 0.4%.
    """
    log_dir = tmp_path_factory.mktemp("log")
    generated_events = spark.range(ROW_COUNT).selectExpr(
        "concat('op-', id div 2) AS operation_id",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 198 = 1 THEN 2 WHEN id % 252 = 2 THEN 3"
        " ELSE id END AS account_number_from",
        "id % 40000 AS account_number_to",
        "if(id % 10 = 0, 410L, 420L) AS currency_code",
        "'north' AS country",
        "'done' AS status",
        "'transfer' AS transaction_type",
        "hash(id) % 100000L AS amount",
        "TIMESTAMP_NTZ '2022-09-29' + make_dt_interval(int(id % 7)) AS transaction_dt",
    )
    edge_cases = [
        make_event("", "done", "20 09:00", currency=430, type=""),
        make_event(None, "done", None, amount=None),
    ]
    generated_events.unionByName(make_df(spark, edge_cases)).write.parquet(
        str(log_dir / "payment_events.parquet")
    )
    return str(log_dir)


def test_distinct_counts_are_within_five_percent(spark, log):
    exact_counts = run_sql(
        log,
        """
        SELECT grain, date_trunc(grain, transaction_dt)::DATE, currency_code,
            count(DISTINCT account_number_from), count(DISTINCT operation_id)
        FROM payment_events, unnest(['day', 'week', 'month']) grains(grain)
        WHERE account_number_to > 0 AND operation_id IS NOT NULL
        GROUP BY ALL ORDER BY ALL
        """,
    )
    estimates = collect_sorted(queries.approx_active_senders(spark, log))
    for actual, expected in zip(
        estimates, zip(*exact_counts.to_pydict().values()), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_daily_sketch_size_is_bounded(spark, log):
    sketches = activity.build_daily_activity_sketches(read_events(spark, log))
    assert (
        sketches.agg(F.max(F.length("operations"))).first()[0]
        < 2**activity.HLL_BITS + 100
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, log):
    amounts_by_group = run_sql(
        log,
        """
        SELECT currency_code, transaction_type, list(abs(amount) ORDER BY abs(amount)) AS sizes
        FROM payment_events WHERE amount IS NOT NULL GROUP BY ALL ORDER BY 1, 2
        """,
    )["sizes"].to_pylist()
    estimates = collect_sorted(queries.approx_amount_quantiles(spark, log))
    for (_, _, row_count, *values), sorted_amounts in zip(
        estimates, amounts_by_group, strict=True
    ):
        assert row_count == len(sorted_amounts)
        for value, quantile in zip(values, activity.QUANTILES.values(), strict=True):
            lower_rank = bisect_left(sorted_amounts, value)
            upper_rank = bisect_right(sorted_amounts, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * row_count
                and upper_rank >= (quantile - 0.005) * row_count
            )


def test_finds_exactly_the_heavy_hitter_accounts(spark, log):
    sender_counts = read_events(spark, log).groupBy("account_number_from").count()
    exact_counts = dict(collect_sorted(sender_counts.where("count > 100")))
    heavy_hitters = collect_sorted(queries.approx_heavy_accounts(spark, log))
    assert [row[:2] for row in heavy_hitters] == [("sender", 1), ("sender", 2)]
    for _, account, estimate, total in heavy_hitters:
        assert total == ROW_COUNT + 2
        assert estimate == pytest.approx(exact_counts[account], abs=0.001 * total)


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, warehouse, log
):
    events = read_events(spark, log)
    bloom_table = warehouse.table(membership.KNOWN_OPERATIONS)
    is_stored = F.hash("operation_id") % 2 == 0
    stored_ids = events.select("operation_id").dropna().distinct().where(is_stored)
    membership.write_operations_bloom_filter(bloom_table, stored_ids)
    probe_results = membership.probe_operations_bloom_filter(bloom_table, events)
    positive_rates = dict(
        collect_sorted(
            probe_results.groupBy(is_stored).agg(
                F.avg(F.col("maybe_stored").cast("int"))
            )
        )
    )
    assert probe_results.count() == ROW_COUNT // 2 + 1
    assert positive_rates[True] == 1 and positive_rates[False] < 0.01
    size_bytes = sum(
        Path(urlparse(file).path).stat().st_size
        for file in bloom_table.read().inputFiles()
    )
    assert size_bytes < 4 * stored_ids.count()


def test_bloom_filter_detects_stored_operations_in_sample(spark, sample):
    stored_ids = set(
        run_sql(sample, "SELECT operation_id FROM dm_transactions")[0].to_pylist()
    )
    probe_results = dict(collect_sorted(queries.approx_known_operations(spark, sample)))
    known_ids = probe_results.keys() & stored_ids
    new_ids = probe_results.keys() - stored_ids
    assert known_ids and all(probe_results[operation_id] for operation_id in known_ids)
    assert sum(probe_results[operation_id] for operation_id in new_ids) <= 0.02 * len(
        new_ids
    )


def test_quantiles_clamp_absolute_min_long_to_max_long(spark):
    events = make_df(
        spark,
        [make_event("a", "done", None, amount=amount) for amount in (-5, 5, -(2**63))],
    )
    max_long = 2**63 - 1
    assert collect_sorted(activity.estimate_amount_quantiles(events)) == [
        (420, "transfer", 3, 5, max_long, max_long)
    ]
