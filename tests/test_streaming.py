"""Each batch restarts its stream; the second batch first fails midway to test recovery."""

import random
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from decimal import Decimal
from itertools import batched, count

import pytest
from pyspark.sql import functions as F

from paymart import limits, schema
from paymart.operators.bloom import BloomFilter
from paymart.plans.detail import facts_to_events
from paymart.sources.text_files import watch_lines
from paymart.storage.layout import MAX_FOLDERS
from paymart.storage.table import Table
from paymart.streaming import bursts, loads, monitors, queries
from paymart.streaming.feed import replay_events, watch_events
from paymart.streaming.run import StreamRun
from tests.odd_snapshot import generate_edge_case_events
from tests.rows import (
    at,
    collect_multiset,
    make_event,
    make_df,
    collect_sorted,
    october,
    quote,
    write_parquet_file,
)


@pytest.fixture
def deliver(spark, warehouse, stopping_before, tmp_path):
    """Write an event file and run a stream, optionally failing once before a table's commit."""
    input_dir = tmp_path / "inbox"
    run = StreamRun(str(tmp_path / "checkpoint"))
    file_ids = count()

    def write_and_run(stream, events, fail_before=None):
        write_parquet_file(input_dir / f"{next(file_ids)}.parquet", events)
        failing_attempts = [stopping_before(fail_before.name)] if fail_before else []
        for attempt in [*failing_attempts, nullcontext()]:
            with attempt:
                stream(
                    warehouse, watch_events(spark, str(input_dir), 1), run
                ).awaitTermination()

    return write_and_run


@pytest.fixture
def bulks_without_filters(as_if_large, configure, monkeypatch):
    """Treat small batches as bulk loads and fail if one builds a Bloom filter for broadcast."""
    configure({limits.BULK_ROWS.setting: "0"})

    def fail_on_build(*args):
        raise AssertionError("a filter of the batch was built")

    monkeypatch.setattr(BloomFilter, "of", fail_on_build)


@pytest.fixture
def words_sent(spark, as_if_large, configure, monkeypatch):
    """Treat small batches as large and count the Bloom filter words sent through the driver."""
    configure({limits.BULK_ROWS.setting: "0"})
    word_count = spark.sparkContext.accumulator(0)
    original_build = BloomFilter.of

    @F.udf("boolean")
    def count_word(word):
        word_count.add(1)
        return True

    def counting_build(*args):
        bloom = original_build(*args)
        return replace(
            bloom, words=bloom.words.where(count_word.asNondeterministic()("word"))
        )

    monkeypatch.setattr(BloomFilter, "of", counting_build)
    return word_count


def test_stages_each_extract_exactly_once(spark, warehouse, stopping_before, tmp_path):
    input_dir = tmp_path / "inbox"
    run = StreamRun(str(tmp_path / "checkpoint"))
    input_dir.mkdir()

    def stage_extracts():
        lines_df = watch_lines(spark, str(input_dir), files_per_batch=1)
        loads.stream_stage_extracts(warehouse, lines_df, run).awaitTermination()

    for file_name in ("first.csv", "second.csv"):
        (input_dir / file_name).write_text(
            "a,1,2,420,north,done,transfer,100,2022-10-01\nmalformed\n"
        )
        with stopping_before(schema.STAGED_EVENTS.name):
            stage_extracts()
        stage_extracts()
    staged = collect_sorted(warehouse.read(schema.STAGED_EVENTS), "file_name")
    assert staged == [("first.csv",), ("second.csv",)]
    rejected = collect_sorted(
        warehouse.read(schema.REJECTED_EVENT_LINES), "file_name", "line_no"
    )
    assert rejected == [("first.csv", 2), ("second.csv", 2)]


def test_dedup_drops_late_duplicates_and_keeps_corrections(deliver, warehouse):
    first_batch = [
        make_event("a", "done", "01 09:00"),
        make_event(None, None, None),
        make_event("b", "", "30 09:00"),
    ]
    corrected = first_batch[0]._replace(amount=101)
    deliver(loads.stream_dedup_events, first_batch * 2)
    deliver(
        loads.stream_dedup_events, [*first_batch[:2], corrected], loads.DISTINCT_EVENTS
    )
    assert collect_multiset(warehouse.table(loads.DISTINCT_EVENTS).read()) == Counter(
        [*first_batch, corrected]
    )


def test_bulk_dedup_shuffles_once_and_skips_bloom_filter(
    deliver, warehouse, bulks_without_filters, written_plans
):
    first_batch = [
        make_event(None, None, None),
        *(make_event("a", "done", f"0{day} 09:00") for day in (1, 2, 3)),
    ]
    deliver(loads.stream_dedup_events, first_batch * 2)
    assert [plan.count("Exchange") for plan in written_plans] == [1]
    bulk_events = [
        make_event(f"op-{i}", "done", time)
        for i in range(20)
        for time in ("01 09:00", None)
    ]
    deliver(
        loads.stream_dedup_events, first_batch + bulk_events * 2, loads.DISTINCT_EVENTS
    )
    assert collect_multiset(warehouse.table(loads.DISTINCT_EVENTS).read()) == Counter(
        first_batch + bulk_events
    )


def test_new_checkpoint_is_not_treated_as_replay(spark, warehouse, tmp_path):
    events = [make_event("a", "done", "01 09:00"), make_event("b", "done", "01 09:00")]
    for row in events:
        write_parquet_file(tmp_path / "inbox" / f"{row.operation_id}.parquet", [row])
        stream_df = watch_events(spark, str(tmp_path / "inbox"), files_per_batch=9)
        run = StreamRun(str(tmp_path / f"checkpoint-{row.operation_id}"))
        query = loads.stream_dedup_events(warehouse, stream_df, run)
        query.awaitTermination()
        assert (
            f"stream {query.id}"
            in warehouse.table(loads.DISTINCT_EVENTS).manifest().notes
        )
    assert collect_sorted(warehouse.table(loads.DISTINCT_EVENTS).read()) == events


def test_detail_load_holds_events_until_queued_and_keeps_first_version(
    deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(loads, "BATCHES_PER_CLEARING", 2)
    early_events = [
        make_event("a", "done", "01 10:00", amount=7),
        make_event("bad", "done", "01 10:00", sender=0),
    ]
    deliver(loads.stream_detail_load, early_events * 2)
    assert warehouse.read(schema.FACTS).isEmpty()
    assert collect_sorted(loads.get_held_events(warehouse)) == early_events[:1]
    late_events = [
        make_event("a", "queued", "01 09:00"),
        make_event("a", "done", "01 09:30"),
    ]
    invalid_event = make_event("a", "done", None)
    deliver(loads.stream_detail_load, [*late_events, invalid_event], schema.FACTS)
    facts = collect_sorted(
        facts_to_events(warehouse.read(schema.FACTS), warehouse), "status", "amount"
    )
    assert facts == [("done", 7), ("queued", 100)]
    assert warehouse.read(loads.HELD_EVENTS).isEmpty()
    quarantined = collect_multiset(
        warehouse.read(schema.QUARANTINED_EVENTS), "operation_id"
    )
    assert quarantined == {("bad",): 2, ("a",): 1}


def test_join_with_held_events_does_not_shuffle_batch(
    deliver, warehouse, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    early_events = [make_event(op_id, "done", "01 10:00", amount=7) for op_id in "ab"]
    deliver(loads.stream_detail_load, early_events)
    resent_events = [make_event(op_id, "done", "01 09:30", amount=5) for op_id in "ab"]
    deliver(
        loads.stream_detail_load,
        [*resent_events, make_event("a", "queued", "01 09:00")],
    )
    batch_plans = [plan for plan in written_plans if "ExistingRDD" in plan]
    assert [plan.count("Exchange") for plan in batch_plans] == [0, 0]
    facts = collect_sorted(
        facts_to_events(warehouse.read(schema.FACTS), warehouse), "status", "amount"
    )
    assert facts == [("done", 7), ("queued", 100)]
    assert collect_sorted(loads.get_held_events(warehouse)) == early_events[1:]


def test_streamed_facts_match_python_reference_on_edge_cases(
    spark, tmp_path, as_if_large
):
    events = generate_edge_case_events(random.Random(2))
    write_parquet_file(tmp_path / "payment_events.parquet", events)
    valid_events = [
        row
        for row in events
        if None not in row
        and min(row.sender, row.receiver) > 0
        and len(row.operation_id) <= 60
        if max(map(len, (row.country, row.status, row.type))) <= 30
    ]
    queued_ids = {row.operation_id for row in valid_events if row.status == "queued"}
    versions = {
        (*row[:4], row.status, row.country, row.amount, row.time)
        for row in valid_events
        if row.operation_id in queued_ids
    }
    facts = collect_sorted(queries.stream_detail_load(spark, str(tmp_path)))
    assert [fact[:5] for fact in facts] == sorted({version[:5] for version in versions})
    assert versions.issuperset(facts)


def test_late_payment_rewrites_only_its_daily_partition(spark, deliver, warehouse):
    rates_df = make_df(spark, [quote("01 23:00", 410, "2")], schema.QUOTES)
    warehouse.table(schema.STAGED_QUOTES).append(rates_df)
    first_batch = [
        make_event("a", "done", "01 09:00", currency=410),
        make_event("b", "done", "09 09:00"),
    ]
    deliver(loads.stream_global_metrics, first_batch)
    other_day_files = warehouse.read(loads.RUNNING_MART, [october(9)]).inputFiles()
    late_events = [
        first_batch[0]._replace(receiver=3),
        first_batch[0]._replace(operation_id="c", sender=5),
    ]
    deliver(loads.stream_global_metrics, first_batch + late_events, loads.SEEN_PAYMENTS)
    assert collect_sorted(warehouse.read(loads.RUNNING_MART), *schema.MART.columns) == [
        (october(1), 410, Decimal(600), 2, Decimal("1.5"), 2),
        (october(9), 420, Decimal(100), 1, Decimal(1), 1),
    ]
    assert (
        warehouse.read(loads.RUNNING_MART, [october(9)]).inputFiles() == other_day_files
    )


def test_bulk_global_metrics_skips_bloom_filter(
    deliver, warehouse, bulks_without_filters
):
    first_batch = [
        make_event("a", "done", "01 09:00"),
        make_event("b", "done", "01 09:00", sender=5),
    ]
    late_events = [
        make_event("a", "done", "01 10:00"),
        make_event("c", "done", "01 10:00", sender=5),
    ]
    deliver(loads.stream_global_metrics, first_batch)
    deliver(loads.stream_global_metrics, first_batch + late_events)
    mart = collect_sorted(warehouse.read(loads.RUNNING_MART), *schema.MART.columns)
    assert mart == [(october(1), 420, Decimal(400), 3, Decimal(2), 2)]


def test_global_metrics_collects_each_bloom_filter_once(deliver, warehouse, words_sent):
    history = [make_event(f"op-{i}", "done", "01 09:00") for i in range(20)]
    deliver(loads.stream_global_metrics, history)
    deliver(loads.stream_global_metrics, history[:1])
    assert words_sent.value == 1
    # A new payment needs three lookups: by full payment key, by operation and by sender.
    deliver(loads.stream_global_metrics, [history[0]._replace(sender=5)])
    assert words_sent.value == 1 + 3
    mart = collect_sorted(warehouse.read(loads.RUNNING_MART), *schema.MART.columns)
    assert mart == [(october(1), 420, Decimal(2100), 20, Decimal("10.5"), 2)]


def test_completion_is_matched_once_regardless_of_arrival_order(deliver, warehouse):
    done = [
        make_event("a", "done", time)
        for time in ("01 08:59", "02 09:00", "02 09:00:00.000001")
    ]
    matched_pair = [
        make_event("b", status, "05 09:00") for status in ("queued", "done")
    ]
    deliver(monitors.stream_completion_match, done + matched_pair)
    queued = make_event("a", "queued", "01 09:00")
    deliver(
        monitors.stream_completion_match,
        [queued, *matched_pair],
        monitors.SEEN_MILESTONES,
    )
    assert collect_sorted(warehouse.read(monitors.COMPLETIONS)) == [
        ("a", at("01 09:00"), at("02 09:00"), 24 * 3600 * 10**6),
        ("b", at("05 09:00"), at("05 09:00"), 0),
    ]


def test_bulk_completion_match_skips_bloom_filter(
    deliver, warehouse, bulks_without_filters
):
    queued = [make_event(op_id, "queued", "01 09:00") for op_id in "abc"]
    done = [make_event(op_id, "done", "01 09:00:01") for op_id in "bcd"]
    deliver(monitors.stream_completion_match, queued)
    deliver(monitors.stream_completion_match, queued + done)
    pairs = collect_sorted(
        warehouse.read(monitors.COMPLETIONS), "operation_id", "latency_micros"
    )
    assert pairs == [("b", 10**6), ("c", 10**6)]


def test_overdue_alerts_use_event_time_and_update_on_late_events(deliver, warehouse):
    def read_alerts():
        return collect_sorted(
            warehouse.read(monitors.OVERDUE_ALERTS), "operation_id", "finished_at"
        )

    stream = monitors.stream_overdue_operations
    queued = [make_event(op_id, "queued", "01 09:00") for op_id in "abc"]
    deliver(stream, [*queued, make_event("tick", "in_progress", "01 10:00")])
    assert read_alerts() == []
    deliver(
        stream, [make_event("tick", "in_progress", "01 10:01")], monitors.PENDING_ALERTS
    )
    assert read_alerts() == [("a", None), ("b", None), ("c", None)]
    deliver(
        stream,
        [
            make_event("a", "done", "01 10:00"),
            make_event("b", "blocked", "01 10:00:30"),
        ],
    )
    assert read_alerts() == [("b", at("01 10:00:30")), ("c", None)]


def test_late_outcome_updates_four_sliding_windows_across_midnight(deliver, warehouse):
    done = make_event("a", "done", "02 00:15", country="")
    deliver(monitors.stream_block_rate, [done])
    blocked = make_event("b", "blocked", "02 00:14:59", country="")
    deliver(monitors.stream_block_rate, [done, blocked], monitors.SEEN_OUTCOMES)
    windows_df = warehouse.read(monitors.BLOCK_RATES)
    assert collect_sorted(windows_df, "window_start", "finished", "block_rate") == [
        (at("01 23:15"), 1, 1.0),
        (at("01 23:30"), 2, 0.5),
        (at("01 23:45"), 2, 0.5),
        (at("02 00:00"), 2, 0.5),
        (at("02 00:15"), 1, 0.0),
    ]


def test_bulk_block_rate_skips_bloom_filter(deliver, warehouse, bulks_without_filters):
    done = [make_event(op_id, "done", "01 09:00") for op_id in "abc"]
    deliver(monitors.stream_block_rate, done)
    deliver(monitors.stream_block_rate, [*done, make_event("d", "blocked", "01 09:01")])
    assert collect_multiset(
        warehouse.read(monitors.BLOCK_RATES), "finished", "block_rate"
    ) == {(4, 0.25): 4}


def test_block_rate_packs_multiple_outcomes_per_bloom_filter_word(
    deliver, warehouse, words_sent
):
    done = [make_event(f"op-{i}", "done", "01 09:00") for i in range(380)]
    blocked = [row._replace(status="blocked") for row in done[:20]]
    deliver(monitors.stream_block_rate, done)
    deliver(monitors.stream_block_rate, done[:20] + blocked)
    assert 0 < words_sent.value <= 11
    assert collect_multiset(
        warehouse.read(monitors.BLOCK_RATES), "finished", "block_rate"
    ) == {(400, 0.05): 4}


def test_late_event_merges_bursts_and_retry_is_counted_once(deliver, warehouse):
    spaced_events = [
        make_event("a", "queued", time)
        for time in ("01 23:45", "02 00:45", "02 01:15:00.000001")
    ]
    deliver(
        bursts.stream_sender_bursts,
        [*spaced_events, make_event("other", "queued", "01 23:50", sender=7)],
    )
    assert warehouse.read(bursts.BURSTS).count() == 4
    late_event = make_event("b", "queued", "02 00:15")
    deliver(bursts.stream_sender_bursts, [late_event], bursts.SEEN_SUBMISSIONS)
    assert collect_sorted(warehouse.table(bursts.BURSTS).read()) == [
        (1, at("01 23:45"), at("02 00:45"), 2),
        (1, spaced_events[2].time, spaced_events[2].time, 1),
        (7, at("01 23:50"), at("01 23:50"), 1),
    ]


def test_extending_burst_rescans_only_partitions_with_retried_operations(
    deliver, warehouse, as_if_large, monkeypatch
):
    def make_day_events(day: int) -> list:
        times = [
            f"0{day} {minute // 60:02}:{minute % 60:02}"
            for minute in range(0, 1440, 30)
        ]
        return [make_event(time, "queued", time) for time in times]

    deliver(
        bursts.stream_sender_bursts,
        make_day_events(1) + make_day_events(2) + make_day_events(3),
    )
    scanned_periods, original_scan = set(), Table.scan

    def recording_scan(table, partitions):
        if table.spec is bursts.SEEN_SUBMISSIONS:
            scanned_periods.update(partition.period for partition in partitions)
        return original_scan(table, partitions)

    deliver(bursts.stream_sender_bursts, make_day_events(4))
    monkeypatch.setattr(Table, "scan", recording_scan)
    deliver(
        bursts.stream_sender_bursts,
        [*make_day_events(5), make_event("02 12:00", "queued", "05 12:10")],
    )
    assert scanned_periods == {"2022-10-02", "2022-10-05"}
    expected_burst = (1, at("01 00:00"), at("05 23:30"), 5 * 48)
    assert collect_sorted(warehouse.table(bursts.BURSTS).read()) == [expected_burst]


def test_folder_count_stays_bounded_across_small_batches(spark, warehouse, tmp_path):
    events = [
        make_event(f"op-{i:02}", "done", "01 09:00") for i in range(MAX_FOLDERS + 4)
    ]
    for row in events:
        write_parquet_file(tmp_path / "inbox" / f"{row.operation_id}.parquet", [row])
    table = warehouse.table(loads.DISTINCT_EVENTS)
    folder_counts = []
    run = StreamRun(
        str(tmp_path / "checkpoint"),
        upkeep=lambda: folder_counts.append(len(table.manifest().partitions)),
    )
    stream_df = watch_events(spark, str(tmp_path / "inbox"), files_per_batch=1)
    loads.stream_dedup_events(warehouse, stream_df, run).awaitTermination()
    assert len(folder_counts) == len(events) and max(folder_counts) == MAX_FOLDERS
    assert collect_sorted(table.read()) == events


@pytest.mark.parametrize("files", [1, 3, 4])
def test_replay_produces_same_batches_regardless_of_file_count(spark, tmp_path, files):
    events = [make_event("a", "done", None, amount=amount) for amount in range(12)]
    batches = []
    for i, rows in enumerate(batched(events, len(events) // files)):
        write_parquet_file(tmp_path / "log" / f"{i}.parquet", rows)

    def start_query(stream_df):
        run = StreamRun(str(tmp_path / "checkpoint"))
        return run.for_each_batch(
            stream_df, lambda batch_df, _: batches.append(collect_sorted(batch_df))
        )

    replay_events(spark, str(tmp_path / "log"), str(tmp_path / "inbox"), 3, start_query)
    assert batches == [events[:4], events[4:8], events[8:]]
