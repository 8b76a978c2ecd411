from datetime import date
from decimal import Decimal

import pytest

from paymart import schema
from paymart.operators.runs import DailyRuns
from paymart.plans import catch_up, queries, rebuild, staging
from paymart.plans.turnover import RateMatch
from paymart.storage.maintenance import compact_by_age
from paymart.storage.warehouse import Warehouse
from tests import two_days
from tests.rows import make_event, make_df, collect_sorted, october, quote

TABLES = (schema.STAGED_EVENTS, *schema.DETAIL_TABLES, schema.MART)


@pytest.fixture
def with_rates(spark, warehouse):
    warehouse.table(schema.STAGED_QUOTES).append(
        make_df(spark, two_days.QUOTES, schema.QUOTES)
    )
    return warehouse


def run(warehouse, events, first_day, last_day) -> catch_up.CatchUpResult:
    source_df = make_df(warehouse.spark, events)
    runs = DailyRuns(october(first_day), october(last_day))
    return catch_up.backfill_all_layers(warehouse, source_df, runs, RateMatch.WINDOW)


def make_payment_events(operation_id: str, day: int, **overrides) -> list:
    return [
        make_event(operation_id, status, f"0{day} 09:00", **overrides)
        for status in ("queued", "done")
    ]


def assert_row_counts_after(day, warehouse):
    row_counts = {spec.name: warehouse.read(spec).count() for spec in TABLES}
    assert row_counts == {
        name: counts_by_day[day - 1]
        for name, counts_by_day in two_days.EXPECTED_ROW_COUNTS.items()
    }


def test_daily_runs_produce_expected_tables(with_rates):
    for day in (1, 2):
        run(with_rates, two_days.EVENTS, day, day)
        assert_row_counts_after(day, with_rates)
    assert collect_sorted(with_rates.read(schema.MART)) == two_days.EXPECTED_WINDOW_MART


def test_resumed_backfill_matches_daily_runs(with_rates, stopping_before):
    with stopping_before(schema.TRANSACTIONS.name):
        run(with_rates, two_days.EVENTS, 1, 2)
    run(with_rates, two_days.EVENTS, 1, 2)
    assert_row_counts_after(2, with_rates)
    assert collect_sorted(with_rates.read(schema.MART)) == two_days.EXPECTED_WINDOW_MART


# Day 1 cannot load the "done" event for "a" because its "queued" event only arrives on day 2.
LATE_QUEUED_EVENTS = [
    make_event("a", "done", "01 09:00"),
    make_event("a", "queued", "02 09:00"),
    make_event("b", "queued", "01 10:00"),
    make_event("at midnight", "queued", "03 00:00"),
    make_event("next day", "queued", "03 12:00"),
]


def read_facts_and_log(warehouse) -> tuple[list, list]:
    log_df = run(warehouse, LATE_QUEUED_EVENTS, 1, 2).log(warehouse)
    return collect_sorted(
        warehouse.read(schema.FACTS), "id", "transaction_status", "load_day"
    ), collect_sorted(log_df)


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    facts, log = read_facts_and_log(
        Warehouse(spark, str(tmp_path_factory.mktemp("unbroken")))
    )
    assert [status for _, status, _ in facts] == ["queued"] * 3
    return facts, log


@pytest.mark.parametrize(
    "stop",
    [
        schema.STAGED_EVENTS,
        schema.ACCOUNTS,
        schema.TRANSACTIONS,
        schema.FACTS,
        schema.MART,
    ],
    ids=lambda spec: spec.name,
)
def test_restart_ignores_unrelated_staging_changes(
    spark, warehouse, stopping_before, unbroken, stop
):
    with stopping_before(stop.name):
        run(warehouse, LATE_QUEUED_EVENTS, 1, 2)
    next_day = DailyRuns(october(3), october(3))
    staging.stage_transactions(warehouse, make_df(spark, LATE_QUEUED_EVENTS), next_day)
    compact_by_age(warehouse.table(schema.STAGED_EVENTS), date(2023, 1, 1))
    assert read_facts_and_log(warehouse) == unbroken


def test_failed_day_skips_remaining_steps_without_blocking_later_days(with_rates):
    events = [
        make_event("null", "queued", "01 09:00", amount=None),
        make_event("wide", "queued", "02 09:00", country="c" * 31),
        make_event("sound", "queued", "03 09:00"),
        make_event("sound", "done", "03 09:05"),
    ]
    log_df = run(with_rates, events, 1, 3).log(with_rates)
    steps = {(row[0].day, row[2]): row[3:] for row in collect_sorted(log_df)}
    assert len(steps) == 3 * len(TABLES)
    assert steps[1, "transactions"] == ("failed", "1 rows have a null field", 0)
    assert steps[1, "dm_accounts"] == ("skipped", None, 0)
    assert steps[2, "dm_accounts"] == ("loaded", None, 2)
    assert steps[2, "dm_countries"] == (
        "failed",
        "country_name is over 30 characters",
        0,
    )
    assert (
        steps[2, "dm_transactions"]
        == steps[2, "global_metrics"]
        == ("skipped", None, 0)
    )
    assert steps[3, "fct_trans_amount_status"] == ("loaded", None, 2)
    assert steps[3, "global_metrics"] == ("loaded", None, 1)


def test_rerun_of_failed_day_uses_dimension_members_loaded_by_later_days(with_rates):
    run(
        with_rates,
        make_payment_events("a", 1, amount=None) + make_payment_events("b", 2),
        1,
        2,
    )
    run(with_rates, make_payment_events("a", 1) + make_payment_events("b", 2), 1, 2)
    totals = collect_sorted(with_rates.read(schema.MART), "date_update", "amount_total")
    assert totals == [(october(1), 100), (october(2), 100)]


def test_daily_total_ignores_rates_loaded_by_next_run(spark, warehouse):
    # The base currency is first seen on the second day, so the first run drops this quote.
    quotes_df = make_df(spark, [quote("02 00:00", 410, "2")], schema.QUOTES)
    warehouse.table(schema.STAGED_QUOTES).append(quotes_df)
    run(
        warehouse,
        make_payment_events("a", 1, currency=410)
        + make_payment_events("b", 2, currency=410),
        1,
        2,
    )
    totals = collect_sorted(warehouse.read(schema.MART), "date_update", "amount_total")
    assert totals == [(october(1), 0), (october(2), 200)]


def test_only_days_with_late_events_are_reloaded(spark, with_rates):
    run(
        with_rates,
        make_payment_events("a", 1)
        + make_payment_events("b", 2)
        + make_payment_events("c", 3),
        1,
        3,
    )
    corrections = make_payment_events("b", 2, amount=999)
    source_df = make_df(
        spark,
        make_payment_events("late", 1)
        + corrections
        + make_payment_events("later", 3)
        + make_payment_events("new", 4),
    )
    result = catch_up.reload_late_days(
        with_rates, source_df, october(4), RateMatch.WINDOW
    )
    assert (
        [run.load_day for run in result.staging]
        == result.published
        == [october(1), october(3)]
    )
    totals = collect_sorted(with_rates.read(schema.MART), "date_update", "amount_total")
    assert totals == [(october(1), 200), (october(2), 100), (october(3), 200)]
    rerun_result = catch_up.reload_late_days(
        with_rates, source_df, october(4), RateMatch.WINDOW
    )
    assert rerun_result.log(with_rates).isEmpty()


def test_days_with_unloadable_events_are_retried_only_after_inputs_change(
    spark, with_rates
):
    def reload_days(events) -> list[date]:
        source_df = make_df(spark, events)
        result = catch_up.reload_late_days(
            with_rates, source_df, october(3), RateMatch.WINDOW
        )
        return [run.load_day for run in result.staging]

    source_events = [
        make_event("unqueued", "done", "01 09:00"),
        *make_payment_events("a", 1),
        *make_payment_events("b", 2),
    ]
    incomplete_event = make_event("c", "done", "02 10:00", amount=None)
    assert reload_days([*source_events, incomplete_event]) == [october(1), october(2)]
    assert reload_days([*source_events, incomplete_event]) == []
    run(with_rates, [make_event("unqueued", "queued", "03 09:00")], 3, 3)
    assert reload_days(source_events) == [october(1), october(2)]
    assert with_rates.read(schema.FACTS).count() == 6


@pytest.mark.parametrize(
    "query", [queries.backfill_all_layers, queries.reload_late_days]
)
def test_run_log_counts_rows_added_to_existing_tables(
    spark, sample, query, monkeypatch
):
    copies = []
    original_working_copy = Warehouse.working_copy

    def capture_working_copy(*args) -> Warehouse:
        copies.append(original_working_copy(*args))
        return copies[-1]

    monkeypatch.setattr(Warehouse, "working_copy", capture_working_copy)
    log_df = query(spark, sample).where("rows_written > 0 AND layer != 'mart'")
    inserted_counts = [
        (spec.name, day, count)
        for spec in (schema.STAGED_EVENTS, *schema.DETAIL_TABLES)
        for day, count in copies[0]
        .read(spec)
        .groupBy("load_day")
        .count()
        .dropna()
        .collect()
    ]
    assert inserted_counts and collect_sorted(
        log_df, "table_name", "load_day", "rows_written"
    ) == sorted(inserted_counts)


def test_rebuild_quarantines_invalid_rows_and_recovers_from_interruption(
    spark, warehouse, stopping_before
):
    events = [
        make_event("a", "done", "01 09:00", currency=410, amount=30),
        make_event("a", "done", "01 09:00", currency=410, amount=20),
        make_event("a", "done", "01 10:00", currency=410, amount=10),
        make_event("a", "queued", "05 09:00"),
        make_event("b", "queued", "01 09:00", sender=0),
        make_event("b", "done", "01 09:05"),
        make_event("c", "queued", None),
    ]
    quotes = [quote("01 00:00", 410, rate) for rate in ("3", "2", None)]
    inputs = make_df(spark, events), make_df(spark, quotes, schema.QUOTES)
    with stopping_before(schema.TRANSACTIONS.name):
        rebuild.source_to_mart(warehouse, *inputs, RateMatch.WINDOW)
    rebuild.source_to_mart(warehouse, *inputs, RateMatch.WINDOW)
    assert collect_sorted(warehouse.read(schema.MART)) == [
        (october(1), 410, Decimal(40), 1, Decimal(1), 1)
    ]
    assert warehouse.read(schema.STAGED_EVENTS).count() == 5
    assert collect_sorted(
        warehouse.read(schema.QUARANTINED_EVENTS), "operation_id", "reason"
    ) == [
        ("b", "an account number is below 1"),
        ("c", "transaction_dt is null"),
    ]
    reasons = collect_sorted(warehouse.read(schema.QUARANTINED_QUOTES), "reason")
    assert reasons == [("currency_with_div is null",)]
