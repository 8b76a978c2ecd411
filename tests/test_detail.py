import random
from collections import Counter
from datetime import datetime

import pytest

from paymart import schema
from paymart.functions.keys import hash_key
from paymart.operators.insert_only import Audit, InsertOnlyLoader
from paymart.operators.lookup import with_dimension_values
from paymart.operators.runs import DailyRuns
from paymart.plans import detail, queries
from paymart.quality.warehouse import find_broken_foreign_keys
from paymart.sources.snapshot import Snapshot
from paymart.storage.maintenance import find_orphaned_folders
from tests import two_days
from tests.daily_loads import DailyLoadModel
from tests.rows import (
    Event,
    Quote,
    at,
    collect_multiset,
    make_event,
    make_df,
    collect_sorted,
    october,
    quote,
)

TWO_DAY_RUNS = DailyRuns(october(1), october(2))


def stage(warehouse, events, quotes=()):
    warehouse.table(schema.STAGED_EVENTS).append(make_df(warehouse.spark, events))
    warehouse.table(schema.STAGED_QUOTES).append(
        make_df(warehouse.spark, quotes, schema.QUOTES)
    )


def read_rows_with_natural_keys(tables, spec) -> Counter:
    """Return each row's key, attributes and load day, resolving foreign keys to natural keys."""
    source_columns = {fk.column: fk.source for fk in spec.foreign_keys}
    columns = [source_columns.get(name, name) for name in (*spec.key, *spec.attributes)]
    if spec is schema.FACTS:
        columns[-2:] = ["amount", "transaction_dt"]
    return collect_multiset(
        with_dimension_values(tables.read(spec), tables, spec.foreign_keys),
        *columns,
        "load_day",
    )


def assert_matches_daily_load_model(warehouse, loads, events, quotes, runs):
    model = DailyLoadModel(events, quotes)
    for day in runs.days:
        model.run(day, runs.window_days)
    outcomes = {
        (load.table_name, day): load.outcome(day) for load in loads for day in runs.days
    }
    assert outcomes == model.outcomes
    for spec in schema.DETAIL_TABLES:
        expected = Counter(
            (*key, *values) for key, values in model.tables[spec.name].items()
        )
        assert read_rows_with_natural_keys(warehouse, spec) == expected, spec.name
    return model


def generate_interdependent_month(seed: int) -> tuple[list[Event], list[Quote]]:
    """Generate quotes and multi-day operations, so that one failed run affects later runs."""
    rng = random.Random(seed)

    def random_time_near(day: int) -> str:
        return f"{day + rng.randrange(4):02} {rng.choice(['00:00', '08:00', '09:00', '10:00'])}"

    events = [
        make_event(
            f"op-{day}",
            status,
            random_time_near(day),
            sender=rng.choice([0, 1, 1, 1, day]),
        )
        for day in range(1, 28)
        for status in ("queued", "queued", "done", "done", None)
    ]
    invalid_overrides = [
        {"country": None},
        {"type": "t" * 31},
        {"amount": None},
        {"status": "s" * 31},
    ]
    events += [
        rng.choice(events)._replace(**override) for override in invalid_overrides
    ]
    quotes = [
        quote(random_time_near(day), 400 + day % 5, rng.choice("12"))
        for day in range(1, 28)
    ]
    quotes += [quote("20 00:00", None, "1"), quote("25 09:00", 401, None)]
    return events + events[::7], quotes


@pytest.mark.parametrize(("seed", "window_days"), [(1, 1), (2, 2)])
def test_backfill_matches_sequential_daily_loads(warehouse, seed, window_days):
    (events, quotes), runs = generate_interdependent_month(seed), DailyRuns(
        october(1), october(30), window_days
    )
    stage(warehouse, events, quotes)
    loads = detail.backfill_detail(warehouse, runs)
    model = assert_matches_daily_load_model(warehouse, loads, events, quotes, runs)
    assert {*model.outcomes.values()} == {"loaded", "failed", "skipped"}
    assert model.tables[schema.FACTS.name]


def test_restarted_backfill_of_large_tables_matches_uninterrupted_run(
    warehouse, stopping_before, as_if_large
):
    (events, quotes), runs = generate_interdependent_month(3), DailyRuns(
        october(1), october(30)
    )
    stage(warehouse, events, quotes)
    with stopping_before(schema.FACTS.name):
        detail.backfill_detail(warehouse, runs)
    assert warehouse.read(schema.FACTS).isEmpty()
    loads = detail.backfill_detail(warehouse, runs)
    assert_matches_daily_load_model(warehouse, loads, events, quotes, runs)


def test_backfill_sets_hash_ids_and_audit_columns_and_is_idempotent(warehouse):
    stage(warehouse, two_days.EVENTS, two_days.QUOTES)
    audit = Audit("test-feed", datetime(2022, 10, 3, 1))
    detail.backfill_detail(warehouse, TWO_DAY_RUNS, audit=audit)
    rerun_loads = detail.backfill_detail(warehouse, TWO_DAY_RUNS)
    assert [(load.rows_added, load.failures) for load in rerun_loads] == [(0, {})] * 7
    assert find_broken_foreign_keys(warehouse).isEmpty()
    for spec in schema.DETAIL_TABLES:
        df = warehouse.read(spec)
        audit_df = df.select(df[spec.id] == hash_key(*spec.key), "load_src", "load_dt")
        assert collect_multiset(audit_df) == {
            (True, audit.load_src, audit.load_dt): two_days.EXPECTED_ROW_COUNTS[
                spec.name
            ][1]
        }


@pytest.mark.parametrize("strictly", [True, False])
def test_new_dimension_row_gets_different_id_on_hash_collision(
    spark, warehouse, strictly
):
    hash_of_420 = 257495381445265380
    table = warehouse.table(schema.CURRENCIES)
    table.append(
        make_df(spark, [(hash_of_420, 999, at("01 00:00"), "old")], schema.CURRENCIES)
    )
    events_df = make_df(
        spark,
        [make_event("a", "done", "01 09:00", currency=code) for code in (410, 420)],
    )
    loader = InsertOnlyLoader(table, warehouse, Audit())
    if strictly:
        loader.append_strictly(
            TWO_DAY_RUNS.assign(events_df, "transaction_dt"), TWO_DAY_RUNS
        )
    else:
        loader.append_first(events_df)
    ids = dict(collect_sorted(table.read(), "currency_code", "currency_id"))
    assert len(set(ids.values())) == 3 and ids[999] == hash_of_420
    assert find_orphaned_folders(warehouse) == []


def test_failed_run_exposes_conflicts_in_later_runs(warehouse):
    # Each day has one valid operation and two conflicting rows for the previous day's operation.
    events = [
        make_event("op-0", "queued", "01 07:00"),
        make_event("op-0", "queued", "01 08:00"),
    ]
    for day in range(1, 4):
        times = (f"0{day} 09:00", f"0{day + 1} 07:00", f"0{day + 1} 08:00")
        events += [make_event(f"op-{day}", "queued", time) for time in times]
    events += [
        make_event("op-5", "queued", time)
        for time in ("05 09:00", "06 07:00", "06 08:00")
    ]
    stage(warehouse, events)
    runs = DailyRuns(october(1), october(6))
    batch = detail.Intake.of_runs(warehouse, runs)
    for spec in (schema.TYPES, schema.TRANSACTIONS):
        loader = InsertOnlyLoader(warehouse.table(spec), warehouse, Audit())
        load = loader.append_strictly(batch.offers(spec), runs)
    reason = "rows with one key differ in trans_start_ts"
    assert load.failures == {october(day): reason for day in range(1, 5)}
    stored_rows = collect_sorted(
        warehouse.read(schema.TRANSACTIONS), "operation_id", "trans_start_ts"
    )
    assert stored_rows == [("op-5", at("05 09:00"))]


def test_incremental_daily_load_matches_reference_model(spark, sample):
    snapshot = Snapshot(spark, sample)
    events = [Event(*row) for row in snapshot.read(schema.EVENTS).collect()]
    model = DailyLoadModel(
        events, [Quote(*row) for row in snapshot.read(schema.QUOTES).collect()]
    )
    for spec in schema.DETAIL_TABLES:
        existing_rows = read_rows_with_natural_keys(snapshot, spec)
        model.tables[spec.name] = {
            row[: len(spec.key)]: (None,) for row in existing_rows
        }
    model.run(october(1))
    expected = []
    for spec in schema.DETAIL_TABLES:
        rows_added = sum(
            values[-1] is not None for values in model.tables[spec.name].values()
        )
        outcome = model.outcomes[spec.name, october(1)]
        expected.append(
            (spec.name, outcome, rows_added, snapshot.read(spec).count() + rows_added)
        )
    assert collect_sorted(queries.load_detail(spark, sample)) == sorted(expected)


def test_rejects_load_source_exceeding_column_length():
    with pytest.raises(ValueError, match="over 20 characters"):
        Audit("a label that is far too long")
