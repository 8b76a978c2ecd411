"""Tests that catalog tables stay in sync with the warehouse after a one-time registration."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from paymart import schema
from paymart.operators.runs import DailyRuns
from paymart.plans import catch_up, queries, staging
from paymart.plans.turnover import RateMatch
from paymart.storage import maintenance
from paymart.storage.catalog import Namespaces, register_tables
from paymart.storage.warehouse import Warehouse
from tests.rows import collect_multiset, make_event, make_df, collect_sorted, october

EVENTS = [
    make_event("a", "queued", "01 09:00"),
    make_event("a", "done", "02 09:00"),
    make_event("b", "", None),
]


@pytest.fixture
def namespaces(warehouse) -> Namespaces:
    new_namespaces = Namespaces.unused()
    register_tables(warehouse, new_namespaces)
    return new_namespaces


@pytest.fixture
def shown(spark, namespaces):
    return lambda spec: spark.table(namespaces.name_of(spec))


def test_catalog_reflects_appends_partition_drops_and_compaction(
    spark, warehouse, shown, plan_of
):
    table = Warehouse(spark, warehouse.root).table(schema.STAGED_EVENTS)
    for _ in range(2):
        table.append(make_df(spark, EVENTS))
    assert collect_multiset(shown(table.spec), *schema.EVENTS.columns) == Counter(
        EVENTS * 2
    )
    partition_filter = "event_date = '2022-10-02'"
    plan = plan_of(shown(table.spec).where(partition_filter))
    assert re.search(r"PartitionFilters: \[[^]]*= 2022-10-02", plan)
    maintenance.drop_partitions(table, october(1), october(1))
    maintenance.compact_by_age(table, date(2023, 1, 1))
    assert collect_multiset(shown(table.spec), *schema.EVENTS.columns) == Counter(
        EVENTS[1:] * 2
    )
    assert (
        collect_sorted(
            shown(table.spec).where(partition_filter), *schema.EVENTS.columns
        )
        == [EVENTS[1]] * 2
    )


def test_jobs_sync_mart_and_rejects_to_catalog_automatically(
    spark, warehouse, shown, tmp_path
):
    (tmp_path / "rates.csv").write_text("no rate at all\n")
    staging.stage_rates(warehouse, str(tmp_path / "rates.csv"))
    assert collect_sorted(shown(schema.REJECTED_QUOTE_LINES), "raw_line") == [
        ("no rate at all",)
    ]
    runs = DailyRuns(october(1), october(2))
    catch_up.backfill_all_layers(
        warehouse, make_df(spark, EVENTS), runs, RateMatch.WINDOW
    )
    assert collect_sorted(shown(schema.MART), "date_update", "amount_total") == [
        (october(2), 100)
    ]


def test_partition_overwrite_is_atomic_for_readers(
    spark, warehouse, shown, monkeypatch
):
    table = warehouse.table(schema.STAGED_EVENTS)
    original_sql = spark.sql
    observed_states = set()
    for _ in range(2):
        table.append(make_df(spark, EVENTS[:1]))

    def run_sql_and_record_state(statement: str):
        result = original_sql(statement)
        observed_states.add(tuple(collect_sorted(shown(table.spec), "operation_id")))
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_state)
    table.replace(make_df(spark, [make_event("new", "done", "01 12:00")]), [october(1)])
    assert observed_states == {(("a",), ("a",)), (("new",),)}


def test_folder_referenced_by_stale_catalog_is_not_orphaned_until_next_job(
    spark, warehouse, shown, monkeypatch
):
    table = warehouse.table(schema.STAGED_EVENTS)
    table.append(make_df(spark, EVENTS))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("paymart.storage.table.show_folders", lambda *_: 1 / 0)
        maintenance.drop_partitions(table, october(1), october(1))
    assert (
        shown(table.spec).count() == 3
        and maintenance.find_orphaned_folders(warehouse) == []
    )
    maintenance.run_maintenance(warehouse, as_of=None)
    (orphaned_folder,) = maintenance.find_orphaned_folders(warehouse)
    assert (
        shown(table.spec).count() == 2
        and Path(orphaned_folder).name == "event_date=2022-10-01"
    )


def test_registration_rejects_names_used_by_another_warehouse(
    spark, warehouse, namespaces
):
    with pytest.raises(ValueError, match="exists already"):
        register_tables(Warehouse(spark, f"{warehouse.root}-other"), namespaces)


def test_every_job_leaves_tables_compacted_by_age(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(queries.unattended_upkeep(spark, folder))
    }
    assert len(actual) == 4 * 13

    def compute_stats(
        df,
        time_column: str,
        amount_column: str,
        yearly_cutoff: date,
        monthly_cutoff: date,
    ) -> tuple:
        def get_compaction_group(day: date | None):
            if day is None or day >= monthly_cutoff:
                return day
            return day.year if day < yearly_cutoff else (day.year, day.month)

        rows = collect_sorted(df.select(df[time_column].cast("date"), amount_column))
        total = sum(amount or 0 for _, amount in rows)
        return len(rows), len({get_compaction_group(day) for day, _ in rows}), total

    old_cutoffs = (date(2021, 1, 1), october(1))
    new_cutoffs = (date(2022, 1, 1), date(2022, 11, 1))
    staged = queries.load_transactions_csv(spark, folder), "transaction_dt", "amount"
    facts = (
        spark.read.parquet(f"{folder}/{schema.FACTS.name}.parquet"),
        "transaction_dt",
        "amount",
    )
    mart = queries.refresh_mart(spark, folder), "date_update", "amount_total"
    assert actual["load_transactions_csv", "transactions"] == compute_stats(
        *staged, *old_cutoffs
    )
    assert actual["stage_rates", schema.FACTS.name] == compute_stats(
        *facts, *old_cutoffs
    )
    assert actual["load_detail", "transactions"] == compute_stats(*staged, *new_cutoffs)
    assert actual["refresh_mart", "global_metrics"] == compute_stats(
        *mart, *new_cutoffs
    )
    rejected_count = queries.csv_rejects(spark, folder).count()
    assert actual["refresh_mart", "transactions_rej"] == (rejected_count, 0, 0)
