import re
from datetime import date

from pyspark.sql import DataFrameWriter

from paymart import limits, schema
from paymart.plans import detail, distribution, queries
from paymart.storage import maintenance
from paymart.storage.key_index import NAMESPACE, KeyIndex
from paymart.storage.layout import MAX_FOLDERS
from paymart.storage.warehouse import Warehouse
from tests.rows import (
    at,
    collect_multiset,
    make_event,
    make_df,
    collect_sorted,
    october,
)
from tests.sql_check import assert_same_rows, run_sql


def payments(day: int) -> list:
    return [
        make_event(f"op-{day}-{sender}", status, f"0{day} 09:00", sender=sender)
        for sender in range(day, day + 10)
        for status in ("queued", "done", None)
    ]


def load(warehouse, day: int, events) -> dict[str, int]:
    warehouse.table(schema.STAGED_EVENTS).append(make_df(warehouse.spark, events))
    results = detail.load_detail(warehouse, october(day))
    return {result.table_name: result.rows_added for result in results}


def make_accounts_df(spark, *account_numbers: int):
    return make_df(
        spark,
        [(-number, number, at("01 00:00"), "old") for number in account_numbers],
        schema.ACCOUNTS,
    )


def get_operators_above_scans(plan: str, table_name: str) -> list[list[str]]:
    """Return the ancestor operators of each matching FileScan, ordered from scan to root."""
    nodes = [
        (len(match[1]), match[2])
        for match in re.finditer(r"^([ :+-]*)(.*)", plan, re.M)
    ]
    chains = []
    for index, (depth, text) in enumerate(nodes):
        if text.startswith("FileScan") and table_name in text:
            chains.append([])
            for parent_depth, parent in reversed(nodes[:index]):
                if parent_depth < depth:
                    chains[-1].append(parent.split()[0])
                    depth = parent_depth
    return chains


def test_daily_load_of_large_tables_does_not_shuffle_unmatched_existing_rows(
    warehouse, as_if_large, configure, monkeypatch
):
    configure(
        {
            limits.BLOOM_FILTER_WORDS.setting: "1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    for day in (1, 2):
        load(warehouse, day, payments(day))
    large_tables = map(warehouse.table, distribution.DISTRIBUTED_TABLES)
    existing_paths = [
        path for table in large_tables for _, path in table.manifest().partitions
    ]
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    replayed_event = payments(1)[1]._replace(time=at("03 10:00"))
    rows_added = load(
        warehouse,
        3,
        [*payments(3), replayed_event, replayed_event._replace(status="reversed")],
    )
    assert [rows_added[spec.name] for spec in distribution.DISTRIBUTED_TABLES] == [
        1,
        10,
        31,
    ]
    assert not any(path in plan for path in existing_paths for plan in plans)
    chains = [
        chain for plan in plans for chain in get_operators_above_scans(plan, NAMESPACE)
    ]
    assert len(chains) >= 9
    for chain in chains:
        assert set(chain[: chain.index("ShuffledHashJoin")]) <= {"Filter", "Project"}


def test_bulk_load_skips_index_creation_but_updates_existing_index(
    warehouse, as_if_large, configure
):
    configure({limits.BULK_ROWS.setting: "20"})
    facts_spec = schema.FACTS
    replayed_events = [row._replace(time=at("02 10:00")) for row in payments(1)]
    load(warehouse, 1, payments(1))
    assert load(warehouse, 2, payments(2) + replayed_events)[facts_spec.name] == 30
    assert warehouse.key_index(facts_spec) is None
    KeyIndex.build(warehouse.table(facts_spec), segments=2)
    assert load(warehouse, 3, payments(3))[facts_spec.name] == 30
    assert warehouse.key_index(facts_spec).entries().count() == 90


def test_key_lookup_prunes_buckets_after_catalog_reset(spark, warehouse, plan_of):
    table = warehouse.table(schema.ACCOUNTS)
    table.append(make_accounts_df(spark, *range(1, 100)))
    KeyIndex.build(table, segments=5)
    for catalog_table in spark.catalog.listTables(NAMESPACE):
        spark.sql(f"DROP TABLE {NAMESPACE}.{catalog_table.name}")
    result_df = Warehouse(spark, warehouse.root).key_index(schema.ACCOUNTS).find(42)
    assert collect_sorted(result_df, "account_number", "account_id") == [(42, -42)]
    assert "SelectedBucketsCount: 1 out of 5" in plan_of(result_df)


def test_index_stays_valid_after_compaction_and_is_rebuilt_after_other_changes(
    spark, warehouse
):
    table = warehouse.table(schema.ACCOUNTS)
    table.append(make_accounts_df(spark, 1))
    original_index = KeyIndex.build(table, segments=3)
    maintenance.compact_by_age(table, date(2023, 1, 1))
    assert KeyIndex.current(table) == original_index
    table.append(make_accounts_df(spark, 2))
    assert KeyIndex.current(table) is None
    rebuilt_index = KeyIndex.for_writing(table)
    assert rebuilt_index.segments == 3 and collect_sorted(
        rebuilt_index.entries(), "account_number"
    ) == [(1,), (2,)]
    orphaned_paths = [
        path
        for path in maintenance.find_orphaned_folders(warehouse)
        if "/keys/" in path
    ]
    assert [path.rpartition("=")[2] for path in orphaned_paths] == list(
        original_index.parts
    )


def test_index_part_count_stays_bounded_after_many_appends(spark, warehouse):
    table = warehouse.table(schema.ACCOUNTS)
    account_numbers = range(1, MAX_FOLDERS + 2)
    KeyIndex.build(table, segments=2)
    for number in account_numbers:
        accounts_df = make_accounts_df(spark, number)
        index_metadata = KeyIndex.current(table).notes_for(accounts_df)
        table.extend(
            table.manifest(),
            table.write_aside(accounts_df).partitions,
            notes=index_metadata,
        )
    index = KeyIndex.current(table)
    assert len(index.parts) <= MAX_FOLDERS
    assert collect_sorted(index.entries(), "account_number") == [
        (number,) for number in account_numbers
    ]


def test_events_join_balanced_buckets_without_shuffling_index(spark, sample, plan_of):
    matched_df = queries.distribute_by_key(spark, sample, segments=6)
    assert_same_rows(
        matched_df.drop("segment"), run_sql(sample, distribution.MATCHING_EVENTS_SQL)
    )
    bucket_sizes = collect_multiset(
        matched_df.where(f"table_name = '{schema.FACTS.name}'"), "segment"
    )
    assert bucket_sizes.keys() == {(bucket,) for bucket in range(6)}
    assert max(bucket_sizes.values()) < 0.2 * bucket_sizes.total()
    for chain in get_operators_above_scans(plan_of(matched_df), NAMESPACE):
        assert "Exchange" not in chain[: chain.index("ShuffledHashJoin")]
