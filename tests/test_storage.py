import re
import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paymart import limits, schema
from paymart.registry import all_queries
from paymart.storage import layout, maintenance
from paymart.storage.files import Folder
from paymart.storage.manifest import NULL_DATE_PARTITION, IdempotencyToken
from paymart.storage.scratch import ScratchSpace, save, get_checkpoint_dir
from paymart.storage.warehouse import Warehouse
from tests.rows import collect_multiset, make_event, make_df, collect_sorted, october

EVENTS = [
    make_event("c", "done", "01 12:00"),
    make_event("b", "done", "01 09:00"),
    make_event(None, "done", "01 09:00"),
    make_event("d", "done", "02 00:00"),
    make_event("d", "done", "02 00:00"),
    make_event("e", "done", "04 23:59:59.999999", country=" "),
    make_event("f", "", None),
]
LATER_EVENT = make_event("g", "done", "01 18:00")


@pytest.fixture
def table(spark, warehouse):
    staging_table = warehouse.table(schema.STAGED_EVENTS)
    staging_table.append(make_df(spark, EVENTS))
    return staging_table


def read_table_rows(table, days=None) -> Counter:
    return collect_multiset(table.read(days), *schema.EVENTS.columns)


def files(df) -> set[str]:
    return {unquote(urlparse(file).path) for file in df.inputFiles()}


def test_rows_round_trip_across_sessions(spark, warehouse, table):
    reopened = Warehouse(spark.newSession(), warehouse.root)
    reopened.ensure_tables()
    assert read_table_rows(reopened.table(table.spec)) == Counter(EVENTS)


def test_day_is_read_from_its_own_sorted_partition(table):
    (file,) = files(table.read([october(1)]))
    assert "event_date=2022-10-01" in file
    assert pq.ParquetFile(file).read()["operation_id"].to_pylist() == [None, "b", "c"]
    assert read_table_rows(table, [None]) == Counter(EVENTS[-1:])


def test_large_partition_is_split_into_sorted_files(
    spark, table, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hourly_events = [
        make_event("a", "done", f"09 {hour:02}:00") for hour in reversed(range(24))
    ]
    table.append(make_df(spark, hourly_events))
    parts = [pq.ParquetFile(file).read() for file in files(table.read([october(9)]))]
    assert len(parts) > 1 and sum(map(len, parts)) == 24
    assert all(part == part.sort_by("transaction_dt") for part in parts)


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = (
        make_df(spark, EVENTS)
        .repartition(4)
        .withColumn("amount", F.raise_error("lost"))
    )
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert read_table_rows(table) == Counter(EVENTS)


def test_append_with_token_is_idempotent(spark, table):
    tokens = [
        IdempotencyToken("job", 0),
        IdempotencyToken("job", 0),
        IdempotencyToken("job", 1),
        IdempotencyToken("job", 0),
    ]
    assert [table.append(make_df(spark, [LATER_EVENT]), token) for token in tokens] == [
        1,
        0,
        1,
        0,
    ]


def test_conflicting_commit_is_rejected(table):
    base_manifest = table.manifest()
    table.publish(base_manifest)
    with pytest.raises(FileExistsError):
        table.publish(base_manifest, remove=base_manifest.partitions)
    assert read_table_rows(table) == Counter(EVENTS)


def test_replace_clears_partitions_without_new_rows_and_preserves_reader_snapshot(
    spark, table
):
    snapshot_df = table.read().select(schema.EVENTS.columns)
    table.replace(make_df(spark, [LATER_EVENT]), [october(1), october(2)])
    assert read_table_rows(table) == Counter([LATER_EVENT, *EVENTS[-2:]])
    assert collect_multiset(snapshot_df) == Counter(EVENTS)


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside the days"):
        table.replace(make_df(spark, [LATER_EVENT]), [october(2)])


def test_drop_partitions_is_idempotent_and_metadata_only(warehouse, table):
    files_before = files(table.read())
    dropped_files = files(table.read([october(2)]))
    maintenance.drop_partitions(table, october(2), october(3))
    version = table.manifest().version
    maintenance.drop_partitions(table, october(2), october(3))
    assert table.manifest().version == version
    assert files(table.read()) == files_before - dropped_files
    orphaned_folders = [
        Path(urlparse(folder).path)
        for folder in maintenance.find_orphaned_folders(warehouse)
    ]
    assert orphaned_folders == [Path(file).parent for file in dropped_files]


@pytest.mark.parametrize(
    ("period", "group"),
    [
        ("2020-12-31", "2020"),
        ("2020-12", "2020"),
        ("2021-01-01", "2021-01"),
        ("2022-08-31", "2022-08"),
        ("2022-09-01", "2022-09-01"),
        ("2023-01-01", "2023-01-01"),
    ],
)
def test_age_group_uses_calendar_months_and_years(period, group):
    assert (
        maintenance.get_age_group(period, date(2022, 11, 2), months=3, years=2) == group
    )


def test_compaction_preserves_rows_and_is_idempotent(table, stopping_before):
    with stopping_before(table.spec.name):
        maintenance.compact_by_age(table, date(2023, 1, 1))
    assert read_table_rows(table) == Counter(EVENTS)
    assert maintenance.compact_by_age(table, date(2023, 1, 1)) == ["2022-10"]
    assert maintenance.compact_by_age(table, date(2023, 1, 1)) == []
    assert read_table_rows(table) == Counter(EVENTS)
    (file,) = files(table.read([october(1)]))
    timestamps = pq.ParquetFile(file).read()["transaction_dt"].to_pylist()
    assert timestamps == sorted(row.time for row in EVENTS[:-1])


def test_individual_days_can_be_read_and_dropped_after_compaction(table):
    maintenance.compact_by_age(table, date(2023, 1, 1))
    assert read_table_rows(table, [october(2)]) == Counter(EVENTS[3:5])
    maintenance.drop_partitions(table, october(1), october(2))
    assert read_table_rows(table) == Counter(EVENTS[-2:])


def test_late_row_is_added_to_age_group_without_rewriting_existing_files(spark, table):
    maintenance.regroup_by_age(table, date(2023, 1, 1))
    files_before = files(table.read())
    table.append(make_df(spark, [LATER_EVENT]))
    maintenance.regroup_by_age(table, date(2023, 1, 1))
    assert table.periods() == {"2022-10", NULL_DATE_PARTITION} and files_before < files(
        table.read()
    )
    assert read_table_rows(table) == Counter([*EVENTS, LATER_EVENT])


def test_date_filter_prunes_partitions_before_and_after_compaction(
    spark, warehouse, table, plan_of
):
    december_event = LATER_EVENT._replace(time=datetime(2022, 12, 24))
    table.append(
        make_df(
            spark,
            [
                LATER_EVENT,
                december_event,
                december_event._replace(time=datetime(2022, 12, 25)),
            ],
        )
    )
    for _ in ("daily folders", "October as one folder"):
        df = warehouse.read(table.spec)
        dec_24_df = df.where(F.col("event_date") == date(2022, 12, 24))
        assert re.search(r"PartitionFilters: \[[^]]*= 2022-12-24", plan_of(dec_24_df))
        assert collect_sorted(dec_24_df, *schema.EVENTS.columns) == [december_event]
        oct_2_df = df.where(F.col("event_date") == october(2))
        assert collect_sorted(oct_2_df, *schema.EVENTS.columns) == EVENTS[3:5]
        maintenance.compact_by_age(table, date(2023, 1, 1))
    assert "GreaterThanOrEqual(transaction_dt,2022-10-02T00:00)" in plan_of(oct_2_df)


@pytest.mark.parametrize(
    ("sizes", "merged"),
    [
        ([5] * 8, 0),
        ([5] * 9, 9),
        ([1000, *[5] * 8], 8),
        ([10**power for power in range(9)], 2),
    ],
)
def test_only_small_folders_are_selected_for_merge(sizes, merged):
    folders_to_merge = layout.select_folders_to_merge(dict(enumerate(sizes)))
    assert [sizes[folder] for folder in folders_to_merge] == sorted(sizes)[:merged]


def test_latest_manifest_is_found_without_directory_listing(
    spark, warehouse, table, monkeypatch
):
    for number in range(100):
        table.publish(table.manifest(), notes={"number": number})
    monkeypatch.delattr(Folder, "paths")
    assert Warehouse(spark, warehouse.root).table(table.spec).manifest().notes == {
        "number": 99
    }


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    (retained_file,) = files(save(spark.range(1, numPartitions=1)).rows)
    with ScratchSpace(spark) as scratch:
        (scratch_file,) = files(scratch.save(spark.range(1, numPartitions=1)).rows)
    assert scratch_file.startswith(get_checkpoint_dir(spark))
    assert Path(retained_file).exists() and not Path(scratch_file).exists()


@pytest.mark.parametrize(
    "name", ["turnover_cube", "settlement_latency", "late_event_days"]
)
def test_small_report_leaves_no_large_intermediate_files(
    spark, sample, configure, name
):
    configure({limits.LARGE_TABLE_BYTES.setting: "100"})
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    folders_before = set(checkpoint_dir.iterdir())
    result = all_queries()[name](spark, sample)
    remaining_files = [
        file
        for folder in set(checkpoint_dir.iterdir()) - folders_before
        for file in folder.rglob("*.parquet")
    ]
    assert (
        sum(pq.read_metadata(file).num_rows for file in remaining_files)
        <= 5 * result.count()
    )
