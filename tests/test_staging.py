from dataclasses import astuple

from paymart import schema
from paymart.operators.runs import DailyRuns
from paymart.plans.staging import stage_transactions
from paymart.quality.source import INCOMPLETE_EVENTS, validate_transactions
from paymart.storage.maintenance import drop_partitions
from tests.rows import make_event, make_df, collect_sorted, october

RUNS = DailyRuns(october(1), october(4))
COMPLETE_EVENTS = [
    make_event("empty text", "done", "01 09:00", country=""),
    make_event("midnight", "done", "02 00:00"),
    make_event("too wide", "done", "02 09:00", type="t" * 51),
    make_event("beside a null", "done", "03 09:00"),
    make_event("no time", "done", None),
]
INCOMPLETE_EVENT = make_event("incomplete", "done", "03 10:00", amount=None)
EXPECTED_STAGED_ROWS = [
    (october(1), "empty text", None),
    (october(1), "midnight", "north"),
    (october(2), "midnight", "north"),
]


def staged(warehouse) -> list[tuple]:
    return collect_sorted(
        warehouse.read(schema.STAGED_EVENTS), "load_day", "operation_id", "country"
    )


def read_quarantined_events(warehouse) -> list[tuple]:
    return collect_sorted(
        warehouse.read(schema.QUARANTINED_EVENTS), "operation_id", "reason"
    )


def test_null_field_fails_day_and_oversized_field_quarantines_row(spark, warehouse):
    report = stage_transactions(
        warehouse, make_df(spark, [*COMPLETE_EVENTS, INCOMPLETE_EVENT]), RUNS
    )
    assert list(map(astuple, report)) == [
        (october(1), "loaded", 2, 0, 0, 2),
        (october(2), "loaded", 2, 0, 1, 1),
        (october(3), "failed", 2, 1, 0, 0),
        (october(4), "skipped", 0, 0, 0, 0),
    ]
    assert staged(warehouse) == EXPECTED_STAGED_ROWS
    assert read_quarantined_events(warehouse) == [
        ("too wide", "transaction_type is over 50 characters")
    ]


def test_rerun_stages_only_corrected_day(spark, warehouse):
    stage_transactions(
        warehouse, make_df(spark, [*COMPLETE_EVENTS, INCOMPLETE_EVENT]), RUNS
    )
    stage_transactions(warehouse, make_df(spark, COMPLETE_EVENTS), RUNS)
    assert staged(warehouse) == [
        *EXPECTED_STAGED_ROWS,
        (october(3), "beside a null", "north"),
    ]
    assert len(read_quarantined_events(warehouse)) == 1


def test_rerun_returns_original_report_and_warns_about_late_rows(
    spark, warehouse, caplog
):
    first_report = stage_transactions(warehouse, make_df(spark, COMPLETE_EVENTS), RUNS)
    source_with_late_event = make_df(
        spark, [*COMPLETE_EVENTS, make_event("late", "done", "01 10:00")]
    )
    assert stage_transactions(warehouse, source_with_late_event, RUNS) == first_report
    assert "the extract of 2022-10-01 now has 3 rows, but had 2" in caplog.text


def test_interrupted_run_stages_nothing_and_can_be_retried(
    spark, warehouse, stopping_before
):
    source = make_df(spark, [*COMPLETE_EVENTS, INCOMPLETE_EVENT])
    with stopping_before(schema.STAGED_EVENTS.name):
        stage_transactions(warehouse, source, RUNS)
    assert staged(warehouse) == []
    stage_transactions(warehouse, source, RUNS)
    assert staged(warehouse) == EXPECTED_STAGED_ROWS
    assert len(read_quarantined_events(warehouse)) == 1


def test_day_is_reextracted_on_request(spark, warehouse):
    runs = DailyRuns(october(3), october(3))
    for force_extract in (False, False, True):
        stage_transactions(
            warehouse, make_df(spark, COMPLETE_EVENTS), runs, force_extract
        )
    assert staged(warehouse) == [(october(3), "beside a null", "north")] * 2


def test_dropped_partition_is_reloaded_once(spark, warehouse):
    source = make_df(spark, COMPLETE_EVENTS)
    runs = DailyRuns(october(3), october(3))
    stage_transactions(warehouse, source, runs)
    drop_partitions(warehouse.table(schema.STAGED_EVENTS), october(3), october(3))
    (reload_report,), (rerun_report,) = (
        stage_transactions(warehouse, source, runs) for _ in range(2)
    )
    assert (
        astuple(reload_report)
        == astuple(rerun_report)
        == (october(3), "loaded", 1, 0, 0, 1)
    )
    assert staged(warehouse) == [(october(3), "beside a null", "north")]


def test_validation_detects_incomplete_events_before_staging(spark, warehouse):
    quarantine = warehouse.table(INCOMPLETE_EVENTS)
    assert not validate_transactions(
        make_df(spark, [*COMPLETE_EVENTS, INCOMPLETE_EVENT]), quarantine
    )
    assert collect_sorted(quarantine.read(), "missing_fields") == [
        ("amount",),
        ("transaction_dt",),
    ]
    assert validate_transactions(make_df(spark, COMPLETE_EVENTS[:-1]), quarantine)


def test_multi_day_window_extracts_following_days(spark, warehouse):
    runs = DailyRuns(october(1), october(1), window_days=3)
    (run,) = stage_transactions(warehouse, make_df(spark, COMPLETE_EVENTS), runs)
    assert (run.rows_extracted, run.rows_staged) == (4, 3)
