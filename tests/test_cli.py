from paymart import schema
from paymart.cli import main
from paymart.registry import all_queries
from tests import two_days
from tests.rows import make_event, collect_sorted, october, write_parquet_file


def test_daily_jobs_run_from_cli(spark, warehouse, tmp_path):
    events_path, rates_path, report_path = (
        str(tmp_path / name) for name in ("events", "rates.csv", "report")
    )
    write_parquet_file(events_path, two_days.EVENTS)
    lines = [
        f"{row.currency},{row.into},{row.time},{row.rate}" for row in two_days.QUOTES
    ]
    (tmp_path / "rates.csv").write_text("\n".join(lines))
    date_args = ["--day", "2022-10-01", "--through", "2022-10-02"]

    def run_cli(*command: str) -> None:
        assert main([*command, "--warehouse", warehouse.root]) == 0

    run_cli("stage-rates", rates_path)
    run_cli("stage-events", "--source", events_path, *date_args)
    run_cli("load-detail", *date_args)
    run_cli("compact", schema.FACTS.name, "--as-of", "2023-06-01")
    run_cli("refresh-mart", "--rate-match", "window", *date_args)
    run_cli("refresh-mart", "--rate-match", "same_day", *date_args)
    assert (
        collect_sorted(warehouse.read(schema.MART)) == two_days.EXPECTED_SAME_DAY_MART
    )
    run_cli("roll-back-mart")
    assert collect_sorted(warehouse.read(schema.MART)) == two_days.EXPECTED_WINDOW_MART
    assert (
        main(
            [
                "run-query",
                "mart_reconciliation",
                warehouse.root,
                "--output",
                report_path,
            ]
        )
        == 0
    )
    assert (
        collect_sorted(spark.read.parquet(report_path), "verdict") == [("equal",)] * 5
    )


def test_failed_day_returns_nonzero_exit_code(warehouse, tmp_path):
    events_path = str(tmp_path / "events")
    write_parquet_file(events_path, [make_event("a", "done", "01 09:00", amount=None)])
    args = [
        "--warehouse",
        warehouse.root,
        "--source",
        events_path,
        "--day",
        "2022-10-01",
    ]
    assert main(["stage-events", *args]) == 1
    assert main(["run-all-layers", "--rate-match", "window", *args]) == 1


def test_late_events_and_corrections_are_applied_after_rebuild(
    warehouse, tmp_path, capsys
):
    snapshot_dir = tmp_path / "snapshot"
    source_path = str(tmp_path / "source")
    queued_events = [
        make_event(operation_id, "queued", "01 09:00")
        for operation_id in ("corrected", "late")
    ]
    events = [*queued_events, make_event("corrected", "done", "02 09:00")]
    write_parquet_file(snapshot_dir / "payment_events.parquet", events)
    write_parquet_file(snapshot_dir / "currency_rates.parquet", [], schema.QUOTES)
    new_events = [
        make_event("corrected", "done", "02 09:00", amount=500),
        make_event("late", "done", "01 10:00"),
    ]
    write_parquet_file(source_path, new_events)
    warehouse_args = ["--warehouse", warehouse.root]
    rate_match_args = ["--rate-match", "same_day"]
    source_args = [
        "--source",
        source_path,
        "--day",
        "2022-10-01",
        "--through",
        "2022-10-02",
    ]

    assert main(["rebuild", str(snapshot_dir), *warehouse_args, *rate_match_args]) == 0
    assert (
        main(["reload-late-days", *warehouse_args, *source_args, *rate_match_args]) == 0
    )
    assert main(["merge-corrections", *warehouse_args, *source_args]) == 0
    stale_day = capsys.readouterr().out.strip()
    assert (
        main(["refresh-mart", "--day", stale_day, *warehouse_args, *rate_match_args])
        == 0
    )
    totals = collect_sorted(warehouse.read(schema.MART), "date_update", "amount_total")
    assert totals == [(october(1), 100), (october(2), 500)]


def test_exported_days_can_be_streamed_into_staging_and_dropped(
    warehouse, tmp_path, capsys
):
    events_path = str(tmp_path / "events")
    inbox_dir = str(tmp_path / "inbox")
    write_parquet_file(
        events_path,
        [make_event("a", "done", "01 09:00"), make_event("b", "done", "02 09:00")],
    )
    warehouse_args = ["--warehouse", warehouse.root]
    for day in ("2022-10-01", "2022-10-02"):
        assert (
            main(["export-events", inbox_dir, "--source", events_path, "--day", day])
            == 0
        )
        assert main(["run-stream", "stage_extracts", inbox_dir, *warehouse_args]) == 0
    assert (
        main(["drop-days", "transactions", "--day", "2022-10-02", *warehouse_args]) == 0
    )
    assert collect_sorted(warehouse.read(schema.STAGED_EVENTS), "operation_id") == [
        ("a",)
    ]
    assert main(["list-unused", *warehouse_args]) == 0
    (orphaned_folder,) = capsys.readouterr().out.splitlines()
    assert orphaned_folder.endswith("event_date=2022-10-02")


def test_every_query_is_listed_with_description(capsys):
    assert main(["list-queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
