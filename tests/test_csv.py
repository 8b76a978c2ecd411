"""Tests for CSV ingestion and export. The malformed lines are synthetic test data."""

from collections import Counter
from decimal import Decimal

import pytest

from paymart import schema
from paymart.operators.runs import DailyRuns
from paymart.plans import queries, staging
from paymart.plans.staging import LineCounts
from paymart.sources import csv_export, csv_lines, text_files
from paymart.sources.snapshot import Snapshot
from tests.rows import (
    Event,
    at,
    collect_multiset,
    make_event,
    make_df,
    collect_sorted,
    october,
    quote,
)

VALID_LINE = "a,1,2,420,north,done,transfer,100,2022-10-01T09:00:00"
PARSED_EVENT = make_event("a", "done", "01 09:00")

ACCEPTED_LINES = {
    VALID_LINE: PARSED_EVENT,
    ",,,,,,,,": Event(*[None] * 9),
    VALID_LINE.replace("north", '" a,""b"" "'): PARSED_EVENT._replace(
        country=' a,"b" '
    ),
    VALID_LINE.replace("north", '""'): PARSED_EVENT._replace(country=None),
    VALID_LINE.replace("north", "\U0001f30d" * 50): PARSED_EVENT._replace(
        country="\U0001f30d" * 50
    ),
    VALID_LINE.replace("100", '"+0100"'): PARSED_EVENT,
    VALID_LINE.replace("100", str(-(2**63))): PARSED_EVENT._replace(amount=-(2**63)),
    VALID_LINE.replace("T09:00:00", ""): PARSED_EVENT._replace(time=at("01 00:00")),
    VALID_LINE.replace("T09:00:00", " 09:00:00.5"): PARSED_EVENT._replace(
        time=at("01 09:00:00.500")
    ),
}
REJECTED_LINES = {
    "": "blank",
    ",".join(schema.EVENTS.columns): "account_number_from is not",
    VALID_LINE + ",": "found 10",
    VALID_LINE[:20]: "found 6",
    VALID_LINE.replace("north", '"north'): "quote",
    VALID_LINE.replace("north", "n" * 51): "country is over 50",
    "a" * 100 + VALID_LINE: "operation_id is over 100",
    **{
        VALID_LINE.replace("100", bad): "amount is not"
        for bad in (" 1", "1.0", "1e2", str(2**63), "١")
    },
    **{
        VALID_LINE.replace("2022-10-01T09:00:00", bad): "transaction_dt is not"
        for bad in (
            "2022-10",
            "2022-02-29",
            "2022-10-01T09:00",
            "2022-10-01T24:00:00",
            "2022-10-01T09:00:60",
            "2022-10-01T09:00:00Z",
            "2022-10-01T09:00:00.1234567",
        )
    },
}


def parse_csv_lines(spark, lines, layout):
    numbered_lines = [("file", line_no, line) for line_no, line in enumerate(lines, 1)]
    return csv_lines.parse_lines(
        make_df(spark, numbered_lines, schema.EXTRACT_LINES), layout
    )


def test_valid_lines_parse_to_expected_values(spark):
    parsed_df = parse_csv_lines(spark, ACCEPTED_LINES, csv_lines.EVENT_LAYOUT)
    expected = [(line, None, *values) for line, values in ACCEPTED_LINES.items()]
    assert collect_multiset(
        parsed_df, "raw_line", "reason", *schema.EVENTS.columns
    ) == Counter(expected)


def test_malformed_lines_report_reject_reason(spark):
    reasons = dict(
        collect_sorted(
            parse_csv_lines(spark, REJECTED_LINES, csv_lines.EVENT_LAYOUT),
            "raw_line",
            "reason",
        )
    )
    for line, expected_reason in REJECTED_LINES.items():
        assert expected_reason in (reasons[line] or ""), line


def test_rates_are_rounded_to_three_decimals_before_overflow_check(spark):
    valid_rates = {
        "0.9555": "0.956",
        "-0.0005": "-0.001",
        "99.9994": "99.999",
        "7": "7",
    }
    invalid_rates = ["99.9995", "-100", "1e1", "NaN", "0,9"]
    lines = [f"410,420,2022-10-01,{rate}" for rate in [*valid_rates, *invalid_rates]]
    valid_df = parse_csv_lines(spark, lines, csv_lines.QUOTE_LAYOUT).where(
        "reason IS NULL"
    )
    assert collect_multiset(valid_df, "currency_with_div") == Counter(
        (Decimal(r),) for r in valid_rates.values()
    )


def test_rate_file_is_appended_on_every_load(warehouse, tmp_path):
    file = tmp_path / "rates.csv"
    file.write_text("from,into,time,rate\n410,420,2022-10-01,0.9\n")
    for _ in range(2):
        assert staging.stage_rates(warehouse, str(file)) == LineCounts(
            accepted=1, rejected=1
        )
    assert collect_multiset(warehouse.table(schema.STAGED_QUOTES).read()) == {
        quote("01 00:00", 410, "0.9"): 2
    }


def test_rejects_keep_line_numbers_across_input_splits(warehouse, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    malformed_lines = {1: "header", 2: "", 77: "cut off,1", 200: "last"}
    text = "\n".join(
        malformed_lines.get(line_no, VALID_LINE) for line_no in range(1, 201)
    )
    for folder in ("monday", "tuesday"):
        (tmp_path / "inbox" / folder).mkdir(parents=True)
        (tmp_path / "inbox" / folder / "a +%20.csv").write_text(text)
    assert staging.load_transactions_csv(
        warehouse, str(tmp_path / "inbox")
    ) == LineCounts(392, 8)
    rejects = collect_multiset(
        warehouse.read(schema.REJECTED_EVENT_LINES), "file_name", "line_no", "raw_line"
    )
    assert rejects == {
        ("a +%20.csv", line_no, line): 2 for line_no, line in malformed_lines.items()
    }


def test_file_load_rejects_match_csv_rejects_query(spark, sample, warehouse, tmp_path):
    lines_df = Snapshot(spark, sample).read(schema.EXTRACT_LINES)
    text_files.write_lines(lines_df, str(tmp_path / "inbox"))
    counts = staging.load_transactions_csv(warehouse, str(tmp_path / "inbox"))
    assert counts.rejected > 0
    assert counts.accepted + counts.rejected == lines_df.count()
    rejected_df = warehouse.read(schema.REJECTED_EVENT_LINES)
    assert collect_multiset(rejected_df) == collect_multiset(
        queries.csv_rejects(spark, sample)
    )


def test_resumed_load_does_not_duplicate_rejects(warehouse, stopping_before, tmp_path):
    file = tmp_path / "events.csv"
    file.write_text(f"{VALID_LINE}\nbad\n")
    with stopping_before(schema.STAGED_EVENTS.name):
        staging.load_transactions_csv(warehouse, str(file))
    assert staging.load_transactions_csv(warehouse, str(file)) == LineCounts(1, 1)
    assert warehouse.read(schema.STAGED_EVENTS).count() == 1
    assert warehouse.read(schema.REJECTED_EVENT_LINES).count() == 1


def test_rejects_in_other_csv_dialects_are_reprocessed_exactly_once(
    warehouse, stopping_before, tmp_path
):
    semicolon_line = VALID_LINE.replace(",", ";").replace("north", '"a;b"')
    (tmp_path / "events.csv").write_bytes(
        f"{semicolon_line}\n{VALID_LINE}\r\nbeyond;repair\n".encode()
    )
    staging.load_transactions_csv(warehouse, str(tmp_path / "events.csv"))
    with stopping_before(schema.REJECTED_EVENT_LINES.name):
        staging.reprocess_rejects(warehouse, staging.EVENT_FEED)
    staging.reprocess_rejects(warehouse, staging.EVENT_FEED)
    staged_rows = collect_sorted(
        warehouse.read(schema.STAGED_EVENTS), *schema.EVENTS.columns
    )
    assert staged_rows == [PARSED_EVENT._replace(country="a;b"), PARSED_EVENT]
    rejects = collect_sorted(
        warehouse.read(schema.REJECTED_EVENT_LINES), "line_no", "raw_line"
    )
    assert rejects == [(3, "beyond;repair")]


def read_extracts_by_day(folder) -> dict[str, str]:
    return {
        partition_dir.name: "".join(
            file.read_bytes().decode() for file in partition_dir.glob("part-*")
        )
        for partition_dir in folder.glob("extract_day=*")
    }


@pytest.mark.parametrize(
    ("country", "field"),
    [
        (" é ", " é "),
        ("", ""),
        ('a,"b"', '"a,""b"""'),
        ("a\rb", '"a\rb"'),
        ("a\nb", '"a\nb"'),
    ],
)
def test_export_quotes_fields_only_when_required(spark, tmp_path, country, field):
    events_df = make_df(spark, [PARSED_EVENT._replace(country=country)])
    csv_export.export_events(
        events_df, str(tmp_path), DailyRuns(october(1), october(2))
    )
    expected_record = VALID_LINE.replace("north", field)
    assert read_extracts_by_day(tmp_path) == {
        "extract_day=2022-10-01": f"{expected_record}\n"
    }
    extracts_df = csv_export.read_extracts(spark, str(tmp_path))
    assert collect_sorted(extracts_df) == [(october(1), expected_record)]


def test_multiline_records_are_read_intact_across_input_splits(
    spark, tmp_path, configure
):
    countries = ["north", 'a\n"\n\nb', "\n", "south"] * 20
    events_df = make_df(
        spark, [PARSED_EVENT._replace(country=text, type=text) for text in countries]
    )
    csv_export.export_events(
        events_df, str(tmp_path), DailyRuns(october(1), october(1))
    )
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    fields = [
        text if text.isalpha() else '"' + text.replace('"', '""') + '"'
        for text in countries
    ]
    expected_records = [
        (VALID_LINE.replace("north", field).replace(PARSED_EVENT.type, field),)
        for field in fields
    ]
    assert collect_multiset(
        csv_export.read_extracts(spark, str(tmp_path)), "line"
    ) == Counter(expected_records)


def test_nothing_is_written_for_days_without_rows(spark, tmp_path):
    runs = DailyRuns(october(5), october(6))
    assert (
        csv_export.export_events(make_df(spark, [PARSED_EVENT]), str(tmp_path), runs)
        == 0
    )
    assert read_extracts_by_day(tmp_path) == {}
    assert csv_export.read_extracts(spark, str(tmp_path)).isEmpty()


def test_reexport_overwrites_only_target_partition(spark, tmp_path):
    initial_df = make_df(
        spark,
        [make_event("old", "done", "01 08:00"), make_event("kept", "done", "02 08:00")],
    )
    csv_export.export_events(
        initial_df, str(tmp_path), DailyRuns(october(1), october(2))
    )
    expected = read_extracts_by_day(tmp_path) | {
        "extract_day=2022-10-01": f"{VALID_LINE}\n"
    }
    replacement_df = make_df(spark, [PARSED_EVENT])
    csv_export.export_events(
        replacement_df, str(tmp_path), DailyRuns(october(1), october(1))
    )
    assert read_extracts_by_day(tmp_path) == expected


def test_export_and_load_round_trip_is_lossless(spark, warehouse, tmp_path):
    events = [
        PARSED_EVENT,
        PARSED_EVENT,
        make_event(
            ' "x", ',
            None,
            "01 23:59:59.000010",
            sender=None,
            amount=-(2**63),
            type="\\",
        ),
    ]
    folder = str(tmp_path / "extracts")
    csv_export.export_events(
        make_df(spark, events), folder, DailyRuns(october(1), october(1))
    )
    assert staging.load_transactions_csv(warehouse, folder) == LineCounts(3, 0)
    assert collect_multiset(
        warehouse.read(schema.STAGED_EVENTS), *schema.EVENTS.columns
    ) == Counter(events)
