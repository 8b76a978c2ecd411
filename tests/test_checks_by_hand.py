"""Tests for each data quality check on ties and boundary values, with hand-calculated results."""

from datetime import date, datetime

from paymart.quality import queries
from tests.rows import make_event, october
from tests.small_snapshot import make_fact, published, rate

FACT_TABLE_NAME = "fct_trans_amount_status"


def test_validation_flags_only_nulls_and_preserves_duplicates(answer):
    incomplete_event = make_event("a", "done", None, sender=None)
    events = [
        incomplete_event,
        incomplete_event,
        make_event("", "x" * 99, "01 09:00", sender=-1, amount=0),
    ]
    expected = (*incomplete_event, "account_number_from,transaction_dt")
    assert answer(queries.validate_transactions, events=events) == [expected] * 2


def test_nulls_are_counted_per_date_and_empty_strings_are_not_null(answer):
    status_times = [
        ("", "01 00:00"),
        ("", "01 09:00"),
        (None, "01 23:59:59.999999"),
        ("done", None),
    ]
    actual = answer(
        queries.check_not_null, events=[make_event("a", *pair) for pair in status_times]
    )
    assert len(actual) == 2 * 9
    assert [row for row in actual if row[1] == "status"] == [
        (None, "status", 1, 0, 1),
        (october(1), "status", 3, 1, 1),
    ]


def test_primary_key_check_includes_next_midnight_and_ignores_exact_duplicates(answer):
    events = [
        make_event("a", "queued", time) for time in ("01 09:00", "02 00:00", "02 00:00")
    ]
    events += [
        make_event("b", None, "05 09:00", amount=amount) for amount in (None, None, 1)
    ]
    assert answer(queries.check_primary_key, events=events) == [
        ("dm_transactions", october(1), "a", None, None, None, None, 2),
        (FACT_TABLE_NAME, october(1), "a", 1, 2, 420, "queued", 2),
        (FACT_TABLE_NAME, october(5), "b", 1, 2, 420, None, 2),
    ]


def test_width_check_counts_code_points_with_inclusive_limit(answer):
    events = [
        make_event("é" * 60, "😀" * width, None) for width in (30, 31, 31, 50, 51)
    ]
    assert answer(queries.check_widths, events=events) == [
        ("status", "😀" * 31, 31, 2, True),
        ("status", "😀" * 50, 50, 1, True),
        ("status", "😀" * 51, 51, 1, False),
    ]


def test_label_variant_ties_are_broken_lexicographically(answer):
    decomposed = "e\N{COMBINING ACUTE ACCENT}"
    spellings = ["é", "é", " É", " É", decomposed, "a b", "a_b"]
    events = [make_event("a", "done", None, country=spelling) for spelling in spellings]
    assert answer(queries.label_variants, events=events) == [
        ("country", " É", "é", 2, " É"),
        ("country", decomposed, "é", 1, " É"),
        ("country", "é", "é", 2, " É"),
    ]


def test_foreign_key_check_flags_ids_from_wrong_dimension(answer):
    facts = [make_fact("01 09:00"), make_fact("01 09:00", receiver=420, country=3)]
    rates = [rate("01 00:00", 410, "1", into=1)]
    assert answer(queries.check_foreign_keys, facts=facts, rates=rates, types=[9]) == [
        ("dm_transactions", "trans_type_id", 1, 9),
        ("fct_currency_exchange", "currency_id_with", 1, 1),
        (FACT_TABLE_NAME, "account_to", 2, 420),
        (FACT_TABLE_NAME, "country_id", 2, 3),
    ]


def test_dimension_member_is_used_if_any_row_references_it(answer):
    facts = [make_fact("01 09:00", status=None)]
    rates = [rate("01 00:00", 999, "1", into=430)]
    assert answer(
        queries.unused_dimension_members, facts=facts, rates=rates, types=[1, 1]
    ) == [
        ("dm_accounts", 3, "3"),
        ("dm_countries", 2, "south"),
        ("dm_currencies", 410, "410"),
        ("dm_currencies", 440, "440"),
        ("dm_trans_types", 2, "refund"),
        ("dm_transactions", 2, "op-2"),
    ]


def test_one_day_lag_is_not_late(answer):
    facts = [
        make_fact(time) for time in ("01 23:59", "02 00:00", "02 09:00", "09 09:00")
    ]
    assert answer(queries.load_freshness, facts=facts) == [
        (october(3), "db", 4, 3, 1, 2)
    ]


def test_events_are_classified_by_first_matching_rule(answer):
    events = [
        *[make_event(None, "queued", "01 09:00", sender=0)] * 2,
        make_event("a", "queued", "01 09:00", receiver=0),
        make_event("a", "done", "01 09:00"),
        make_event("op-1", "done", "01 09:00"),
        make_event("b", "done", "01 09:00"),
        make_event("b", "queued", "02 00:00"),
    ]
    assert answer(queries.dropped_events, events=events) == [
        (october(1), "bad_account", 1, 1, 1),
        (october(1), "incomplete", 2, 1, 0),
        (october(1), "loadable", 2, 2, 2),
        (october(1), "never_queued", 1, 1, 1),
        (october(2), "loadable", 1, 1, 1),
    ]


def test_late_event_check_includes_events_through_last_loaded_midnight(answer):
    noon = datetime(2022, 9, 30, 12)
    loaded_event = make_event("op-1", "done", None)._replace(time=noon)
    events = [
        loaded_event,
        loaded_event._replace(country=None),
        loaded_event._replace(sender=9),
    ]
    events += [
        make_event("op-1", "done", time) for time in ("01 00:00", "01 00:00:00.000001")
    ]
    assert answer(queries.late_event_days, events=events, facts=[make_fact(noon)]) == [
        (date(2022, 9, 30), 1, 0, 1, True),
        (october(1), 0, 1, 0, False),
    ]


def test_mart_reconciliation_uses_rates_at_both_midnight_boundaries(answer):
    facts = [
        make_fact("01 09:00", -1, currency=410),
        make_fact("01 09:00"),
        make_fact("02 09:00"),
    ]
    rates = [rate("01 00:00", 410, "1"), rate("02 00:00", 410, "0.005")]
    mart = [published(october(day), 420, 100, count=day) for day in (1, 2, 3)]
    actual = answer(queries.mart_reconciliation, facts=facts, rates=rates, mart=mart)
    assert [(row[0].day, row[1], str(row[3]), row[-1]) for row in actual] == [
        (1, 410, "-1.01", "unpublished"),
        (1, 420, "100.00", "equal"),
        (2, 420, "100.00", "different"),
        (3, 420, "None", "unsupported"),
    ]
