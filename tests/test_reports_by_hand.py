"""Check each report against hand-computed results on small inputs with ties and boundary cases."""

from datetime import date, datetime
from decimal import Decimal

from pytest import approx

from paymart.analytics import queries
from tests.rows import at, make_event, october, quote
from tests.small_snapshot import make_fact, published, rate

MICROSECONDS_PER_MINUTE = 60 * 10**6
TIED_STATUS_EVENTS = [
    *(
        make_event("a", status, "01 09:00")
        for status in ("done", "blocked", "in_progress", "queued")
    ),
    make_event("a", "done", "01 09:30"),
    make_event("a", "queued", "01 10:00"),
    make_event("a", "in_progress", "01 10:00:01"),
]


def test_lifecycle_uses_earliest_timestamp_per_status(answer):
    events = [
        make_event("a", "queued", "01 09:01"),
        make_event("a", "other", "01 09:00", sender=None),
    ]
    events += [
        make_event("a", "done", time)
        for time in ("01 09:00", "01 09:00", "01 10:00", None)
    ]
    assert answer(queries.operation_lifecycle, events=events) == [
        (
            "a",
            at("01 09:01"),
            None,
            at("01 09:00"),
            None,
            None,
            4,
            -MICROSECONDS_PER_MINUTE,
        )
    ]


def test_status_history_orders_ties_and_drops_consecutive_duplicates(answer):
    nine_am = at("01 09:00")
    ten_am = at("01 10:00")
    last_event_time = at("01 10:00:01")
    assert answer(queries.status_history, events=TIED_STATUS_EVENTS) == [
        ("a", 1, "queued", nine_am, nine_am),
        ("a", 2, "in_progress", nine_am, nine_am),
        ("a", 3, "blocked", nine_am, nine_am),
        ("a", 4, "done", nine_am, ten_am),
        ("a", 5, "queued", ten_am, last_event_time),
        ("a", 6, "in_progress", last_event_time, None),
    ]


def test_repeated_transition_counts_operation_once(answer):
    assert answer(queries.status_transitions, events=TIED_STATUS_EVENTS) == [
        ("blocked", "done", 1, 1, 0),
        ("done", "queued", 1, 1, 3600),
        ("in_progress", "blocked", 1, 1, 0),
        ("queued", "in_progress", 2, 1, 0.5),
    ]


def test_backlog_midnight_cutoff_is_exclusive(answer):
    events = [
        make_event("a", "queued", "02 00:00"),
        make_event("a", "blocked", "04 00:00"),
    ]
    events += [
        make_event("backwards", "queued", "02 09:00"),
        make_event("backwards", "done", "01 09:00"),
    ]
    assert answer(queries.open_operation_backlog, events=events)[:4] == [
        (october(1), 0, 0, None),
        (october(2), 1, 0, at("02 00:00")),
        (october(3), 1, 1, at("02 00:00")),
        (october(4), 0, 0, None),
    ]


def test_duplicate_payments_match_within_sixty_seconds_and_exclude_retries(answer):
    times = [("b", "09:00"), ("a", "09:00"), ("a", "09:00:30"), ("c", "09:01")]
    events = [
        make_event(operation_id, "queued", f"01 {time}")
        for operation_id, time in [*times, ("d", "09:02:00.001")]
    ]
    assert answer(queries.duplicate_payments, events=events) == [
        ("b", 1, 2, 420, 100, at("01 09:00"), "a", 0),
        ("c", 1, 2, 420, 100, at("01 09:01"), "b", MICROSECONDS_PER_MINUTE),
    ]


def test_funnel_counts_transaction_once_per_step(answer):
    facts = [make_fact("09 09:00", status=status) for status in ("done", "blocked")]
    facts += [
        make_fact("09 09:00", receiver=3),
        make_fact("01 09:00", of=2, status="in_progress"),
    ]
    assert answer(queries.completion_funnel, facts=facts, types=[1, 1, 2, 9]) == [
        (october(1), "refund", 1, 0, 0, 0, 1, 0),
        (october(1), "transfer", 2, 1, 1, 1, 1, 0.5),
    ]


def test_latency_percentiles_are_not_interpolated(answer):
    facts = [make_fact(f"01 09:{minute:02}", of=minute + 1) for minute in range(20)]
    facts += [make_fact("05 09:00", receiver=3), make_fact("01 08:59", of=21)]
    assert answer(queries.settlement_latency, facts=facts, types=[1] * 21) == [
        (
            "transfer",
            20,
            9 * MICROSECONDS_PER_MINUTE,
            18 * MICROSECONDS_PER_MINUTE,
            19 * MICROSECONDS_PER_MINUTE,
            19 * MICROSECONDS_PER_MINUTE,
        )
    ]


def test_running_balance_counts_self_transfer_as_inflow_and_outflow(answer):
    facts = [
        make_fact("01 23:59", 30),
        make_fact("03 00:00", -5, receiver=1),
        make_fact("02 09:00", status=None),
    ]
    assert answer(queries.account_balances, facts=facts) == [
        (1, 420, october(1), 0, 30, -30),
        (1, 420, october(3), -5, -5, -30),
        (2, 420, october(1), 30, 0, 30),
    ]


def test_bilateral_netting_keeps_pairs_that_net_to_zero(answer):
    facts = [
        make_fact("01 09:00", 30),
        make_fact("01 09:00", -10),
        make_fact("01 09:00", receiver=1),
    ]
    facts += [make_fact("01 10:00", 20, sender=2, receiver=1)]
    assert answer(queries.bilateral_netting, facts=facts) == [
        (october(1), 420, 1, 2, 3, 60, 0)
    ]


def test_top_senders_breaks_ties_by_account_number(answer):
    facts = [
        make_fact("09 09:00", 100 + (sender >= 12), sender=sender)
        for sender in range(1, 14)
    ]
    assert answer(queries.top_senders, facts=facts, accounts=12) == [
        (october(1), 420, rank, sender, 100 + (sender == 12), 1, approx(1 / 12))
        for rank, sender in enumerate([12, *range(1, 10)], 1)
    ]


def test_sender_velocity_window_excludes_lower_bound(answer):
    times = [
        ("a", "09:00"),
        ("a", "09:59"),
        ("b", "10:00"),
        ("c", "10:00"),
        ("d", "12:00"),
    ]
    events = [
        make_event(operation_id, "queued", f"01 {time}")
        for operation_id, time in [*times, ("e", "12:59")]
    ]
    assert answer(queries.sender_velocity, events=events) == [(1, 5, 2, at("01 10:00"))]


def test_unusual_amount_must_exceed_three_times_prior_mean(answer):
    facts = [
        make_fact("01 09:00", 1),
        make_fact("01 09:00", -1),
        make_fact("02 09:00", 28),
    ]
    facts += [make_fact("03 09:00", 30), make_fact("03 09:00", -31)]
    assert answer(queries.unusual_amounts, facts=facts) == [(5, 1, 420, -31, 3, 10)]


def test_inactive_sender_expires_from_each_rolling_window(answer):
    september_event = make_event("a", "done", None, sender=3)._replace(
        time=datetime(2022, 9, 4)
    )
    events = [september_event, make_event("b", "done", "01 00:00")]
    result = answer(queries.rolling_active_senders, events=events)
    expected_counts = [(1, 1, 2)] + [(0, 1, 1)] * 6 + [(0, 0, 1)] * 21 + [(0, 0, 0)] * 5
    assert [row[2:] for row in result] == expected_counts


def test_retention_weeks_start_on_monday_and_allow_gaps(answer):
    payments = [(1, "02 23:59"), (1, "10 00:00"), (3, "01 09:00"), (4, "03 00:00")]
    events = [make_event("a", "done", time, sender=sender) for sender, time in payments]
    assert answer(queries.sender_retention, events=events) == [
        (date(2022, 9, 26), 0, 2, 2, 1),
        (date(2022, 9, 26), 2, 1, 2, 0.5),
        (october(3), 0, 1, 1, 1),
    ]


def test_rate_change_of_exactly_ten_percent_is_not_flagged_as_jump(answer):
    rates = [
        (1, "1"),
        (2, "1.1"),
        (3, "1.1"),
        (3, "9"),
        (4, "0"),
        (5, "7"),
        (5, "7"),
        (6, None),
    ]
    quotes = [quote(f"0{day} 00:00", 410, value) for day, value in rates]
    assert answer(queries.check_rates, quotes=quotes) == [
        (
            410,
            420,
            at("03 00:00"),
            Decimal("1.1"),
            Decimal("1.1"),
            2,
            True,
            False,
            False,
        ),
        (410, 420, at("04 00:00"), 0, Decimal("1.1"), 1, False, True, True),
    ]


def test_rate_calendar_forward_fills_closing_rate(answer):
    quotes = [
        quote("01 00:00", 410, "1"),
        *(quote("01 23:00", 410, value) for value in "32"),
    ]
    assert answer(
        queries.rate_calendar, quotes=[*quotes, quote("03 09:00", 420, "0")]
    ) == [
        *((410, 420, october(1 + age), 2, at("01 23:00"), age) for age in range(3)),
        (420, 420, october(3), 0, at("03 09:00"), 0),
    ]


def test_as_of_rate_effective_time_is_inclusive(answer):
    times = ["01 11:59:59.999999", "01 12:00", "20 00:00"]
    facts = [*(make_fact(time, currency=410) for time in times), make_fact("01 09:00")]
    rates = [rate("01 12:00", 410, "2"), rate("20 00:01", 410, "3")]
    assert answer(queries.convert_as_of, facts=facts, rates=rates) == [
        (1, 410, 100, None, None, None),
        *((fact_id, 410, 100, 2, at("01 12:00"), 200) for fact_id in (2, 3)),
        (4, 420, 100, 1, None, 100),
    ]


def test_window_rate_match_includes_next_midnight(answer):
    facts = [
        make_fact("01 09:00", 10, currency=410),
        make_fact("05 09:00", currency=410),
        make_fact("01 09:00"),
    ]
    rates = [
        rate("01 00:00", 410, "1"),
        rate("01 23:00", 410, "2"),
        rate("02 00:00", 410, "4"),
    ]
    assert answer(queries.rate_fanout_impact, facts=facts, rates=rates) == [
        (october(1), 410, 10, 3, 70, 20, 50),
        (october(5), 410, 100, 0, 0, 0, 0),
    ]


def test_zero_rate_at_next_midnight_is_not_treated_as_missing(answer):
    facts = [make_fact(f"0{day} 09:00", currency=410) for day in (1, 4, 4, 5)]
    rates = [rate("02 00:01", 410, "2"), rate("06 00:00", 410, "0")]
    assert answer(queries.missing_rate_exposure, facts=facts, rates=rates) == [
        (october(1), 410, 1, 1, 100, None, None),
        (october(4), 410, 2, 1, 200, at("02 00:01"), 400),
    ]


def test_cross_rates_use_best_rate_among_shortest_paths(answer):
    facts = [make_fact("01 09:00", currency=code) for code in (420, 430, 440)]
    pairs = [
        (410, "2", 420),
        (420, "4", 430),
        (440, "3", 410),
        (440, "8", 430),
        (430, "9", 410),
    ]
    rates = [rate("01 00:00", *pair) for pair in pairs]
    fact_without_rate = make_fact("02 00:00", currency=410)
    assert answer(
        queries.convert_via_cross_rates, facts=[*facts, fact_without_rate], rates=rates
    ) == [
        (october(1), 420, 0, 1, 100),
        (october(1), 430, 1, 0.25, 25),
        (october(1), 440, 2, 6, 600),
        (october(2), 410, None, None, None),
    ]


def test_cube_subtotals_count_distinct_senders(answer):
    facts = [
        make_fact("01 09:00"),
        make_fact("01 09:00", of=2, currency=410, country=2),
    ]
    facts += [make_fact("01 09:00", country=9)]
    metrics_by_country = {None: (300, 2, 1), "north": (100, 1, 1), "south": (200, 1, 1)}
    assert answer(
        queries.turnover_cube, facts=facts, rates=[rate("01 23:00", 410, "2")]
    ) == [
        (month, country, transaction_type, *metrics)
        for month in (None, october(1))
        for country, metrics in metrics_by_country.items()
        for transaction_type in (None, "transfer")
    ]


def test_monthly_metrics_count_distinct_senders_across_weeks(answer):
    facts = [
        make_fact("02 23:59"),
        make_fact("03 00:00", of=2),
        make_fact("09 09:00", -50, of=3, sender=3),
    ]
    assert answer(queries.period_metrics, facts=facts) == [
        ("month", october(1), 420, 150, 3, 2, Decimal("1.5")),
        ("week", date(2022, 9, 26), 420, 100, 1, 1, 1),
        ("week", october(3), 420, 50, 2, 2, 1),
    ]


def test_reversal_is_attributed_to_original_payment_date(answer):
    facts = [make_fact("01 09:00"), make_fact("01 09:00", 30, receiver=3)]
    facts += [make_fact("09 09:00", status="reversed")]
    assert answer(queries.net_turnover, facts=facts) == [
        (october(1), 420, 2, 1, 130, 30)
    ]


def test_rolling_week_excludes_week_over_week_comparison_day(answer):
    totals = [(1, 420, 10), (7, 420, 5), (7, 410, -5), (8, 420, 15), (8, 0, 99)]
    mart = [published(october(day), currency, total) for day, currency, total in totals]
    assert answer(queries.dashboard_trends, mart=mart) == [
        (october(1), 420, 10, 10, None, 1),
        (october(7), 410, -5, -5, None, None),
        (october(7), 420, 5, 15, None, None),
        (october(8), 420, 15, 20, 0.5, 1),
    ]


def test_audit_sample_selects_five_smallest_digests(answer):
    # The MD5 digests of IDs 1 to 7 start with c4, c8, ec, a8, e4, 16 and 8f.
    result = answer(
        queries.audit_sample,
        facts=[*[make_fact("01 09:00")] * 7, make_fact("02 09:00")],
    )
    assert result == [
        *((fact_id, october(1), 420, 100, 7, 1.4) for fact_id in (1, 2, 4, 6, 7)),
        (8, october(2), 420, 100, 1, 1),
    ]
