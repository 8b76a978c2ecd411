"""Two days of synthetic payment data with manually calculated expected results."""

from decimal import Decimal

from tests.rows import Event, make_event, october, quote


def _make_payment_events(
    op_id: str, queued_at: str, finished_at: str, outcome: str = "done", **overrides
) -> list[Event]:
    return [
        make_event(op_id, "queued", queued_at, **overrides),
        make_event(op_id, outcome, finished_at, **overrides),
    ]


EVENTS = [
    *_make_payment_events(
        "repeated", "01 09:00", "01 09:05", currency=410, amount=1000
    ),
    make_event("repeated", "done", "01 09:05", currency=410, amount=1000),
    *_make_payment_events(
        "back",
        "01 10:00",
        "01 10:05",
        receiver=3,
        currency=410,
        type="refund",
        amount=-200,
    ),
    *_make_payment_events(
        "base",
        "01 11:00",
        "01 11:05",
        sender=2,
        receiver=3,
        country="south",
        amount=500,
    ),
    *_make_payment_events(
        "no rate",
        "01 12:00",
        "01 12:05",
        sender=3,
        receiver=1,
        currency=430,
        amount=700,
    ),
    *_make_payment_events(
        "cash",
        "01 13:00",
        "01 13:05",
        sender=-1,
        receiver=9,
        country="east",
        type="topup",
    ),
    make_event("never queued", "done", "01 14:00", sender=4, receiver=1),
    *_make_payment_events(
        "midnight",
        "01 23:59",
        "02 00:00",
        sender=2,
        receiver=1,
        currency=410,
        amount=300,
    ),
    *_make_payment_events(
        "half a cent",
        "02 08:00",
        "02 08:05",
        sender=5,
        receiver=1,
        currency=440,
        amount=1,
    ),
    *_make_payment_events("stopped", "02 09:00", "02 09:05", "blocked", sender=5),
]
QUOTES = [
    quote("01 00:00", 410, "0.900"),
    quote("01 00:00", 410, "0.900"),
    quote("02 00:00", 410, "0.950"),
    quote("01 00:00", 420, "1.111", into=410),
    quote("01 00:00", 430, "2.000", into=410),
    quote("02 00:00", 440, "1.005"),
]

# Row counts per table: (after day 1, after day 2).
EXPECTED_ROW_COUNTS = {
    "transactions": (14, 19),
    "dm_accounts": (5, 6),
    "dm_countries": (3, 3),
    "dm_currencies": (3, 4),
    "dm_trans_types": (3, 3),
    "dm_transactions": (5, 7),
    "fct_currency_exchange": (4, 5),
    "fct_trans_amount_status": (10, 14),
    "global_metrics": (3, 5),
}
# The first row's net amount of 800 joins to both midnight rates: 800 * (0.900 + 0.950).
EXPECTED_WINDOW_MART = [
    (october(1), 410, Decimal("1480.00"), 2, Decimal("4.00"), 1),
    (october(1), 420, Decimal("500.00"), 1, Decimal("1.00"), 1),
    (october(1), 430, Decimal("0.00"), 1, Decimal("1.00"), 1),
    (october(2), 410, Decimal("285.00"), 1, Decimal("1.00"), 1),
    (october(2), 440, Decimal("1.01"), 1, Decimal("1.00"), 1),
]
EXPECTED_SAME_DAY_MART = [
    (october(1), 410, Decimal("720.00"), 2, Decimal("2.00"), 1),
    *EXPECTED_WINDOW_MART[1:],
]
