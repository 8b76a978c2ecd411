"""A small snapshot of edge-case rows. All data is synthetic, including the malformed text.

Covers nulls, duplicates, ties, midnight boundaries, special characters, orphaned foreign keys and
amounts over 32 bits. The data is skewed: one sender and one operation each account for about a
third of the events.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

from paymart import schema
from paymart.sources.snapshot import EXPORT_NAMES
from tests.rows import Event, Quote, write_parquet_file

# Includes a DST gap: clocks in Sydney skip from 02:00 to 03:00 on 2022-10-02.
SOURCE_DAYS = [
    date(2022, 9, 27),
    *(date(2022, 10, day) for day in (1, 2, 3, 9, 18, 25, 28)),
]
DIRTY_DAYS = [date(2022, 10, 5), date(2022, 11, 2)]
STORED_DAYS = [
    date(2020, 2, 29),
    date(2022, 8, 31),
    *(date(2022, 9, d) for d in (5, 18, 26, 27)),
]
TIMES = [time(0), time(0, 0, 0, 1), time(2), time(2, 1), time(2, 30), time(3), time.max]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 1, 30, 60, 61, 24 * 60, -1)
]
ACCOUNTS = range(1, 25)
CURRENCIES = [410, 420, 420, 430, 440, 450]
COUNTRIES = [
    "north",
    "North",
    " north ",
    "café",
    "café",
    'a,"b"',
    "",
    "\U0001f30d" * 30,
]
TYPES = ["transfer", "Transfer", "refund", "line\nbreak", "carriage\r\nreturn"]
STATUSES = ["queued", "in_progress", "done", "blocked", "reversed", "Done"]
AMOUNTS = [0, 1, 1, 5, 100, 100, -100, 999, 5_000_000_000]
RATES = [Decimal(rate) for rate in ("0", "0.001", "0.9", "0.99", "1.005", "99.999")]
AUDIT_VALUES = (datetime(2022, 10, 1, 0, 10), "old-system")


def write_edge_case_snapshot(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    warehouse_tables = _generate_warehouse_tables(rng)
    events = generate_edge_case_events(rng) + _generate_related_events(
        warehouse_tables, rng
    )
    tables = {
        schema.EVENTS: events,
        schema.QUOTES: generate_edge_case_quotes(rng),
        schema.EXTRACT_LINES: _build_extract_lines(events, rng),
        schema.RATE_LINES: [
            (None, line_no, line) for line_no, line in enumerate(_RATE_LINES, 1)
        ],
        **warehouse_tables,
    }
    for spec, rows in tables.items():
        write_parquet_file(
            folder / f"{EXPORT_NAMES.get(spec.name, spec.name)}.parquet", rows, spec
        )


def generate_edge_case_events(
    rng: random.Random, num_operations: int = 120
) -> list[Event]:
    events = []
    for index in range(num_operations):
        base_event = _random_event(rng, f"op-{index}" if index else "", SOURCE_DAYS)
        for status, probability in zip(STATUSES, (0.9, 0.5, 0.8, 0.2, 0.1, 0.05)):
            offset = timedelta(0) if status == "queued" else rng.choice(TIME_OFFSETS)
            if rng.random() < probability:
                events.append(
                    base_event._replace(status=status, time=base_event.time + offset)
                )
    duplicate_payments = [
        row._replace(operation_id=f"{row.operation_id} again") for row in events[:20]
    ]
    hot_key_events = [
        _random_event(rng, "hot", DIRTY_DAYS) for _ in range(len(events) // 2)
    ]
    overrides = [{name: None} for name in Event._fields]
    overrides += [{"operation_id": "x" * width} for width in (60, 61, 101)]
    overrides += [
        {name: "y" * width}
        for name in ("country", "status", "type")
        for width in (31, 51)
    ]
    dirty_events = [
        _random_event(rng, "faulty", DIRTY_DAYS)._replace(**override)
        for override in overrides * 2
    ]
    events += duplicate_payments + hot_key_events + dirty_events
    events += rng.choices(events, k=40)
    rng.shuffle(events)
    return events


def generate_edge_case_quotes(rng: random.Random) -> list[Quote]:
    quotes = [
        Quote(
            datetime.combine(day, time_of_day),
            currency,
            target_currency,
            rng.choice(RATES),
        )
        for day, time_of_day in product(SOURCE_DAYS, (time(0), time(2, 30)))
        for currency, target_currency in (
            (410, 420),
            (420, 420),
            (430, 420),
            (440, 410),
            (460, 420),
        )
        if rng.random() < 0.7
    ]
    base_quote = Quote(datetime.combine(DIRTY_DAYS[0], time(0)), 410, 420, RATES[2])
    incomplete_quotes = [base_quote._replace(**{name: None}) for name in Quote._fields]
    return [
        *quotes,
        *quotes[:5],
        base_quote,
        base_quote._replace(rate=RATES[3]),
        *incomplete_quotes,
    ]


def _random_timestamp(rng: random.Random, days: list[date]) -> datetime:
    return datetime.combine(rng.choice(days), rng.choice(TIMES))


def _random_event(rng: random.Random, operation_id: str, days: list[date]) -> Event:
    sender = 1 if rng.random() < 1 / 3 else rng.choice([-1, 0, *ACCOUNTS])
    return Event(
        operation_id,
        sender,
        rng.choice([0, *ACCOUNTS]),
        *map(rng.choice, (CURRENCIES, COUNTRIES, STATUSES, TYPES, AMOUNTS)),
        _random_timestamp(rng, days),
    )


def _generate_warehouse_tables(rng: random.Random) -> dict:
    """Generate dimension, fact and mart rows, including some orphaned foreign keys.

    Account and currency surrogate keys are the negated natural keys.
    """
    transactions = [
        (
            transaction_id,
            f"old-{transaction_id}",
            rng.randrange(4),
            _random_timestamp(rng, STORED_DAYS),
            *AUDIT_VALUES,
        )
        for transaction_id in range(100)
    ]
    facts = []
    for transaction_id, _, _, start_time, *_ in transactions:
        event = _random_event(rng, "", STORED_DAYS)
        for receiver, status in product(rng.sample(ACCOUNTS, 2), [*STATUSES, None]):
            if rng.random() < (0.7 if status == "done" else 0.2):
                foreign_keys = (
                    transaction_id,
                    -event.sender,
                    -receiver,
                    -event.currency,
                    rng.randrange(5),
                )
                measures = (
                    start_time + rng.choice(TIME_OFFSETS),
                    rng.choice(AMOUNTS),
                    status,
                )
                facts.append((len(facts), *foreign_keys, *measures, *AUDIT_VALUES))
    currency_pairs = [
        (410, 420),
        (420, 420),
        (420, 430),
        (430, 420),
        (440, 410),
        (450, 420),
    ]
    rate_keys = [
        key
        for key in product(currency_pairs, STORED_DAYS, TIMES[::2])
        if rng.random() < 0.3
    ]
    rates = [
        (
            rate_id,
            -currency,
            -target_currency,
            datetime.combine(day, time_of_day),
            rng.choice(RATES),
            *AUDIT_VALUES,
        )
        for rate_id, ((currency, target_currency), day, time_of_day) in enumerate(
            rate_keys
        )
    ]
    mart_rows = [
        (
            date(2022, 9, day),
            currency,
            Decimal(rng.choice([0, 5, -5])),
            1,
            Decimal(1),
            1,
        )
        for day, currency in product((4, 11, 12, 18, 27), (0, 410, 420))
        if currency or day in (11, 27)
    ]
    return {
        schema.ACCOUNTS: [(-number, number, *AUDIT_VALUES) for number in ACCOUNTS[:-3]],
        schema.COUNTRIES: [
            (country_id, name, *AUDIT_VALUES)
            for country_id, name in enumerate(COUNTRIES[::2])
        ],
        schema.CURRENCIES: [
            (-code, code, *AUDIT_VALUES) for code in (410, 420, 430, 440, 470)
        ],
        schema.TYPES: [
            (type_id, name, *AUDIT_VALUES) for type_id, name in enumerate(TYPES[:3])
        ],
        schema.TRANSACTIONS: transactions[2:],
        schema.RATES: rates,
        schema.FACTS: facts,
        schema.MART: mart_rows,
    }


def _generate_related_events(warehouse_tables: dict, rng: random.Random) -> list[Event]:
    """Generate replays and corrections of existing facts, and late events for their operations."""
    events = []
    for (
        _,
        transaction_id,
        sender,
        receiver,
        currency,
        _,
        event_time,
        amount,
        status,
        *_,
    ) in warehouse_tables[schema.FACTS]:
        replay = Event(
            f"old-{transaction_id}",
            -sender,
            -receiver,
            -currency,
            "north",
            status,
            "refund",
            amount,
            event_time,
        )
        overrides = [
            {},
            {"amount": amount + 1},
            {"time": event_time + timedelta(1)},
            {"status": "late"},
        ]
        if rng.random() < 0.3:
            events.append(replay._replace(**rng.choice(overrides)))
    return events


def _build_extract_lines(events: list[Event], rng: random.Random) -> list[tuple]:
    buffer = io.StringIO()
    single_line_events = [row for row in events if "\n" not in (row.type or "")]
    csv.writer(buffer, lineterminator="\n").writerows(
        [schema.EVENTS.columns, *single_line_events[:150]]
    )
    lines = buffer.getvalue().split("\n")
    for line in rng.sample(lines, 10):
        lines += [line[:-12], f"{line},extra", f"{line}\r", line.replace(",", ";")]
    file_names = ["a.csv", "with space & 100%.csv", "x=y+z.csv"]
    return [
        (file_names[index % 3], index // 3 + 1, line)
        for index, line in enumerate(lines)
    ]


_RATE_LINES = [
    "currency_code,currency_code_with,date_update,currency_with_div",
    "410,420,2022-10-02 02:30:00,0.9555",
    '"410","420","2022-11-05",-0.0005',
    "410,420,2022-11-05,99.9995",
    ",,,",
    "",
]
