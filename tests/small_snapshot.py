"""A snapshot small enough to calculate expected query results by hand.

Account IDs equal account numbers, and currency IDs equal currency codes. Transaction n has
operation ID `op-n`.
"""

from datetime import date
from decimal import Decimal
from pathlib import Path

from paymart import schema
from paymart.sources.snapshot import EXPORT_NAMES
from tests.rows import at, write_parquet_file

AUDIT_VALUES = (at("03 01:00"), "db")


def make_fact(
    time,
    amount=100,
    *,
    of=1,
    sender=1,
    receiver=2,
    currency=420,
    country=1,
    status="done",
):
    """Build a status fact row for transaction ID `of`, without a surrogate key."""
    event_time = at(time) if isinstance(time, str) else time
    return of, sender, receiver, currency, country, event_time, amount, status


def rate(time: str, currency: int, value: str, into: int = 420) -> tuple:
    return currency, into, at(time), Decimal(value)


def published(day: date, currency: int, total: int, count: int = 1) -> tuple:
    return day, currency, Decimal(total), count, Decimal(1), 1


def write_small_snapshot(
    folder: Path,
    events=(),
    quotes=(),
    facts=(),
    rates=(),
    mart=(),
    accounts=3,
    types=(1, 1, 2),
) -> str:
    """Write the snapshot as Parquet files and return its path.

    Facts and rates get sequential IDs starting at 1. `types` gives each transaction's type ID.
    """
    detail_tables = {
        schema.ACCOUNTS: [(number, number) for number in range(1, accounts + 1)],
        schema.COUNTRIES: [(1, "north"), (2, "south")],
        schema.CURRENCIES: [(code, code) for code in (410, 420, 430, 440)],
        schema.TYPES: [(1, "transfer"), (2, "refund")],
        schema.TRANSACTIONS: [
            (transaction_id, f"op-{transaction_id}", type_id, at("01 09:00"))
            for transaction_id, type_id in enumerate(types, 1)
        ],
        schema.RATES: [(rate_id, *row) for rate_id, row in enumerate(rates, 1)],
        schema.FACTS: [(fact_id, *row) for fact_id, row in enumerate(facts, 1)],
    }
    tables = {
        spec: [(*row, *AUDIT_VALUES) for row in rows]
        for spec, rows in detail_tables.items()
    }
    tables |= {schema.EVENTS: events, schema.QUOTES: quotes, schema.MART: mart}
    for spec, rows in tables.items():
        write_parquet_file(
            folder / f"{EXPORT_NAMES.get(spec.name, spec.name)}.parquet", rows, spec
        )
    return str(folder)
