"""Helpers for building small test inputs and collecting results as plain tuples."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paymart import schema
from paymart.storage.spec import TableSpec

ARROW_TYPES = {
    schema.TEXT: pa.string(),
    schema.INTEGER: pa.int64(),
    schema.TIME: pa.timestamp("us"),
    schema.DATE: pa.date32(),
    schema.RATE: pa.decimal128(5, 3),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(16,2)": pa.decimal128(16, 2),
}


class Event(NamedTuple):
    operation_id: str | None
    sender: int | None
    receiver: int | None
    currency: int | None
    country: str | None
    status: str | None
    type: str | None
    amount: int | None
    time: datetime | None


class Quote(NamedTuple):
    time: datetime | None
    currency: int | None
    into: int | None
    rate: Decimal | None


def october(day: int) -> date:
    return date(2022, 10, day)


def at(text: str | None) -> datetime | None:
    """Parse a day and time, such as '03 09:30', into a timestamp in October 2022."""
    return text and datetime.fromisoformat(f"2022-10-{text}")


def make_event(
    operation_id: str | None, status: str | None, time: str | None, **others
) -> Event:
    default_event = Event(
        operation_id, 1, 2, 420, "north", status, "transfer", 100, at(time)
    )
    return default_event._replace(**others)


def quote(
    time: str | None, currency: int | None, rate: str | None, into: int = 420
) -> Quote:
    return Quote(at(time), currency, into, rate and Decimal(rate))


def make_arrow_table(spec: TableSpec, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in spec.fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], spec: TableSpec = schema.EVENTS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_parquet_file(
    path: Path | str, rows: Iterable[tuple], spec: TableSpec = schema.EVENTS
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), path)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = collect_multiset(df, *columns).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
