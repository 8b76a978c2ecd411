"""Tests for JDBC extraction using Spark's bundled Derby (embedded, in-memory, no port needed)."""

import json
from datetime import datetime

import pytest

from paymart import schema
from paymart.cli import main
from tests.rows import at, collect_multiset, make_event

JDBC_URL = "jdbc:derby:memory:source"
EMBEDDED_DRIVER_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
IN_WINDOW_EVENTS = [
    make_event("first instant", "queued", "01 00:00"),
    make_event("repeated", "done", "01 12:00", country=" É ", type=""),
    make_event("repeated", "done", "01 12:00", country=" É ", type=""),
    make_event(
        "skipped hour in Sydney", None, "02 02:30:00.000001", sender=None, amount=2**62
    ),
    make_event("last instant", "done", "03 00:00"),
]
OUT_OF_WINDOW_EVENTS = [
    make_event("no time", "done", None),
    make_event("too late", "done", "03 00:00:00.000001"),
]


def literal(value) -> str:
    if value is None:
        return "NULL"
    return f"'{value}'" if isinstance(value, (str, datetime)) else str(value)


@pytest.fixture(scope="module", autouse=True)
def database(spark):
    jvm = spark._jvm
    derby = jvm.org.apache.derby.jdbc.EmbeddedDriver()
    connection = derby.connect(f"{JDBC_URL};create=true", jvm.java.util.Properties())
    statement = connection.createStatement()
    # Declare the columns in reverse order to verify that they are resolved by name.
    statement.execute(
        "CREATE TABLE events (transaction_dt TIMESTAMP, amount BIGINT,"
        " transaction_type VARCHAR(99), status VARCHAR(99), country VARCHAR(99), currency_code INT,"
        " account_number_to INT, account_number_from INT, operation_id VARCHAR(99))"
    )
    for row in IN_WINDOW_EVENTS + OUT_OF_WINDOW_EVENTS:
        statement.execute(
            f"INSERT INTO events VALUES ({', '.join(map(literal, reversed(row)))})"
        )
    connection.close()


def test_stages_one_day_from_jdbc_source(warehouse, tmp_path):
    connection_path = tmp_path / "source.json"
    connection_path.write_text(
        json.dumps({"url": JDBC_URL, "properties": EMBEDDED_DRIVER_OPTIONS})
    )
    source_args = [
        "--connection",
        str(connection_path),
        "--source",
        "events",
        "--day",
        "2022-10-01",
    ]
    assert main(["stage-events", "--warehouse", warehouse.root, *source_args]) == 0
    staged = collect_multiset(warehouse.read(schema.STAGED_EVENTS), "operation_id")
    assert staged == {("first instant",): 1, ("repeated",): 2}
