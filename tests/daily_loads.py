"""Naive reference implementation of the detail load in plain Python, run one day at a time."""

from datetime import date, datetime, time, timedelta

from tests.rows import Event, Quote

STAGES = [
    ["dm_accounts", "dm_countries", "dm_currencies", "dm_trans_types"],
    ["dm_transactions"],
    ["fct_currency_exchange", "fct_trans_amount_status"],
]


class DailyLoadModel:
    """In-memory daily load. `tables` maps each table's natural keys to attributes and load date."""

    def __init__(self, events: list[Event], quotes: list[Quote]):
        self.events, self.quotes = events, quotes
        self.tables = {table_name: {} for stage in STAGES for table_name in stage}
        self.outcomes = {}

    def run(self, day: date, window_days: int = 1) -> None:
        failed = False
        for stage in STAGES:
            candidates = self._offers(day, window_days)
            for table_name in stage:
                outcome = (
                    "skipped"
                    if failed
                    else self._load(table_name, candidates[table_name], day)
                )
                self.outcomes[table_name, day] = outcome
            failed = failed or any(
                self.outcomes[table_name, day] == "failed" for table_name in stage
            )

    def _load(self, table_name: str, candidates: set[tuple], day: date) -> str:
        new_rows = [
            (key, values)
            for key, values in candidates
            if key not in self.tables[table_name]
        ]
        if len(dict(new_rows)) < len(new_rows) or any(
            _violates_constraint(table_name, *row) for row in new_rows
        ):
            return "failed"
        self.tables[table_name].update(
            (key, (*values, day)) for key, values in new_rows
        )
        return "loaded"

    def _offers(self, day: date, window_days: int) -> dict[str, set[tuple]]:
        start = datetime.combine(day, time())
        end = start + timedelta(days=window_days)
        events = [row for row in self.events if row.time and start <= row.time <= end]
        quotes = [row for row in self.quotes if row.time and start <= row.time <= end]
        valid_events = [
            row for row in events if (row.sender or 0) > 0 and (row.receiver or 0) > 0
        ]
        accounts = {number for row in events for number in (row.sender, row.receiver)}
        currency_codes = {
            code
            for row in quotes
            if row.time == start
            for code in (row.currency, row.into)
        }
        currencies = self.tables["dm_currencies"]
        operations = self.tables["dm_transactions"]
        return {
            "dm_accounts": _build_dimension_members(
                number for number in accounts if (number or 0) > 0
            ),
            "dm_countries": _build_dimension_members(row.country for row in events),
            "dm_currencies": _build_dimension_members(
                currency_codes | {row.currency for row in events}
            ),
            "dm_trans_types": _build_dimension_members(row.type for row in events),
            "dm_transactions": {
                ((row.operation_id,), (row.type, row.time))
                for row in valid_events
                if row.status == "queued"
            },
            "fct_currency_exchange": {
                ((row.currency, row.into, row.time), (row.rate,))
                for row in quotes
                if (row.currency,) in currencies and (row.into,) in currencies
            },
            "fct_trans_amount_status": {
                ((*row[:4], row.status), (row.country, row.amount, row.time))
                for row in valid_events
                if (row.operation_id,) in operations
            },
        }


def _build_dimension_members(values) -> set[tuple]:
    return {((value,), ()) for value in values}


def _violates_constraint(table_name: str, key: tuple, values: tuple) -> bool:
    required_key_parts = key[:-1] if table_name == "fct_trans_amount_status" else key
    max_length = 60 if table_name == "dm_transactions" else 30
    # The last key part is the only string that a table stores directly.
    is_too_long = isinstance(key[-1], str) and len(key[-1]) > max_length
    return is_too_long or None in (*required_key_parts, *values)
