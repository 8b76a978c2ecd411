"""Date and time arithmetic on `timestamp_ntz` values, independent of the session time zone."""

import math
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return all dates from `first_day` to `last_day`, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the last day {last_day} lies before the first day {first_day}"
        )
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def days_around(
    days: Collection[date],
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> list[date]:
    """Expand `days` by a lookback of `before` and a lookahead of `after`, rounded up to days."""
    lookback, lookahead = (
        math.ceil(margin / timedelta(days=1)) for margin in (before, after)
    )
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-lookback, lookahead + 1)
    }
    return [
        date.fromordinal(day)
        for day in sorted(ordinals)
        if 1 <= day <= date.max.toordinal()
    ]


def explode_date_range(first_day: Column | date, last_day: Column | date) -> Column:
    """Generate one row per date in the inclusive range, or none if `last_day` < `first_day`."""
    first_day = F.lit(first_day)
    last_day = F.lit(last_day)
    return F.explode(F.when(first_day <= last_day, F.sequence(first_day, last_day)))


def date_of(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time_col).cast("date")


def midnight(day: Column | date) -> Column:
    """The first instant of a day."""
    return F.lit(day).cast("timestamp_ntz")


def is_on_days(time_col: str, days: Collection[date | None]) -> Column:
    """Check whether a timestamp falls on one of `days`. A None entry matches null timestamps.

    The predicate starts with a range filter on the raw column to allow predicate pushdown.
    """
    dates = sorted(set(days) - {None})
    null_match = F.col(time_col).isNull() if None in days else F.lit(False)
    if not dates:
        return null_match
    start = midnight(dates[0])
    end = midnight(F.date_add(F.lit(dates[-1]), 1))
    in_range = (F.col(time_col) >= start) & (F.col(time_col) < end)
    has_gaps = len(dates) <= (dates[-1] - dates[0]).days
    return (
        in_range & date_of(time_col).isin(dates) if has_gaps else in_range
    ) | null_match


def load_window_dates(time_col: str, window_days: int = 1) -> Column:
    """Return an array of the dates whose load window contains the timestamp.

    A date's window runs from its midnight to the midnight `window_days` later. Both bounds are
    inclusive, so a timestamp exactly at midnight falls in one extra window.
    """
    day = date_of(time_col)
    days = [F.date_sub(day, offset) for offset in range(window_days + 1)]
    return F.when(F.col(time_col) == midnight(day), F.array(*days)).otherwise(
        F.array(*days[:-1])
    )


def explode_periods(day: Column, *grains: str) -> Column:
    """Generate a (grain, period_start) row per grain: 'day', 'week' (from Monday) or 'month'."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            (day if grain == "day" else F.trunc(day, grain)).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def epoch_micros(time_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return micros_between(midnight(EPOCH), F.col(time_col))


def time_bucket(time_col: str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned, fixed-width bucket that contains the timestamp."""
    micros = epoch_micros(time_col)
    bucket_micros = F.lit(bucket_size // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def iso_timestamp(time_col: str) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits unless microseconds are zero."""
    text = F.replace(F.col(time_col).cast("string"), F.lit(" "), F.lit("T"))
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)
