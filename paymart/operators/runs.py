"""A range of daily runs, processed as a single batch instead of a loop over days."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.times import (
    days_between,
    explode_date_range,
    midnight,
    load_window_dates,
)


class RunOutcome(StrEnum):
    """Final status of a run for one table."""

    LOADED = "loaded"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class DailyRuns:
    """One run per day from `first_day` through `last_day`.

    A run's load window extends from midnight on its day to midnight `window_days` later. Both
    bounds are inclusive, so two runs read a row timestamped exactly at midnight.

    `input_version` distinguishes a restart of these runs from a rerun on changed input.
    """

    first_day: date
    last_day: date
    window_days: int = 1
    input_version: str = ""

    def __post_init__(self):
        if self.last_day < self.first_day or self.window_days < 1:
            raise ValueError(f"{self} holds no run")

    @property
    def days(self) -> list[date]:
        return days_between(self.first_day, self.last_day)

    @property
    def end(self) -> date:
        """The end date of the last load window, which closes at 00:00 on that date."""
        return self.last_day + timedelta(days=self.window_days)

    @property
    def days_read(self) -> list[date]:
        """The date partitions that the runs read."""
        return days_between(self.first_day, self.end)

    @property
    def label(self) -> str:
        """The identifier written to `load_range` on rows loaded by these runs."""
        return (
            f"{self.first_day}/{self.last_day}/{self.window_days}/{self.input_version}"
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one `load_day` row per run."""
        days = explode_date_range(self.first_day, self.last_day)
        return spark.range(1, numPartitions=1).select(days.alias("load_day"))

    def covers(self, timestamp_col: str) -> Column:
        """Check whether the timestamp falls within any run's load window."""
        return F.col(timestamp_col).between(
            midnight(self.first_day), midnight(self.end)
        )

    def assign(
        self,
        df: DataFrame,
        timestamp_col: str,
        only_days: Collection[date] | None = None,
    ) -> DataFrame:
        """Explode each row into one row per run that reads it, identified by `load_day`."""
        load_day = F.col("load_day")
        in_range = load_day.between(self.first_day, self.last_day)
        return (
            df.where(self.covers(timestamp_col))
            .withColumn(
                "load_day",
                F.explode(load_window_dates(timestamp_col, self.window_days)),
            )
            .where(in_range if only_days is None else load_day.isin(list(only_days)))
        )

    def known_from(self) -> Column:
        """Return the first run day on which a stored row is visible, or null if visible to all.

        A row loaded by this run range is hidden from runs before its own. This stops a downstream
        stage or a restart from using data that sequential daily runs would not have loaded yet.
        """
        return F.when(F.col("load_range") == self.label, F.col("load_day"))


def is_known_on(day_col: str) -> Column:
    """Check whether a row with a `known_from` column was loaded by the end of the `day_col` run."""
    return F.col("known_from").isNull() | (F.col("known_from") <= F.col(day_col))
