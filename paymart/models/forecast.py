"""Forecast the number of completed operations per currency and day."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.events import DONE, all_not_null, has_status, has_valid_accounts
from paymart.functions.times import date_of, days_between
from paymart.storage.scratch import save


def compute_daily_volumes(events: DataFrame) -> DataFrame:
    """Count distinct completed operations per currency and day."""
    has_required_fields = all_not_null(
        ["operation_id", "currency_code", "transaction_dt"]
    )
    return (
        events.where(has_status(DONE) & has_valid_accounts() & has_required_fields)
        .groupBy("currency_code", date_of("transaction_dt").alias("day"))
        .agg(F.count_distinct("operation_id").alias("volume"))
    )


def forecast_volumes(
    events: DataFrame, train_start: date, train_end: date, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual volumes for the days after the training period.

    The total is modeled with weekly seasonality and constant growth, then split by each currency's
    historical share, since low-volume currencies are too noisy to estimate their own pattern.
    """
    forecast_dates = days_between(
        train_end + timedelta(days=1), train_end + timedelta(days=horizon_days)
    )
    volumes = save(
        compute_daily_volumes(events).where(
            F.col("day").between(train_start, forecast_dates[-1])
        )
    ).rows
    train_volumes = volumes.where(F.col("day") <= train_end)
    daily_totals = dict(train_volumes.groupBy("day").sum("volume").collect())
    forecast_totals = [
        F.struct(F.lit(day).alias("forecast_date"), F.lit(total).alias("total"))
        for day, total in zip(
            forecast_dates, project_totals(daily_totals, forecast_dates)
        )
    ]
    actuals = volumes.toDF("currency_code", "forecast_date", "actual_volume")
    return (
        train_volumes.groupBy("currency_code")
        .agg((F.sum("volume") / max(sum(daily_totals.values()), 1)).alias("share"))
        .select("*", F.inline(F.array(*forecast_totals)))
        .join(actuals, ["currency_code", "forecast_date"], "left")
        .select(
            *actuals.columns, (F.col("share") * F.col("total")).alias("forecast_volume")
        )
        .fillna({"actual_volume": 0})
    )


def project_totals(
    daily_totals: Mapping[date, int], forecast_dates: Sequence[date]
) -> list[float]:
    """Regress ln(total) on weekday and a linear trend, then extrapolate to `forecast_dates`.

    Days with no operations are outages rather than zero demand, so they are excluded from the fit.
    """
    if not daily_totals:
        return [0.0] * len(forecast_dates)
    mean_ordinal = np.mean([day.toordinal() for day in daily_totals])

    def build_design_matrix(dates) -> np.ndarray:
        weeks = [(day.toordinal() - mean_ordinal) / 7 for day in dates]
        return np.column_stack([np.eye(7)[[day.weekday() for day in dates]], weeks])

    log_totals = np.log(list(daily_totals.values()))
    coefficients, *_ = np.linalg.lstsq(
        build_design_matrix(daily_totals), log_totals - log_totals.mean()
    )
    return np.exp(
        build_design_matrix(forecast_dates) @ coefficients + log_totals.mean()
    ).tolist()
