"""Entry points that train and apply each model on a snapshot or a live warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paymart import schema
from paymart.models import anomalies, blocking, forecast, segments, settlement
from paymart.periods import CUTOVER
from paymart.sources.snapshot import open_tables, read_events, read_facts
from paymart.storage.scratch import new_scratch_location


def blocked_payment_model(
    spark: SparkSession, folder: str, cutoff: date = date(2022, 10, 25)
) -> DataFrame:
    """Predict the blocking probability of each operation queued on or after the cutoff."""
    model_path = new_scratch_location(spark, "blocking-model")
    scores, _metrics = blocking.predict_blocking(
        read_events(spark, folder), cutoff, model_path
    )
    return scores


def settlement_time_model(
    spark: SparkSession, folder: str, cutoff: date = date(2022, 9, 22)
) -> DataFrame:
    """Return predicted and actual settlement seconds for transactions started since the cutoff."""
    transactions = open_tables(spark, folder).read(schema.TRANSACTIONS)
    model_path = new_scratch_location(spark, "settlement-model")
    return settlement.predict_settlement(
        transactions, read_facts(spark, folder), cutoff, model_path
    )


def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster senders into five segments by payment count, receiver count and mean amount."""
    return segments.segment_senders(read_facts(spark, folder))


def volume_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = CUTOVER,
    last_day: date = date(2022, 10, 26),
) -> DataFrame:
    """Forecast daily completed operations per currency for the week after the training period."""
    return forecast.forecast_volumes(read_events(spark, folder), first_day, last_day)


def account_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each sender's days by anomaly score across hours, countries, receivers and amounts."""
    return anomalies.compute_anomaly_scores(read_events(spark, folder))
