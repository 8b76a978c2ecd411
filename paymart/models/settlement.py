"""Settlement time prediction for newly queued payments."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.analytics.operations import compute_settlement_latencies
from paymart.functions.times import MICROS_PER_SECOND, date_of, midnight
from paymart.models.training import train_model

CATEGORICAL_FEATURES = ("trans_type_id", "part_of_day", "is_weekend")


def predict_settlement(
    transactions: DataFrame, facts: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on the transactions started before the cutoff, save the model, and score the rest.

    Settlement takes from seconds to days, so the model is a ridge regression on ln(1 + seconds).
    """
    settled = compute_settlement_latencies(transactions, facts).withColumns(
        {
            "actual_seconds": F.col("latency") / MICROS_PER_SECOND,
            "part_of_day": F.floor(F.hour("trans_start_ts") / 6),
            "is_weekend": F.weekday(date_of("trans_start_ts")) >= 5,
        }
    )
    is_before_cutoff = F.col("trans_start_ts") < midnight(cutoff)
    train_df = (
        settled.where(is_before_cutoff)
        .groupBy(*CATEGORICAL_FEATURES)
        .agg(
            F.avg(F.log1p("actual_seconds")).alias("label"),
            F.count("*").alias("weight"),
        )
    )
    estimator = LinearRegression(regParam=0.01, solver="l-bfgs")
    model = train_model(train_df, CATEGORICAL_FEATURES, (), estimator, model_path)
    test_df = settled.where(~is_before_cutoff)
    scored = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", F.lit(0.0))
    )
    seconds = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return scored.select(
        "transaction_id", "actual_seconds", seconds.alias("predicted_seconds")
    )
