"""Predict the probability that a newly queued operation will be blocked."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.events import (
    BLOCKED,
    QUEUED,
    all_not_null,
    has_status,
    has_valid_accounts,
)
from paymart.functions.times import midnight
from paymart.models.training import bucket_log_amount, train_model
from paymart.storage.scratch import ScratchSpace, save

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = ("transaction_type", "country", "currency_code", "hour")
NUMERIC_FEATURES = ("size",)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Ranking and calibration metrics for the predicted block probabilities."""

    area_under_roc: float
    mean_probability: float | None
    blocked_share: float | None


def build_operation_features(events: DataFrame) -> DataFrame:
    """Return `was_blocked` and features from each operation's earliest complete 'queued' event."""
    is_valid_queued = (
        has_status(QUEUED) & has_valid_accounts() & all_not_null(schema.EVENTS.columns)
    )
    features = F.struct(
        F.col("transaction_dt").alias("queued_at"),
        "transaction_type",
        "country",
        "currency_code",
        F.hour("transaction_dt").alias("hour"),
        bucket_log_amount("amount").alias("size"),
    )
    return (
        events.where(is_valid_queued | has_status(BLOCKED))
        .groupBy("operation_id")
        .agg(
            F.min(F.when(is_valid_queued, features)).alias("first"),
            F.bool_or(has_status(BLOCKED)).alias("was_blocked"),
        )
        .where(F.col("first").isNotNull())
        .select("operation_id", "was_blocked", "first.*")
    )


def predict_blocking(
    events: DataFrame, cutoff: date, model_path: str
) -> tuple[DataFrame, EvaluationMetrics]:
    """Train on operations queued before the cutoff, save the model, and score the rest."""
    is_before_cutoff = F.col("queued_at") < midnight(cutoff)
    with ScratchSpace(events.sparkSession) as scratch:
        operations = scratch.save(build_operation_features(events)).rows
        train_data = (
            operations.where(is_before_cutoff)
            .groupBy(
                *CATEGORICAL_FEATURES,
                *NUMERIC_FEATURES,
                F.col("was_blocked").cast("double").alias("label")
            )
            .agg(F.count("*").alias("weight"))
        )
        estimator = LogisticRegression(regParam=0.001, tol=1e-4)
        model = train_model(
            train_data, CATEGORICAL_FEATURES, NUMERIC_FEATURES, estimator, model_path
        )
        test_data = operations.where(~is_before_cutoff)
        probability = vector_to_array("probability")[1] if model else F.lit(0.0)
        predictions = (model.transform(test_data) if model else test_data).select(
            "operation_id", "was_blocked", probability.alias("block_probability")
        )
        scores = save(
            predictions,
            mean_probability=F.avg("block_probability"),
            blocked_share=F.avg(F.col("was_blocked").cast("double")),
        )
    metrics = EvaluationMetrics(_area_under_roc(scores.rows), **scores.figures)
    log.info("scored %d operations: %s", scores.count, metrics)
    return scores.rows, metrics


def _area_under_roc(scores: DataFrame) -> float:
    histogram = scores.groupBy(
        F.round("block_probability", 4).alias("rawPrediction"),
        F.col("was_blocked").cast("double").alias("label"),
    ).count()
    return BinaryClassificationEvaluator(weightCol="count", numBins=0).evaluate(
        histogram
    )
