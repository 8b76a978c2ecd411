"""Shared helpers for supervised models: feature hashing, weighted training and persistence."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.money import log_magnitude
from paymart.storage.scratch import ScratchSpace

NUM_HASHED_FEATURES = 2048


def bucket_log_amount(amount_col: str) -> Column:
    """Round the amount's log magnitude to the nearest 0.5 so similar payments share a bucket."""
    return F.round(log_magnitude(amount_col) * 2) / 2


def train_model(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    estimator: Estimator,
    model_path: str,
) -> PipelineModel | None:
    """Fit a model, save it to a new path and return it reloaded, or None if the input is empty.

    `train_df` is pre-aggregated by feature values, with `label` and `weight` columns, so the
    history is scanned once regardless of the number of training iterations. Categorical features
    are hashed, so values unseen in training still get a prediction.
    """
    hasher = FeatureHasher(
        inputCols=[*categorical_cols, *numeric_cols],
        categoricalCols=list(categorical_cols),
        numFeatures=NUM_HASHED_FEATURES,
        outputCol="features",
    )
    with ScratchSpace(train_df.sparkSession) as scratch:
        checkpoint = scratch.save(train_df)
        if not checkpoint.count:
            return None
        model = Pipeline(stages=[hasher, estimator.setWeightCol("weight")]).fit(
            checkpoint.rows
        )
    model.save(model_path)
    return PipelineModel.load(model_path)
