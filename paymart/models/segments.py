"""Behavioural segmentation of senders."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.events import DONE, fact_has_status
from paymart.session import run_concurrently
from paymart.storage.scratch import save

CLUSTERING_FEATURES = ("payments", "receivers", "mean_size")
ROUNDING_TOLERANCE = 1e-12


def segment_senders(
    facts: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster senders by payment count, receiver count and mean amount using k-means.

    Features are log-transformed and standardised. A single run can assign a whole cluster to one
    outlier, so several seeds are tried and the model with the lowest training cost is used.
    """
    profiles = (
        facts.where(fact_has_status(DONE))
        .groupBy(F.col("account_from").alias("account_id"))
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("account_to").alias("receivers"),
            F.avg(F.abs(F.col("amount").cast("double"))).alias("mean_size"),
        )
    )
    log_cols = {name: F.log1p(name) for name in CLUSTERING_FEATURES}
    moments = {
        name: F.array(F.avg(col), F.stddev_pop(col)) for name, col in log_cols.items()
    }
    senders = save(profiles, **moments)
    scaled_cols = [
        (log_cols[name] - mean) / stddev
        for name, (mean, stddev) in senders.figures.items()
        if senders.count and stddev > ROUNDING_TOLERANCE
    ]
    if not scaled_cols:
        # No feature varies across senders, and k-means fails on a single distinct point.
        return senders.rows.withColumn("segment", F.lit(0))
    features_df = senders.rows.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    estimators = [
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        facts.sparkSession, [partial(e.fit, features_df) for e in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
