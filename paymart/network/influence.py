"""Weighted PageRank over the payment links."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.limits import BROADCAST_ROWS, SHUFFLE_PARTITIONS
from paymart.operators.joins import broadcast_if_few_rows
from paymart.storage.scratch import Checkpoint, ScratchSpace, save

LINKS_PER_SHARD = 10_000
# Adaptive query execution does not coalesce cached partitions, so they are sized explicitly.
MIN_LINKS_PER_TASK = 50_000
SHARD_KEYS = ["source", "shard"]


def compute_account_influence(
    payments: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute each account's weighted PageRank in the payment graph. Scores sum to 1.

    Links are weighted by distinct operation count. They are partitioned once and cached, so only
    the scores are shuffled. High-degree senders' links are sharded, with the score replicated to
    each shard. If the scores are small enough to broadcast, the links are partitioned by receiver
    instead and iterations need no shuffle.
    """
    spark = payments.sparkSession
    by_link = payments.dropna(subset="operation_id").groupBy("source", "target")
    with ScratchSpace(spark) as scratch:
        weights = scratch.save(
            by_link.agg(F.count_distinct("operation_id").alias("weight"))
        ).rows
        accounts = scratch.save(_compute_account_weights(weights, links_per_shard))
        partition_cols = (
            ["account"] if accounts.count <= BROADCAST_ROWS.of(spark) else SHARD_KEYS
        )
        links = _cache_links(
            scratch.save(_shard_links(weights, accounts.rows)), partition_cols
        )
        try:
            return save(
                _compute_pagerank(accounts, links, iterations, damping, scratch)
            ).rows
        finally:
            links.unpersist()


def _cache_links(links: Checkpoint, keys: list[str]) -> DataFrame:
    """Repartition, sort and cache the links. Lost partitions are rebuilt from the checkpoint."""
    max_partitions = SHUFFLE_PARTITIONS.of(links.rows.sparkSession)
    num_partitions = min(links.count // MIN_LINKS_PER_TASK + 1, max_partitions)
    partitioned = links.rows.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
    return partitioned.persist(StorageLevel.MEMORY_AND_DISK)


def _compute_pagerank(
    accounts: Checkpoint,
    links: DataFrame,
    iterations: int,
    damping: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each score as the contributions `received` over links plus a uniform base score.

    The base score spreads the teleport and dangling-node mass evenly across accounts. It is applied
    outside the pass over the links, so that pass can reuse the same generated code every iteration.
    """
    received = accounts.rows.select("account", "shards", F.lit(0.0).alias("received"))
    base_score = uniform_share = 1 / max(accounts.count, 1)
    for _ in range(iterations):
        inflow = (F.col("passed_on") + F.col("shares") * base_score) * damping
        checkpoint = scratch.save(
            _propagate_scores(links, broadcast_if_few_rows(received, accounts.count)),
            inflow=F.coalesce(F.sum(inflow), F.lit(0.0)),
        )
        received = checkpoint.rows.select("account", "shards", inflow.alias("received"))
        base_score = (1 - checkpoint.figures["inflow"]) * uniform_share
    score = F.coalesce("received", F.lit(0.0)) + base_score
    scores = accounts.rows.join(received, "account", "left").select("account", score)
    return scores.toDF("account_number", "score")


def _compute_account_weights(weights: DataFrame, links_per_shard: int) -> DataFrame:
    endpoints = weights.select(F.col("source").alias("account"), "weight").union(
        weights.select("target", F.lit(None))
    )
    return endpoints.groupBy("account").agg(
        F.sum("weight").alias("weight_out"),
        (F.floor(F.count("weight") / links_per_shard) + 1).cast("int").alias("shards"),
    )


def _shard_links(weights: DataFrame, accounts: DataFrame) -> DataFrame:
    return (
        weights.join(accounts.withColumnRenamed("account", "source"), "source")
        .select(
            "source",
            F.pmod(F.hash("target"), "shards").alias("shard"),
            F.col("target").alias("account"),
            (F.col("weight") / F.col("weight_out")).alias("share"),
        )
        .join(accounts.drop("weight_out"), "account")
    )


def _propagate_scores(links: DataFrame, received: DataFrame) -> DataFrame:
    shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    senders = received.select(F.col("account").alias("source"), shard, "received")
    contribution = F.coalesce("received", F.lit(0.0)) * F.col("share")
    return (
        links.join(senders, SHARD_KEYS, "left")
        .groupBy("account", "shards")
        .agg(F.sum(contribution).alias("passed_on"), F.sum("share").alias("shares"))
    )
