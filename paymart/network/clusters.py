"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.network.links import assign_group_ids
from paymart.storage.scratch import ScratchSpace


def account_clusters(links: DataFrame) -> DataFrame:
    """Group accounts into connected components, ignoring link direction.

    Every vertex merges into the one with the smallest hash among itself and its neighbours. Each
    iteration removes a constant fraction of the vertices, so even a long chain takes only a
    logarithmic number of iterations, each on a smaller graph.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        edges, merges = (
            scratch.save(_build_undirected_edges(links, "source", "target")),
            [],
        )
        while edges.count or not merges:
            merges.append(scratch.save(_find_merge_targets(edges.rows)).rows)
            edges = scratch.save(_contract_edges(edges.rows, merges[-1]))
        return assign_group_ids(_resolve_merges(merges), ["level", "merged"], "cluster")


def _build_undirected_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = F.least(src, dst).alias("source"), F.greatest(src, dst).alias("target")
    return df.where(F.col(src) != F.col(dst)).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame) -> DataFrame:
    # xxhash64 is one-to-one on bigints: it relabels the vertices and randomises their order.
    vertex = F.explode(F.array("source", "target")).alias("vertex")
    min_hash = F.least(F.xxhash64("source"), F.xxhash64("target")).alias("merged")
    return (
        edges.select(min_hash, vertex)
        .groupBy("vertex")
        .agg(F.min("merged").alias("merged"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    sources = merges.toDF("source", "one")
    targets = merges.toDF("target", "other")
    return _build_undirected_edges(
        edges.join(sources, "source").join(targets, "target"), "one", "other"
    )


def _resolve_merges(merges: list[DataFrame], level: int = 0) -> DataFrame:
    """Map each vertex at the given level to its component's final `merged` vertex and `level`."""
    current = merges[level].withColumn("level", F.lit(level))
    if level == len(merges) - 1:
        return current
    resolved = _resolve_merges(merges, level + 1).toDF(
        "merged", "last_merged", "last_level"
    )
    return current.join(resolved, "merged", "left").select(
        "vertex",
        F.coalesce("last_merged", "merged").alias("merged"),
        F.coalesce("last_level", "level").alias("level"),
    )
