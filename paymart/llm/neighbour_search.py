"""Batched greedy search over a nearest-neighbour graph."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.frames import (
    Columns,
    map_batches,
    map_chunks,
    saved_steps,
    with_fields,
)
from paymart.llm.neighbour_graph import (
    NO_MIN_SCORE,
    NeighbourIndex,
    clear_fresh_flags,
    decode_vectors,
    admission_threshold,
    keep_nearest,
    normalise_vectors,
    filter_valid_vectors,
    with_codes,
)
from paymart.operators.joins import broadcast_if_few_rows, broadcast_if_small
from paymart.storage.scratch import save

log = logging.getLogger(__name__)

BEAM_WIDTH = 192
_NUM_ENTRY_POINTS = 8
# Cosine similarities within this tolerance may differ only by floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def search_to_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.93,
    doublings: int = 3,
) -> DataFrame:
    """Run `search`, doubling the beam width until the measured recall reaches `target_recall`.

    The required beam width depends on the data. Falls back to `exact_search` if the target is
    still not met after `doublings` retries.
    """
    for beam in (BEAM_WIDTH * 2**attempt for attempt in range(doublings + 1)):
        results = search(index, queries, k, beam)
        recall = measure_recall(index, queries, results, k)
        log.log(
            logging.WARNING if recall < target_recall else logging.INFO,
            "recall %.3f",
            recall,
        )
        if recall >= target_recall:
            return results
    return exact_search(index, queries, k)


def search(
    index: NeighbourIndex, queries: DataFrame, k: int = 5, beam: int = BEAM_WIDTH
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as (query_id, rank, vec_id, score).

    Queries are (vec_id, embedding) rows, filtered by the same rules as the indexed vectors. A query
    never matches its own id. Each search starts from a few fixed entry points, plus the query's own
    node if it is indexed, and keeps the `beam` nearest nodes visited. One join per hop expands the
    frontier of all queries, until no beam improves.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by
    ascending vec_id. The result is empty if the index or the queries are empty.
    """
    valid_queries = _filter_valid_queries(queries, index)
    beam = max(beam, k + 1)
    with saved_steps(queries.sparkSession) as scratch:
        queries = scratch.save(
            with_codes(valid_queries).toDF("query_id", "query", "node", "query_code")
        )
        query_codes = broadcast_if_small(queries.rows.select("query_id", "query_code"))
        entry_points = (
            index.nodes.select("node").orderBy("node").take(_NUM_ENTRY_POINTS)
        )
        start_nodes = F.array("node", *(F.lit(node) for (node,) in entry_points))
        frontier = queries.rows.select(
            "query_id", F.lit(NO_MIN_SCORE), F.explode(start_nodes)
        )
        frontier_size, beams = queries.count * (len(entry_points) + 1), None
        while True:
            expanded = _expand_frontier(
                frontier.toDF("query_id", "floor", "node"),
                frontier_size,
                index,
                query_codes,
            )
            merged = (
                expanded if beams is None else expanded.union(clear_fresh_flags(beams))
            )
            fresh_count = F.sum(F.size(F.array_remove("fresh", False)))
            saved = scratch.save(keep_nearest(merged, beam), fresh=fresh_count)
            beams, frontier_size = saved.rows, saved.figures["fresh"]
            if not frontier_size:
                break
            nodes = F.inline(F.arrays_zip("neighbours", "fresh"))
            frontier = (
                beams.select("query_id", admission_threshold(beam), nodes)
                .where("fresh")
                .drop("fresh")
            )
        candidates = beams.select("query_id", F.explode("neighbours").alias("node"))
        return save(_rank_candidates(candidates, queries.rows, index, k)).rows


def exact_search(
    index: NeighbourIndex, queries: DataFrame, k: int = 5, block_size: int = 2**19
) -> DataFrame:
    """Return the exact `k` nearest neighbours by brute force, with the same schema as `search`.

    Queries and nodes are split into blocks of about `block_size` vector components, and each task
    multiplies one pair of blocks at a time. The cost is O(queries * nodes).
    """

    def serialise_block(embeddings: pa.Array, ids: pa.Array) -> Columns:
        return [ids.to_numpy().tobytes()], [normalise_vectors(embeddings).tobytes()]

    def deserialise_block(
        ids: pa.Scalar, vectors: pa.Scalar
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(ids.as_py(), np.int64)
        return ids, np.frombuffer(vectors.as_py()).reshape(len(ids), -1)

    def find_tile_candidates(batches: Iterator[Columns]) -> Iterator[Columns]:
        for tile in (tile for columns in batches for tile in zip(*columns)):
            (query_ids, query_vectors), (nodes, node_vectors) = deserialise_block(
                *tile[:2]
            ), deserialise_block(*tile[2:])
            scores = query_vectors @ node_vectors.T
            top_n = min(k + 1, len(nodes))
            min_scores = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
            query_idx, node_idx = np.nonzero(scores >= min_scores - _ROUNDING_TOLERANCE)
            yield query_ids[query_idx], nodes[node_idx], scores[query_idx, node_idx]

    with saved_steps(queries.sparkSession) as scratch:
        queries = scratch.save(
            _filter_valid_queries(queries, index).toDF("query_id", "query", "node")
        ).rows
        nodes = index.members.select("embedding", "node").dropDuplicates(["node"])
        query_blocks, node_blocks = (
            scratch.save(
                map_chunks(
                    df, serialise_block, "ids binary, vectors binary", block_size
                )
            ).rows
            for df in (queries.select("query", "query_id"), nodes)
        )
        tiles = query_blocks.crossJoin(node_blocks)
        candidates = map_batches(
            tiles, find_tile_candidates, "query_id long, node long, score double"
        )
        # Keep k + 1 nodes, since one of them may contain only the query's own row.
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"))
        min_score = F.coalesce(
            F.nth_value("score", k + 1).over(score_window), F.lit(NO_MIN_SCORE)
        )
        top_candidates = candidates.withColumn("least", min_score).where(
            F.col("score") >= F.col("least") - _ROUNDING_TOLERANCE
        )
        return save(
            _rank_candidates(
                top_candidates.select("query_id", "node"), queries, index, k
            )
        ).rows


def measure_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 5,
    sample_size: int = 256,
) -> float:
    """Estimate the recall@k of `results` against brute-force ground truth.

    Up to `sample_size` queries, sampled by hash, are compared with every indexed row. A tie with
    the true k-th neighbour counts as a hit. Returns 1 if there are no true neighbours.
    """
    sample = (
        _filter_valid_queries(queries, index)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()
    )
    if not sample.num_rows:
        return 1.0
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = normalise_vectors(sample["embedding"].combine_chunks())

    def compute_top_k_scores(embeddings: pa.Array, vec_ids: pa.Array) -> Columns:
        scores = query_vectors @ normalise_vectors(embeddings).T
        scores[query_ids[:, None] == vec_ids.to_numpy()] = NO_MIN_SCORE
        top_k = np.sort(scores, axis=1)[:, -k:]
        return (
            query_ids[np.nonzero(top_k > NO_MIN_SCORE)[0]],
            top_k[top_k > NO_MIN_SCORE],
        )

    members = index.members.select("embedding", "vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("true_score"))
    )
    hit_count, expected_count = (
        map_chunks(members, compute_top_k_scores, "query_id long, true_score double")
        .withColumn("place", rank)
        .where(F.col("place") <= k)
        .groupBy("query_id")
        .agg(F.min("true_score").alias("least"), F.count("*").alias("wanted"))
        .join(results, "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(
            F.count_if(F.col("score") >= F.col("least") - _ROUNDING_TOLERANCE).alias(
                "right"
            )
        )
        .agg(F.sum("right"), F.sum("wanted"))
        .first()
    )
    return hit_count / expected_count if expected_count else 1.0


def _filter_valid_queries(queries: DataFrame, index: NeighbourIndex) -> DataFrame:
    return filter_valid_vectors(queries).where(F.size("embedding") == index.dimensions)


def _expand_frontier(
    frontier: DataFrame,
    frontier_size: int,
    index: NeighbourIndex,
    query_codes: DataFrame,
) -> DataFrame:
    """Score the frontier nodes and their neighbours, keeping those above the query's threshold."""

    def score_pairs(code: pa.Array, query_code: pa.Array) -> Columns:
        return [np.einsum("ij,ij->i", decode_vectors(code), decode_vectors(query_code))]

    neighbours = index.graph.join(
        broadcast_if_few_rows(frontier, frontier_size), "node"
    )
    neighbours = neighbours.select("query_id", "floor", F.explode("neighbours"))
    pairs = (
        frontier.union(neighbours)
        .join(index.nodes, "node")
        .join(query_codes, "query_id")
    )
    scored = with_fields(
        pairs, score_pairs, [F.col("code"), F.col("query_code")], "score float"
    )
    return scored.where(F.col("score") > F.col("floor")).select(
        "query_id",
        F.array("node").alias("neighbours"),
        F.array("score").alias("scores"),
        F.lit([True]).alias("fresh"),
    )


def _rank_candidates(
    candidates: DataFrame, queries: DataFrame, index: NeighbourIndex, k: int
) -> DataFrame:
    # Rows in a node have equal scores, so only its k + 1 smallest ids can be in a query's top k.
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = index.members.withColumn("place", row_number).where(
        F.col("place") <= k + 1
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    norm_product = F.sqrt(_dot("query", "query")) * F.sqrt(
        _dot("embedding", "embedding")
    )
    cosine = F.try_divide(_dot("query", "embedding"), norm_product)
    return (
        candidates.join(members, "node")
        .where(F.col("vec_id") != F.col("query_id"))
        .join(broadcast_if_small(queries.select("query_id", "query")), "query_id")
        .select("query_id", "vec_id", cosine.alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _dot(left_col: str, right_col: str) -> Column:
    products = F.zip_with(left_col, right_col, lambda left, right: left * right)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
