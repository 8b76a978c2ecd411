"""A cosine k-nearest-neighbour graph built with NN-descent (Dong, Charikar and Li, WWW 2011).

NN-descent assumes that neighbours of neighbours are likely to be neighbours too. Each iteration
joins the edges to the vectors, groups the nodes adjacent to each pivot, and updates each node's
nearest neighbours from its groups. Vectors are never broadcast or collected, and groups around hub
nodes are split to limit skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    sizes_to_offsets,
    changes,
    mix64,
    get_parent_indices,
    pack_lists,
    pack_rows,
    concat_ranges,
    unpack_lists,
    unpack_rows,
)
from paymart.llm.frames import (
    Columns,
    map_batches,
    deduplicate_by_id,
    saved_steps,
    rebatch_by_group,
    with_fields,
)
from paymart.operators.joins import broadcast_if_few_rows
from paymart.operators.skew import split_hot_groups
from paymart.storage.scratch import Checkpoint, ScratchSpace, save

# Sentinel score lower than any cosine similarity.
NO_MIN_SCORE = -2.0

_NEIGHBOUR_LIST_FIELDS = (
    "node long, neighbours array<long>, scores array<float>, fresh array<boolean>"
)


@dataclass(frozen=True)
class GraphSettings:
    """NN-descent settings.

    Each node keeps `degree` neighbours and receives up to `proposals` candidates per group. Initial
    groups come from `projections` random hyperplane partitionings. The descent stops after
    `max_iterations`, or when the fraction of edges updated falls below `settled_share`.
    """

    degree: int = 32
    proposals: int = 6
    projections: int = 8
    max_iterations: int = 8
    settled_share: float = 0.2

    @property
    def group_size(self) -> int:
        return 8 * self.degree


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest-neighbour index in which rows with identical vectors share a node.

    `members` maps each vec_id to its `embedding` and `node`. `nodes` holds each node's `code`, its
    unit vector in half precision. `graph` holds each node's `neighbours`.
    """

    members: DataFrame
    nodes: DataFrame
    graph: DataFrame
    dimensions: int


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> NeighbourIndex:
    """Build an index over the (vec_id, embedding) rows that pass `filter_valid_vectors`.

    Vectors whose dimension differs from the most common one cannot be compared and are dropped too.
    """
    size_counts = (
        filter_valid_vectors(vectors).groupBy(F.size("embedding").alias("size")).count()
    )
    most_common = size_counts.orderBy(F.desc("count"), "size").first()
    dimensions = most_common["size"] if most_common else 0
    members = save(
        filter_valid_vectors(vectors).where(F.size("embedding") == dimensions)
    ).rows
    nodes = save(
        with_codes(members).groupBy("node").agg(F.min("code").alias("code"))
    ).rows
    with saved_steps(vectors.sparkSession) as scratch:

        def refine_graph(
            groups: DataFrame, current_graph: DataFrame | None
        ) -> Checkpoint:
            sorted_groups = groups.sortWithinPartitions("pivot")
            candidates = map_batches(
                sorted_groups,
                partial(_run_local_joins, settings=settings),
                _NEIGHBOUR_LIST_FIELDS,
            )
            neighbour_lists = keep_nearest(
                (
                    candidates
                    if current_graph is None
                    else candidates.union(current_graph)
                ),
                settings.degree,
            )
            num_new_edges = F.size(F.array_remove("fresh", False))
            return scratch.save(
                neighbour_lists,
                edges=F.sum(F.size("fresh")),
                fresh=F.sum(num_new_edges),
            )

        graph = refine_graph(_build_projection_groups(nodes, settings, scratch), None)
        for _ in range(settings.max_iterations if graph.count else 0):
            groups = _build_pivot_groups(graph.rows, nodes, settings, scratch)
            graph = refine_graph(groups, clear_fresh_flags(graph.rows))
            if graph.figures["fresh"] < settings.settled_share * graph.figures["edges"]:
                break
        search_graph = save(_with_reverse_edges(graph.rows, settings.degree)).rows
    return NeighbourIndex(members, nodes, search_graph, dimensions)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid (vec_id, embedding) rows with their `node` id. Other columns are ignored.

    Drops rows with a null vec_id, and vectors that are null, all zero, or contain a null or
    non-finite component. For duplicate ids, the greatest vector is kept.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.where(
        is_finite & F.exists(embedding, lambda value: value != 0)
    )
    valid_vectors = valid_vectors.select(
        F.col("vec_id").cast("long"), embedding.alias("embedding")
    )
    deduplicated = deduplicate_by_id(
        valid_vectors, "vec_id", preferring=F.col("embedding")
    )
    return deduplicated.withColumn("node", F.xxhash64("embedding"))


def with_codes(vectors: DataFrame) -> DataFrame:
    """Add `code`, each `embedding` as a float16 unit vector. All must have the same dimension."""

    def encode(embeddings: pa.Array) -> Columns:
        return [pack_rows(normalise_vectors(embeddings).astype(np.float16))]

    return with_fields(vectors, encode, [F.col("embedding")], "code binary")


def normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise valid vectors of the same dimension, avoiding overflow."""
    matrix = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def decode_vectors(codes: pa.Array) -> np.ndarray:
    """Decode packed float16 codes into float32 unit vectors."""
    matrix = unpack_rows(codes, np.float16).astype(np.float32)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def admission_threshold(k: int) -> Column:
    """Return the score a candidate must exceed to enter a top-`k` neighbour list."""
    return F.coalesce(F.get("scores", k - 1), F.lit(NO_MIN_SCORE).cast("float")).alias(
        "floor"
    )


def clear_fresh_flags(neighbour_lists: DataFrame) -> DataFrame:
    """Set every `fresh` flag in the neighbour lists to false."""
    return neighbour_lists.withColumn(
        "fresh", F.array_repeat(F.lit(False), F.size("fresh"))
    )


def keep_nearest(neighbour_lists: DataFrame, k: int) -> DataFrame:
    """Merge (key, neighbours, scores, fresh) rows into the top `k` per key, nearest first.

    A neighbour stays `fresh` only if it is flagged in every row that lists it for that key.
    """

    def merge_top_k(batches: Iterator[Columns]) -> Iterator[Columns]:
        for keys, neighbours, scores, is_new in rebatch_by_group(batches):
            (neighbours, offsets), keys = unpack_lists(neighbours), keys.to_numpy()
            neighbours = neighbours.to_numpy()
            scores = scores.flatten().to_numpy()
            is_new = is_new.flatten().to_numpy(zero_copy_only=False)
            is_group_start = changes(keys)
            group_ids = (np.cumsum(is_group_start) - 1)[get_parent_indices(offsets)]
            # The hash also breaks ties differently for each key, so tied nodes do not become hubs.
            edge_hashes = mix64(
                mix64(keys[is_group_start])[group_ids] + neighbours.view(np.uint64)
            )
            order = np.argsort(edge_hashes)
            run_starts = np.flatnonzero(changes(edge_hashes[order]))
            scores = np.maximum.reduceat(scores[order], run_starts)
            is_new = np.logical_and.reduceat(is_new[order], run_starts)
            unique_indices = order[run_starts]
            ranked = np.argsort(4.0 * group_ids[unique_indices] - scores, kind="stable")
            sizes = np.bincount(
                group_ids[unique_indices], minlength=is_group_start.sum()
            )
            top_k = ranked[
                concat_ranges(sizes_to_offsets(sizes)[:-1], sizes.clip(0, k))
            ]
            columns = neighbours[unique_indices[top_k]], scores[top_k], is_new[top_k]
            offsets = sizes_to_offsets(sizes.clip(0, k))
            yield keys[is_group_start], *(
                pack_lists(column, offsets) for column in columns
            )

    key_col = neighbour_lists.columns[0]
    sorted_lists = neighbour_lists.repartition(key_col).sortWithinPartitions(key_col)
    return map_batches(sorted_lists, merge_top_k, _NEIGHBOUR_LIST_FIELDS).toDF(
        *neighbour_lists.columns
    )


def _build_projection_groups(
    nodes: DataFrame, settings: GraphSettings, scratch: ScratchSpace
) -> DataFrame:
    """Build the initial node groups using random hyperplane LSH."""
    num_planes = max((2 * nodes.count() // settings.group_size).bit_length(), 1)

    def assign_buckets(codes: pa.Array) -> Columns:
        vectors = decode_vectors(codes)
        shape = vectors.shape[1], settings.projections * num_planes
        sign_bits = vectors @ np.random.default_rng(0).standard_normal(shape) > 0
        buckets = sign_bits.reshape(-1, num_planes) @ 2 ** np.arange(num_planes)
        return [pack_lists(buckets, np.arange(len(codes) + 1) * settings.projections)]

    # Add one pseudo-random bucket per node so that even isolated nodes get candidates.
    random_bucket = F.pmod("node", F.lit(2 ** (num_planes - 1)))
    node_buckets = scratch.save(
        with_fields(nodes, assign_buckets, [F.col("code")], "cells array<long>")
    ).rows
    members = node_buckets.select(
        "node", "code", F.posexplode(F.array_append("cells", random_bucket))
    )
    members = members.select(F.xxhash64("pos", "col").alias("pivot"), "node", "code")
    groups = _split_oversized_groups(members, settings, scratch).repartition("pivot")
    return groups.select("*", F.lit(NO_MIN_SCORE), F.lit(True))


def _build_pivot_groups(
    graph: DataFrame, nodes: DataFrame, settings: GraphSettings, scratch: ScratchSpace
) -> DataFrame:
    """Group each pivot's forward and reverse neighbours, with their admission thresholds.

    Each group is co-located in one partition. Oversized groups are counted and split within that
    partition, avoiding a lookup join on their edges. Only hub groups, which are too large for one
    task, are split beforehand.
    """
    edges = graph.select("node", F.inline(F.arrays_zip("neighbours", "fresh")))
    edges = edges.toDF("pivot", "node", "fresh")
    members = edges.union(edges.select("node", "pivot", "fresh"))
    node_attrs = nodes.join(
        graph.select("node", admission_threshold(settings.degree)), "node"
    )
    # Materialise this side so adaptive query execution can split the skewed join on hub nodes.
    node_attrs = scratch.save(node_attrs).rows
    non_hubs, hubs = split_hot_groups(members, ["pivot"])
    num_salts = F.ceil(
        F.count("*").over(Window.partitionBy("pivot")) / settings.group_size
    )
    groups = (
        non_hubs.join(node_attrs, "node")
        .repartition("pivot")
        .withColumn("pivot", _salted_pivot(num_salts))
    )
    if hubs is not None:
        hub_groups = _split_oversized_groups(hubs, settings, scratch).join(
            node_attrs, "node"
        )
        groups = groups.unionByName(hub_groups.repartition("pivot"))
    return groups.select("pivot", "node", "code", "floor", "fresh")


def _split_oversized_groups(
    members: DataFrame, settings: GraphSettings, scratch: ScratchSpace
) -> DataFrame:
    """Salt the pivot key to split oversized groups into subgroups that target `group_size`."""
    num_salts = F.ceil(F.count("*") / settings.group_size).alias("parts")
    oversized_groups = scratch.save(
        members.groupBy("pivot").agg(num_salts).where(F.col("parts") > 1)
    )
    joined = members.join(
        broadcast_if_few_rows(oversized_groups.rows, oversized_groups.count),
        "pivot",
        "left",
    )
    return joined.withColumn("pivot", _salted_pivot(F.col("parts"))).drop("parts")


def _salted_pivot(num_salts: Column) -> Column:
    """Return a salted pivot key that distributes a group across `num_salts` subgroups."""
    return F.xxhash64("pivot", F.pmod(F.xxhash64("pivot", "node"), num_salts))


def _run_local_joins(
    batches: Iterator[Columns], settings: GraphSettings
) -> Iterator[Columns]:
    """Yield each node's nearest candidates within a group that exceed its admission threshold."""
    for pivots, nodes, codes, thresholds, is_new in rebatch_by_group(batches):
        nodes = nodes.to_numpy()
        thresholds = thresholds.to_numpy()
        vectors = decode_vectors(codes)
        is_old = ~is_new.to_numpy(zero_copy_only=False)
        candidates = []
        group_ids = np.cumsum(changes(pivots.to_numpy()))
        order = np.lexsort([~is_old, nodes, group_ids])
        unique_indices = order[changes(nodes[order]) | changes(group_ids)]
        for rows in np.split(
            unique_indices, np.flatnonzero(changes(group_ids[unique_indices]))[1:]
        ):
            scores = vectors[rows] @ vectors[rows].T
            # Skip pairs where both nodes were already in the group, as they have been compared.
            scores[is_old[rows, None] & is_old[rows]] = NO_MIN_SCORE
            np.fill_diagonal(scores, NO_MIN_SCORE)
            k = min(settings.proposals, len(rows))
            nearest = np.argpartition(scores, -k, axis=1)[:, -k:]
            scores = np.take_along_axis(scores, nearest, axis=1)
            is_eligible = scores > thresholds[rows, None]
            candidates.append(
                (
                    rows,
                    is_eligible.sum(axis=1),
                    rows[nearest[is_eligible]],
                    scores[is_eligible],
                )
            )
        rows, sizes, neighbour_rows, scores = map(np.concatenate, zip(*candidates))
        columns, offsets = (
            nodes[neighbour_rows],
            scores,
            scores > NO_MIN_SCORE,
        ), sizes_to_offsets(sizes[sizes > 0])
        yield nodes[rows[sizes > 0]], *(
            pack_lists(column, offsets) for column in columns
        )


def _with_reverse_edges(graph: DataFrame, degree: int) -> DataFrame:
    """Add each node's nearest reverse neighbours so searches can reach nodes with low in-degree."""
    edges = graph.select("node", F.inline(F.arrays_zip("neighbours", "scores")))
    score_window = Window.partitionBy("neighbours").orderBy(F.desc("scores"), "node")
    reverse_edges = edges.withColumn("place", F.row_number().over(score_window))
    reverse_edges = reverse_edges.where(F.col("place") <= degree).select(
        "neighbours", "node"
    )
    all_edges = edges.drop("scores").union(reverse_edges)
    return all_edges.groupBy("node").agg(
        F.collect_set("neighbours").alias("neighbours")
    )
