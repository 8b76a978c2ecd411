"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.limits import IntSetting
from paymart.llm.frames import Columns, map_batches
from paymart.storage.scratch import ScratchSpace

# Maximum number of edges for which components are computed in a single task.
MAX_TASK_EDGES = IntSetting("spark.paymart.taskEdges", 200_000)


def find_connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to `root`, the smallest id in its component.

    The graph is contracted until it fits in a single task: each vertex is merged into the vertex
    with the minimum hash among itself and its neighbours. Each round removes a constant fraction
    of the vertices.
    """
    return _label_components(edges_df.toDF("one", "other"), scratch, depth=0)


def _label_components(
    edges_df: DataFrame, scratch: ScratchSpace, depth: int
) -> DataFrame:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    saved_edges = scratch.save(
        edges_df.where(F.col("one") != F.col("other")).select(*endpoints).distinct()
    )
    if saved_edges.count <= MAX_TASK_EDGES.of(edges_df.sparkSession):
        labels_df = map_batches(
            saved_edges.rows.coalesce(1),
            _label_components_in_task,
            "doc_id long, root long",
        )
        return scratch.save(labels_df).rows

    candidates = [
        F.struct(F.xxhash64(name, F.lit(depth)), F.col(name).alias("id"))
        for name in ("one", "other")
    ]
    merges_df = scratch.save(
        saved_edges.rows.select(
            F.least(*candidates).alias("choice"), F.explode(F.array("one", "other"))
        )
        .groupBy(F.col("col").alias("doc_id"))
        .agg(F.min("choice")["id"].alias("merged"))
    ).rows
    contracted_df = (
        saved_edges.rows.join(merges_df.toDF("one", "new_one"), "one")
        .join(merges_df.toDF("other", "new_other"), "other")
        .select(F.col("new_one").alias("one"), F.col("new_other").alias("other"))
    )
    parent_labels_df = _label_components(contracted_df, scratch, depth + 1).toDF(
        "merged", "label"
    )
    label = F.coalesce("label", "merged").alias("label")
    labelled_df = scratch.save(
        merges_df.join(parent_labels_df, "merged", "left").select("doc_id", label)
    ).rows
    roots_df = scratch.save(
        labelled_df.groupBy("label").agg(F.min("doc_id").alias("root"))
    ).rows
    return scratch.save(
        labelled_df.join(roots_df, "label").select("doc_id", "root")
    ).rows


def _label_components_in_task(batches: Iterator[Columns]) -> Iterator[Columns]:
    edge_arrays = [
        np.array([column.to_numpy() for column in batch]) for batch in batches
    ]
    if not edge_arrays:
        return
    doc_ids, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parent = np.arange(len(doc_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    yield doc_ids, doc_ids[parent]
