from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paymart import limits
from paymart.llm import queries
from paymart.llm.corpus import read_table
from paymart.llm.neighbour_graph import GraphSettings, build_index
from paymart.llm.neighbour_search import (
    exact_search,
    measure_recall,
    search,
    search_to_recall,
)
from tests.llm.corpus import table, add_conflicting_columns
from tests.rows import collect_sorted

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(vectors))


def find_nearest_pairs(
    similarities: np.ndarray, query_ids: range, k: int
) -> set[tuple[int, int]]:
    return {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:k]
    }


def test_nn_descent_improves_graph_with_hub_and_search_has_high_recall(
    spark, as_if_large
):
    vectors = np.random.default_rng(1).normal(size=(620, 12))
    vectors[1:200] = vectors[0] + 0.05 * vectors[1:200]
    embeddings = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    indexed = embeddings.where("vec_id < 600")
    held_out = embeddings.where("vec_id >= 600")
    expected = find_nearest_pairs(
        compute_cosine_similarities(vectors[:600]), range(600), 5
    )
    graph_recalls = []
    for iterations in (0, 3):
        index = build_index(
            indexed, GraphSettings(8, projections=1, max_iterations=iterations)
        )
        vec_ids = dict(collect_sorted(index.members, "node", "vec_id"))
        edges = collect_sorted(index.graph.select("node", F.explode("neighbours")))
        graph_recalls.append(
            len(expected & {(vec_ids[src], vec_ids[dst]) for src, dst in edges})
            / len(expected)
        )
    assert graph_recalls[0] < 0.7 and graph_recalls[1] > 0.85

    similarities = compute_cosine_similarities(vectors)[:, :600]
    result = search(index, held_out, beam=40)
    expected = find_nearest_pairs(similarities, range(600, 620), 5)
    recall = len(expected & set(collect_sorted(result, "query_id", "vec_id"))) / len(
        expected
    )
    assert recall >= 0.9 and measure_recall(index, held_out, result) == pytest.approx(
        recall
    )
    assert measure_recall(index, held_out, result.where("rank = 1")) <= 0.2


def test_large_group_split_avoids_lookup_join_and_matches_skew_handling(
    spark, configure, written_plans
):
    vectors = np.random.default_rng(3).normal(size=(150, 32))
    vectors[1:] = vectors[0] + 0.05 * vectors[1:]
    embeddings = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)

    def build_edges() -> list[tuple]:
        graph = build_index(
            embeddings, GraphSettings(2, projections=16, max_iterations=1)
        ).graph
        return collect_sorted(graph.select("node", F.explode("neighbours")))

    edges_without_lookup = build_edges()
    (descent_plan,) = [
        plan for plan in written_plans if "MapInArrow" in plan and "floor" in plan
    ]
    assert "LeftOuter" not in descent_plan
    configure({limits.SKEWED_GROUP_ROWS.setting: "10"})
    assert build_edges() == edges_without_lookup


def test_search_traverses_long_path_to_last_node(spark):
    arc = [[np.cos(angle), np.sin(angle)] for angle in np.linspace(0, 3, 100)]
    index = build_index(
        table(spark, enumerate(arc), VECTOR_SCHEMA), GraphSettings(max_iterations=0)
    )
    # The eight lowest node IDs are the search entry points; the path starts at the last of them.
    nodes, vec_ids = zip(*collect_sorted(index.members, "node", "vec_id")[7:42])
    graph_schema = pa.schema({"node": pa.int64(), "neighbours": pa.list_(pa.int64())})
    path_graph = table(
        spark, [(src, [dst]) for src, dst in zip(nodes, nodes[1:])], graph_schema
    )
    query = table(
        spark, [(100, [2 * value for value in arc[vec_ids[-1]]])], VECTOR_SCHEMA
    )
    assert collect_sorted(
        search(replace(index, graph=path_graph), query, k=1), "vec_id"
    ) == [(vec_ids[-1],)]


def test_falls_back_to_exact_search_when_recall_is_below_target(spark):
    vectors = np.random.default_rng(2).normal(size=(120, 8))
    embeddings = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(embeddings, GraphSettings(max_iterations=0))
    query_vectors = embeddings.where("vec_id < 30")
    index = replace(index, graph=index.graph.limit(1))
    expected = sorted(
        find_nearest_pairs(compute_cosine_similarities(vectors), range(30), 5)
    )
    assert (
        collect_sorted(
            search_to_recall(index, query_vectors, doublings=0), "query_id", "vec_id"
        )
        == expected
    )
    assert (
        collect_sorted(
            exact_search(index, query_vectors, block_size=3000), "query_id", "vec_id"
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 0.0]),
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
    ]
    rows += [(1, [-1.0, 0.0]), *((vec_id, [2.0, 0.0]) for vec_id in range(2, 60))]
    embeddings = add_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    result = search(
        build_index(embeddings),
        embeddings.where("vec_id IN (1, 3) OR vec_id > 99"),
        k=2,
    )
    assert collect_sorted(result) == [
        (1, 1, 0, -0.6),
        (1, 2, 2, -1.0),
        (3, 1, 2, 1.0),
        (3, 2, 4, 1.0),
    ]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    embeddings = table(
        spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.0])][:count], VECTOR_SCHEMA
    )
    expected = [(0, 1, 1, -1.0), (1, 1, 0, -1.0)] if count == 2 else []
    assert (
        collect_sorted(search_to_recall(build_index(embeddings), embeddings))
        == expected
    )


def test_query_reaches_90_percent_recall(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    rows = read_table(spark, dataset_dir, "embeddings").orderBy("vec_id").collect()
    assert [row.vec_id for row in rows] == list(range(len(rows)))
    similarities = compute_cosine_similarities(
        np.array([row.embedding for row in rows])
    )
    expected = find_nearest_pairs(similarities, range(0, len(rows), 50), 5)
    query_ids, ranks, vec_ids, scores = zip(
        *collect_sorted(queries.nearest_neighbours(spark, dataset_dir))
    )
    assert ranks == (1, 2, 3, 4, 5) * (len(expected) // 5)
    assert scores == pytest.approx(similarities[query_ids, vec_ids], abs=1e-14)
    assert len(expected & set(zip(query_ids, vec_ids))) >= 0.9 * len(expected)
