import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paymart.llm.components import MAX_TASK_EDGES, find_connected_components
from paymart.llm.frames import iter_chunks, rebatch_by_group
from paymart.llm.words import SpanHasher, hash_words, split_words
from paymart.storage.scratch import ScratchSpace
from tests.rows import collect_sorted


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é\xa0 \t\r\x1c", max_size=40), max_size=6))
def test_splits_and_hashes_words_without_collisions(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    decoded = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    hashes = hash_words(words).tolist()
    assert len(set(zip(decoded, hashes))) == len(set(decoded)) == len(set(hashes))


def test_span_hash_is_position_independent():
    hasher = SpanHasher(hash_words(split_words(pa.array(["a b c x a b c c b a"]))))
    first_hash, repeated_hash, reversed_hash = hasher(
        np.array([0, 4, 7]), np.array([3, 7, 10])
    )
    assert first_hash == repeated_hash != reversed_hash


def test_chunks_are_size_limited_without_splitting_rows():
    texts = pa.array(["x" * 5000, None, *["y" * 300] * 10])
    chunks = [chunk for (chunk,) in iter_chunks([[texts]], size=1000)]
    assert pa.concat_arrays(chunks) == texts and max(map(len, chunks)) <= 3


def test_rebatch_merges_groups_spanning_batches():
    batches = [[pa.array(keys)] for keys in ([1, 2], [2], [2], [3, 3], [3, 4])]
    assert [keys.to_pylist() for (keys,) in rebatch_by_group(batches)] == [
        [1],
        [2] * 3,
        [3] * 3,
        [4],
    ]


@pytest.mark.parametrize("task_edges", [40, 1000])
def test_connected_components_are_independent_of_task_edge_limit(
    spark, configure, task_edges
):
    configure({MAX_TASK_EDGES.setting: str(task_edges)})
    chain = [(n + 1, n) for n in range(150)]
    star = [(999, n) for n in range(500, 600)]
    edges_df = spark.createDataFrame([*chain, *star, *star, (-5, 700), (800, 800)])
    expected = [
        (-5, -5),
        *((n, 0) for n in range(151)),
        *((n, 500) for n in range(500, 600)),
    ]
    with ScratchSpace(spark) as scratch:
        assert collect_sorted(find_connected_components(edges_df, scratch)) == [
            *expected,
            (700, -5),
            (999, 500),
        ]
