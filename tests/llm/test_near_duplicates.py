import random
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from paymart.llm import queries
from paymart.llm.near_duplicates import (
    NearDuplicateSettings,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from paymart.llm.probminhash import (
    ShingleComparator,
    extract_shingles,
    compute_signatures,
)
from tests.llm.corpus import prose, table, add_conflicting_columns, words
from tests.rows import collect_sorted


@cache
def shingle_counts(text: str, size: int) -> Counter:
    return Counter(map(" ".join, zip(*(text.split()[i:] for i in range(size)))))


def compute_reference_similarity(left: str, right: str, size: int = 5) -> float:
    x = shingle_counts(left, size)
    y = shingle_counts(right, size)
    if x.keys().isdisjoint(y):
        return 0
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        n_i
        / sum(
            n_j * max(x_j / x_i, y_j / y_i) for (x_j, y_j), n_j in weight_pairs.items()
        )
        for (x_i, y_i), n_i in weight_pairs.items()
        if x_i and y_i
    )


def cluster_by_brute_force(docs: dict[int, str]) -> list[tuple[int, int]]:
    labels = {doc_id: doc_id for doc_id in docs}
    for left_id, right_id in combinations(docs, 2):
        low, high = sorted([labels[left_id], labels[right_id]])
        if (
            low != high
            and compute_reference_similarity(docs[left_id], docs[right_id])
            >= 0.8 - 1e-12
        ):
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(labels.items())


def generate_near_duplicate_docs() -> dict[int, str]:
    """Generate groups of edited copies near the similarity threshold, many linked by a single pair."""
    rng, texts = random.Random(1), []
    for group_id, size in enumerate([1, 2, 5, 30, 110]):
        variants = [words(group_id, 80)]
        while len(variants) < size:
            variant = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3])):
                variant[rng.randrange(len(variant))] = f"edit{rng.random()}"
            variants.append(variant)
        texts += map(" ".join, variants)
    return dict(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(("count", "vocabulary"), [(3, 3), (40, 12), (3000, 2000)])
def test_estimated_and_exact_weighted_similarity_match_reference(count, vocabulary):
    texts = [" ".join(["w0", *words(seed, count, vocabulary)]) for seed in (1, 2)]
    shingles = extract_shingles(pa.array(texts), 1)
    expected = compute_reference_similarity(*texts, size=1)
    left_signature, right_signature = compute_signatures(shingles, 4096)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.03
    )
    comparator = ShingleComparator(shingles)
    assert comparator.similar(0, np.array([1]), expected - 1e-9)[0]
    assert not comparator.similar(0, np.array([1]), expected + 1e-9)[0]


def test_signature_depends_only_on_relative_shingle_frequencies_within_document():
    single_signatures = compute_signatures(
        extract_shingles(pa.array(["a a b c"]), 1), 64
    )
    batch_signatures = compute_signatures(
        extract_shingles(pa.array([prose(1, 900), "", "c B a a b a A c"]), 1), 64
    )
    assert (single_signatures[0] == batch_signatures[2]).all()


@pytest.mark.parametrize("block_bytes", [12_000, NearDuplicateSettings.block_bytes])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, as_if_large, block_bytes
):
    docs = generate_near_duplicate_docs()
    settings = NearDuplicateSettings(block_bytes=block_bytes)
    expected = cluster_by_brute_force(docs)
    assert 20 < len({label for _, label in expected}) < 100
    assert (
        collect_sorted(cluster_near_duplicates(table(spark, docs.items()), settings))
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    rows = [
        (None, "two words"),
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (6, "Two\twords "),
    ]
    rows += [
        (5, "two words"),
        (5, "two words"),
        (7, "two"),
        (8, f"{long_text} more"),
        (9, long_text),
    ]
    rows += [(10, "one text"), (10, "another text")]
    deduplicated = remove_near_duplicates(add_conflicting_columns(table(spark, rows)))
    assert collect_sorted(deduplicated, "doc_id", "digest") == [
        (doc_id, "extra") for doc_id in (1, 2, 3, 4, 5, 7, 8, 10)
    ]
    assert collect_sorted(cluster_near_duplicates(table(spark, []))) == []


def test_query_matches_brute_force_clusters(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    docs = dict(
        collect_sorted(
            spark.read.parquet(str(dataset_dir / "documents.parquet")), "doc_id", "text"
        )
    )
    docs = {
        doc_id: text.encode().lower().decode()
        for doc_id, text in docs.items()
        if text.split()[4:]
    }
    actual = [
        row
        for row in collect_sorted(queries.near_duplicates(spark, str(dataset_dir)))
        if row[0] in docs
    ]
    assert actual == cluster_by_brute_force(docs)
