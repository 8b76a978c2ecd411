from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart.llm import queries
from paymart.llm.corpus import read_table
from paymart.llm.crf import fit_chain_model, forward_backward
from paymart.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import table, add_conflicting_columns
from tests.rows import collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic test text, deliberately corrupted.
JUNK_TEXT = " ".join(f"junk{'abc'[n % 3]}{'#$%&*'[n % 5] * 3}" for n in range(60))


@pytest.fixture(scope="module")
def model(spark, sample):
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    return fit_quality_model(
        add_conflicting_columns(docs), add_conflicting_columns(labels)
    )


@pytest.fixture(scope="module")
def good_text(spark, sample) -> str:
    docs, labels = (read_table(spark, sample, name) for name in ("documents", "labels"))
    good_docs = docs.join(labels, "doc_id").where("quality = 1 AND n_chars > 3000")
    return good_docs.orderBy("doc_id").first().text


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 8, 10, 15])
    scores = rng.normal(0, 3, 15)
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        label_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            paths @ scores[start:end] + transitions[label_pairs].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(transition_counts, label_pairs, weights[:, None] / weights.sum())
        log_partition += np.log(weights.sum())
    actual = forward_backward(scores, transitions, offsets)
    assert actual.marginals == pytest.approx(marginals)
    assert actual.transition_counts == pytest.approx(transition_counts)
    assert actual.log_partition == pytest.approx(log_partition)


def test_crf_outperforms_independent_classification_on_noisy_features():
    rng = np.random.default_rng(2)
    offsets = np.arange(0, 4001, 100)
    labels = np.repeat(rng.integers(2, size=200), 20)
    features = np.column_stack([labels - 0.5 + rng.normal(0, 0.8, 4000), np.ones(4000)])
    crf = fit_chain_model(features, labels, offsets, penalty=1, iterations=100)
    marginals = forward_backward(
        features @ crf.weights, crf.transitions, offsets
    ).marginals
    assert np.mean((features[:, 0] > 0) == labels) < 0.8
    assert np.mean(marginals.round() == labels) > 0.92


def test_detects_low_quality_line_and_weights_scores_by_length(spark, model, good_text):
    text = f"{good_text}\n{JUNK_TEXT}"
    row = score_quality(table(spark, [(1, text)]), model).first()
    assert row.line_scores[0] > 0.5 > row.line_scores[-1]
    line_lengths = [len(line) + 1 for line in text.encode().split(b"\n")]
    assert row.quality_score == pytest.approx(
        np.average(row.line_scores, weights=line_lengths)
    )


def test_handles_edge_case_rows(spark, model, good_text):
    rows = [(None, good_text), (1, None), (2, ""), (3, good_text), (3, good_text)]
    rows += [(4, f"{JUNK_TEXT}\n" * 3000), (5, "\n" * 50_000)]
    scored = score_quality(add_conflicting_columns(table(spark, rows)), model)
    _, scores = zip(*collect_sorted(scored, "doc_id", "quality_score"))
    good_score, null_score, empty_score, *duplicate_scores, junk_score, blank_score = (
        scores
    )
    assert duplicate_scores == pytest.approx(
        [good_score, good_score]
    ) and null_score == pytest.approx(empty_score)
    assert 0 <= junk_score < 0.5 < good_score <= 1 and 0 <= blank_score <= 1
    assert collect_sorted(score_quality(table(spark, []), model), "doc_id") == []


def test_ignores_invalid_labels_and_resolves_conflicts(spark, good_text):
    docs = table(
        spark,
        [(1, good_text), (2, JUNK_TEXT), (2, JUNK_TEXT), (3, None), (None, JUNK_TEXT)],
    )
    invalid_labels = [(None, 1), (3, None), (1, 7), (9, 1)]
    valid_labels = [(1, 1), (2, 1), (2, 0)]
    scores = [
        dict(collect_sorted(score_quality(docs, model), "doc_id", "quality_score"))
        for labels in ([], invalid_labels, invalid_labels + valid_labels)
        for model in [
            fit_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        ]
    ]
    assert {*scores[0].values(), *scores[1].values()} == {0.5}
    assert scores[2][1] > 0.5 > scores[2][2]


def test_classifies_held_out_documents(spark, sample):
    scored = queries.quality_scores(spark, sample).where("held_out")
    labelled = scored.join(read_table(spark, sample, "labels"), "doc_id")
    positive_rate_by_label = dict(
        collect_sorted(labelled.groupBy("quality").agg(F.avg("predicted")))
    )
    assert positive_rate_by_label[1] > 0.95 and positive_rate_by_label[0] < 0.15
