from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paymart.llm import queries, sql
from paymart.llm.bit_mixer import (
    END,
    CONTEXT_ORDERS,
    START,
    Mixer,
    OrderCounts,
    extract_ngrams,
)
from paymart.llm.context_mixing import fit_byte_model, score_bytes
from paymart.llm.unigrams import fit_unigrams, score_unigrams
from tests.llm.corpus import table, add_conflicting_columns, words
from tests.rows import collect_sorted
from tests.sql_check import assert_same_rows, run_sql


def text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count, vocabulary=300))


def count_ngrams(texts: list[str | None]) -> list[OrderCounts]:
    ngrams, occurrences = np.unique(
        extract_ngrams(pa.array(texts))[0], return_counts=True
    )
    return [OrderCounts(order, ngrams, occurrences) for order in CONTEXT_ORDERS]


@pytest.fixture(scope="module")
def mixers() -> tuple[Mixer, Mixer]:
    """Return an untrained and a trained mixer that share the same n-gram counts."""
    ngrams, occurrences = np.unique(
        extract_ngrams(pa.array([text(1, 20_000)]))[0], return_counts=True
    )
    counts = count_ngrams([text(1, 20_000)])
    trained = Mixer(counts)
    for batch in np.array_split(np.random.default_rng(0).permutation(len(ngrams)), 100):
        trained.learn(ngrams[batch], occurrences[batch])
    return Mixer(counts), trained


def test_ngrams_do_not_cross_document_boundaries():
    ngrams, offsets = extract_ngrams(pa.array(["abcdefg", None, "é"]))
    expected = []
    for content in (b"abcdefg", b"", "é".encode()):
        padded = bytes([START] * 5) + content + bytes([END])
        expected += [int.from_bytes(padded[i : i + 6]) for i in range(len(content) + 1)]
    assert ngrams.tolist() == expected and offsets.tolist() == [0, 8, 9, 12]


@pytest.mark.parametrize("context", [b"w12 w", b"never"])
def test_next_byte_probabilities_sum_to_one(mixers, context):
    costs = mixers[1].costs(int.from_bytes(context) << 8 | np.arange(256))
    assert np.exp2(-costs).sum() == pytest.approx(1)


def test_online_training_reduces_held_out_cross_entropy(mixers):
    ngrams = extract_ngrams(pa.array([text(2, 2000)]))[0]
    untrained_loss, trained_loss = (
        mixer.costs(ngrams).sum() / 2000 for mixer in mixers
    )
    assert np.log2(300) < trained_loss < min(untrained_loss, 1.1 * np.log2(300))


def test_edge_case_scores_match_local_mixer(spark):
    train_rows = [(1, text(1, 5000)), (None, text(2, 5000)), (3, None), (3, None)]
    model = fit_byte_model(add_conflicting_columns(table(spark, train_rows)))
    typical_text = text(3, 200)
    rows = [
        (None, typical_text),
        (1, None),
        (2, ""),
        (3, typical_text),
        (3, typical_text),
        (4, typical_text[::-1]),
    ]
    scored = score_bytes(
        add_conflicting_columns(table(spark, [*rows, (5, text(4, 250_000))])), model
    )
    *actual, (_, _, long_doc_bpb) = collect_sorted(
        scored, "doc_id", "bits", "bits_per_byte"
    )
    mixer = Mixer(
        count_ngrams([content for _, content in train_rows]), model.parameters
    )
    expected = [
        mixer.costs(extract_ngrams(pa.array([row[1] or ""]))[0]).sum() for row in rows
    ]
    assert [bits for _, bits, _ in actual] == pytest.approx(expected)
    assert (
        long_doc_bpb == pytest.approx(actual[0][2], rel=0.1)
        and actual[-1][2] > 2 * long_doc_bpb
    )


def test_bit_counts_match_brute_force():
    train_texts = [text(1, 300)]
    train_ngrams = extract_ngrams(pa.array(train_texts))[0]
    query_ngrams = extract_ngrams(pa.array([f"{text(1, 5)} é"]))[0]
    for order, counts in zip(CONTEXT_ORDERS, count_ngrams(train_texts)):
        modulus = 256 ** (order + 1)
        expected = [
            [
                np.sum(
                    train_ngrams % modulus >> shift
                    == (ngram % modulus >> shift & ~1 | bit)
                )
                for bit in (0, 1)
            ]
            for ngram in query_ngrams
            for shift in range(7, -1, -1)
        ]
        assert counts.bit_counts(query_ngrams).T.tolist() == expected


@pytest.mark.parametrize("options", [{}, {"common_grams": 0}, {"common_grams": 1000}])
def test_high_cardinality_contexts_do_not_collide(spark, options):
    # Synthetic random characters make nearly every long context unique.
    noise = (
        np.random.default_rng(0).integers(33, 127, 150_000, np.uint8).tobytes().decode()
    )
    train_texts = [noise, text(1, 3000)]
    eval_texts = [noise[:500], noise[:500][::-1], text(2, 100)]
    model = fit_byte_model(table(spark, enumerate(train_texts)), **options)
    actual = collect_sorted(
        score_bytes(table(spark, enumerate(eval_texts)), model), "doc_id", "bits"
    )
    mixer = Mixer(count_ngrams(train_texts), model.parameters)
    expected = [
        mixer.costs(extract_ngrams(pa.array([content]))[0]).sum()
        for content in eval_texts
    ]
    assert [bits for _, bits in actual] == pytest.approx(expected)


def test_handles_empty_training_data_and_empty_input(spark):
    empty_docs = table(spark, [])
    docs = table(spark, [(1, "ab")])
    model = fit_byte_model(empty_docs)
    unigrams = fit_unigrams(empty_docs)
    assert score_bytes(docs, model).first().bits == pytest.approx(24)
    assert collect_sorted(score_unigrams(docs, unigrams)) == [(1, 2, 0, 0)]
    assert (
        collect_sorted(score_unigrams(score_bytes(empty_docs, model), unigrams)) == []
    )


@pytest.mark.parametrize("common_words", [1, 100])
def test_unigram_scores_match_hand_computed_values(spark, common_words):
    long_word = "x" * 100_000
    model = fit_unigrams(
        table(spark, [(1, f" A a\tb É {long_word}"), (2, None), (2, "a")])
    )
    assert (model.tokens, model.distinct_tokens) == (9, 5)
    rows = [(None, "B é"), (1, None), (2, f"a {long_word} "), (2, f"a {long_word} ")]
    scored = score_unigrams(
        add_conflicting_columns(table(spark, rows)), model, common_words
    )
    assert collect_sorted(scored, "doc_id", "n_tokens", "n_known", "base_score") == [
        (None, 3, 2, pytest.approx(log10(2 * 1 * 4 / 15**3))),
        (1, 1, 1, pytest.approx(log10(4 / 15))),
        *[(2, 3, 3, pytest.approx(log10(4 * 2 * 4 / 15**3)))] * 2,
    ]


def test_query_matches_sql_and_compresses_held_out_text(spark, sample):
    scores = queries.language_model_scores(spark, sample)
    assert_same_rows(
        scores.drop("score", "bits_per_byte"), run_sql(sample, sql.UNIGRAM_SCORES)
    )
    median_bpb, max_score = (
        scores.where("held_out").agg(F.median("bits_per_byte"), F.max("score")).first()
    )
    assert median_bpb < 2.5 and max_score < 0
