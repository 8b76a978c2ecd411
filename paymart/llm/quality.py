"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line's label depends on its own features, those of the previous and next lines, and the
adjacent labels through the CRF transitions. The document score is the length-weighted mean of its
lines' probabilities of being good.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    factorize,
    get_parent_indices,
    pack_lists,
    pack_rows,
    segment_sums,
    unpack_lists,
    unpack_rows,
)
from paymart.llm.crf import ChainModel, fit_chain_model, forward_backward
from paymart.llm.frames import Columns, map_chunks, sanitise_text, with_fields
from paymart.llm.words import hash_words, split_words
from paymart.operators.joins import broadcast_if_few_rows

# ASCII character classes. Remaining ASCII symbols and non-ASCII bytes form two more classes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".,;:'\"()-",
    "!?",
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = np.argmax(
    [
        [*(chr(byte) in char_class for char_class in _CHAR_CLASSES), byte < 128, True]
        for byte in range(256)
    ],
    axis=1,
)
_FEATURE_COUNT = _CHAR_CLASS_COUNT + 10
_DOCS_PER_CHAIN = 2
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF, with the means and standard deviations used to scale its features."""

    chain: ChainModel
    means: np.ndarray
    spreads: np.ndarray


class LineFeatures(NamedTuple):
    """Per-line feature vectors and byte sizes, with the line offsets of each text."""

    features: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 10_000,
    max_lines: int = 150_000,
    penalty: float = 3.0,
    iterations: int = 80,
) -> QualityModel:
    """Fit the model on document `text`, joined on doc_id to `quality` labels of 0 or 1.

    Training uses the first `max_docs` labelled documents in hash order, capped at `max_lines` lines
    in total. Each line inherits its document's label. A few documents are concatenated into each
    training sequence so that the model also sees transitions between good and bad text.

    Null ids and labels are ignored, conflicting labels resolve to bad, and duplicate rows count
    once. Without training data, the model scores every text 0.5.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs)
    )
    texts = docs.select(sanitise_text().alias("text"), "doc_id")
    texts = texts.join(broadcast_if_few_rows(sample, max_docs), "doc_id")

    def build_training_rows(
        chunk: pa.Array, doc_hashes: pa.Array, doc_labels: pa.Array
    ) -> Columns:
        lines = extract_line_features(chunk)
        text_idx = get_parent_indices(lines.bounds)
        line_numbers = np.arange(len(text_idx)) - lines.bounds[text_idx]
        return (
            doc_hashes.take(text_idx),
            line_numbers,
            doc_labels.take(text_idx),
            pack_rows(lines.features),
        )

    texts = texts.select(
        "text", F.xxhash64("doc_id", "text").alias("turn"), "label"
    ).distinct()
    schema = "turn long, line long, label long, features binary"
    lines = map_chunks(texts, build_training_rows, schema, _CHUNK_BYTES)
    lines = lines.orderBy("turn", "line").limit(max_lines).toArrow()
    if not lines.num_rows:
        untrained = ChainModel(np.zeros(3 * _FEATURE_COUNT + 1), np.zeros((2, 2)))
        return QualityModel(
            untrained, np.zeros(_FEATURE_COUNT), np.ones(_FEATURE_COUNT)
        )

    features = unpack_rows(lines["features"].combine_chunks(), np.float32).astype(
        np.float64
    )
    means = features.mean(axis=0)
    stds = features.std(axis=0).clip(0.05)
    doc_starts = np.flatnonzero(changes(lines["turn"].to_numpy()))
    # Vary the sequence length so that some hold a single document, as all do at inference time.
    is_sequence_start = (
        mix64(np.arange(len(doc_starts))) % np.uint64(_DOCS_PER_CHAIN) == 0
    )
    offsets = np.unique([0, *doc_starts[is_sequence_start], len(features)])
    inputs = np.hstack([*_iter_context_features((features - means) / stds, offsets)])
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    crf = fit_chain_model(
        inputs, lines["label"].to_numpy(), offsets, penalty, iterations
    )
    return QualityModel(crf, means, stds)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `quality_score`, from 0 to 1, and `line_scores`, each line's probability of being good.

    Each row is scored on its full `text` alone, so duplicate rows and null ids are preserved. Null
    or empty text is scored as one empty line. Existing columns with these names are overwritten.
    """

    def score_texts(texts: pa.Array) -> Columns:
        lines = extract_line_features(texts)
        context_features = _iter_context_features(
            (lines.features - model.means) / model.spreads, lines.bounds
        )
        weights = model.chain.weights[:-1].reshape(3, -1)
        bias = model.chain.weights[-1]
        emissions = bias + sum(map(np.matmul, context_features, weights))
        line_probs = forward_backward(
            emissions, model.chain.transitions, lines.bounds
        ).marginals
        doc_scores = segment_sums(
            line_probs * lines.sizes, lines.bounds
        ) / segment_sums(lines.sizes, lines.bounds)
        return doc_scores.clip(0, 1), pack_lists(
            line_probs.astype(np.float32), lines.bounds
        )

    schema = "quality_score double, line_scores array<float>"
    return with_fields(docs, score_texts, [sanitise_text()], schema, _CHUNK_BYTES)


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract character-class, word-shape and repetition features for each line."""
    lines, offsets = unpack_lists(pc.split_pattern(texts, "\n"))
    words = split_words(lines)
    sizes = np.diff(words.byte_bounds) + 1
    word_counts = np.diff(words.bounds)
    char_classes = _BYTE_TO_CHAR_CLASS[words.data]
    bin_idx = get_parent_indices(words.byte_bounds) * _CHAR_CLASS_COUNT + char_classes
    class_counts = np.bincount(
        bin_idx, minlength=len(lines) * _CHAR_CLASS_COUNT
    ).reshape(len(lines), -1)

    def average_per_line(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, words.bounds) / word_counts.clip(1)

    hashes = hash_words(words)
    line_idx = get_parent_indices(words.bounds)
    line_to_text = get_parent_indices(offsets)
    text_idx = line_to_text[line_idx]
    word_lengths = words.ends - words.starts
    trigrams = (
        np.roll(hashes, 2) * GOLDEN_RATIO_64 + np.roll(hashes, 1)
    ) * GOLDEN_RATIO_64 + hashes
    # The first two words of a text do not complete a trigram, so give them unique placeholders.
    leading_idx = np.flatnonzero(
        np.arange(len(text_idx)) < words.bounds[offsets[text_idx]] + 2
    )
    trigrams[leading_idx] = leading_idx
    features = [
        *np.sqrt(class_counts.T / sizes),
        np.log(sizes),
        np.log1p(average_per_line(word_lengths)),
        1 / np.sqrt(segment_sums(word_counts, offsets) + 1)[line_to_text],
        word_counts == 0,
        average_per_line(word_lengths <= 3),
        average_per_line(char_classes[words.starts] == _BYTE_TO_CHAR_CLASS[ord("A")]),
        average_per_line(words.data[words.ends - 1] == ord(".")),
        average_per_line(~changes(hashes + mix64(line_idx))),
        average_per_line(_flag_duplicates(hashes + mix64(line_idx))),
        average_per_line(_flag_duplicates(trigrams + mix64(text_idx))),
    ]
    return LineFeatures(np.array(features, np.float32).T, sizes, offsets)


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    return ~changes(np.maximum.accumulate(factorize(values)[1]))


def _iter_context_features(
    features: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield current, previous and next line features, using the current line at sequence edges."""
    yield features
    for step, boundary_idx in ((-1, offsets[:-1]), (1, offsets[1:] - 1)):
        neighbour_idx = np.arange(len(features)) + step
        neighbour_idx[boundary_idx] = boundary_idx
        yield features[neighbour_idx]
