"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram vector is the element-wise product
of its letter vectors, each rotated by its position (binding). A text vector is the sum of its
n-gram vectors (bundling), and a language prototype is the sum of its text vectors. Each text is
assigned the language of the nearest prototype by cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    factorize,
    get_parent_indices,
    segment_sums,
)
from paymart.llm.frames import (
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    sum_vectors,
    sanitise_text,
    with_fields,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_CHUNK_BYTES = 2**19
_NGRAMS_PER_BLOCK = 4096
# Texts are binned into length bands by distinct n-gram count, with two bands per doubling.
_BANDS, _SCORE_STEPS = 64, 200
_MIN_EXAMPLES = 20
# An outlier scores below this fraction of the median and this many standard deviations below it.
_OUTLIER_SHARE, _OUTLIER_DEVIATIONS = 0.5, 4


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector for each language, in the order of `languages`."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    gram_size: int


def fit_profiles(
    docs: DataFrame, dimensions: int = 1024, gram_size: int = 3
) -> LanguageProfiles:
    """Fit one prototype per `lang` by summing the vectors of its `text` values.

    Rows with a null `lang` or no letters are ignored; duplicate rows count each time. Each task
    emits one vector per language. Sums are integers, so the result is independent of partitioning.
    """

    def sum_by_language(batches: Iterator[Columns]) -> Iterator[Columns]:
        totals: dict[str, np.ndarray] = {}
        for texts, labels in iter_chunks(batches, _CHUNK_BYTES):
            labels = labels.dictionary_encode()
            one_hot = (
                labels.indices.to_numpy() == np.arange(len(labels.dictionary))[:, None]
            )
            for weights, vectors in _iter_ngram_blocks(
                *_to_code_points(texts), gram_size, dimensions
            ):
                partial_sums = (one_hot @ weights).astype(np.float64) @ vectors
                for language, vector in zip(
                    labels.dictionary.to_pylist(), partial_sums
                ):
                    totals[language] = totals.get(language, 0) + vector
        yield list(totals), [total.tobytes() for total in totals.values()]

    labelled_docs = docs.select(sanitise_text(), F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    totals = sum_vectors(
        map_batches(labelled_docs, sum_by_language, "lang string, vector binary")
    )
    languages = tuple(
        sorted(language for language, total in totals.items() if total.any())
    )
    prototypes = np.array([totals[language] for language in languages]).reshape(
        -1, dimensions
    )
    return LanguageProfiles(languages, prototypes, gram_size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `lang_score`, the cosine similarity to its prototype, clipped to [0, 1].

    Reads only `text`, untruncated and row by row, so duplicate rows and null ids are preserved.
    Texts that are null or have no letters get `und` with score 0, as do all texts if `profiles` is
    empty. Ties go to the language that sorts first. Existing output columns are replaced.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> Columns:
        if not profiles.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        nearest, scores, _ = _find_nearest_language(texts, profiles)
        return labels[nearest], scores

    schema = "lang_pred string, lang_score double"
    return with_fields(docs, predict, [sanitise_text()], schema, _CHUNK_BYTES)


def fit_thresholds(docs: DataFrame, profiles: LanguageProfiles) -> np.ndarray:
    """Fit the score threshold a text must exceed for each language and length band.

    Scores increase with length, so each threshold is fitted on all labelled rows with that
    predicted language and length band. Sparse bands are pooled with shorter ones, falling back to
    a scaled-down threshold from a longer band; both err towards keeping a text. `profiles` must
    contain at least one language.
    """

    def assign_bins(texts: pa.Array) -> Columns:
        nearest, scores, bands = _find_nearest_language(texts, profiles)
        return nearest, bands, (scores * _SCORE_STEPS).astype(np.int64)

    labelled_docs = docs.where(F.col("lang").isNotNull()).select(sanitise_text())
    bins = map_chunks(
        labelled_docs, assign_bins, "nearest long, band long, step long", _CHUNK_BYTES
    )
    histograms = np.zeros((len(profiles.languages), _BANDS, _SCORE_STEPS + 1), np.int64)
    for *bin_idx, count in (
        bins.where("nearest >= 0").groupBy(bins.columns).count().collect()
    ):
        histograms[*bin_idx] = count
    return np.array(
        [
            [_compute_threshold(counts, band) for band in range(_BANDS)]
            for counts in histograms
        ]
    )


def flag_known_language(
    docs: DataFrame, profiles: LanguageProfiles, thresholds: np.ndarray
) -> DataFrame:
    """Add or replace `lang_known`: true if `text` has a letter and exceeds its band's threshold."""

    def check_thresholds(texts: pa.Array) -> Columns:
        nearest, scores, bands = _find_nearest_language(texts, profiles)
        return [(nearest >= 0) & (scores > thresholds[nearest, bands])]

    return with_fields(
        docs, check_thresholds, [sanitise_text()], "lang_known boolean", _CHUNK_BYTES
    )


def _compute_threshold(histograms: np.ndarray, band: int) -> float:
    pooled = np.cumsum(histograms[band::-1], axis=0)
    cumulative_counts = np.cumsum(
        pooled[min(np.searchsorted(pooled.sum(axis=1), _MIN_EXAMPLES), band)]
    )
    if not cumulative_counts[-1]:
        # Cosine similarity grows roughly as the square root of the n-gram count, or more slowly.
        longer_bands = np.flatnonzero(histograms.any(axis=1))[:1]
        return sum(
            _compute_threshold(histograms, other) * 2 ** ((band - other) / 4)
            for other in longer_bands
        )
    # Estimate the standard deviation above the median so mislabelled texts do not inflate it.
    median, p84 = (
        np.searchsorted(
            cumulative_counts, cumulative_counts[-1] * np.array([0.5, 0.84])
        )
        / _SCORE_STEPS
    )
    return max(
        min(_OUTLIER_SHARE * median, median - _OUTLIER_DEVIATIONS * (p84 - median)), 0
    )


def _find_nearest_language(texts: pa.Array, profiles: LanguageProfiles) -> Columns:
    """Return each text's nearest language index (-1 if no letters), similarity and length band."""
    (letters, offsets), dimensions = (
        _to_code_points(texts),
        profiles.prototypes.shape[1],
    )
    unit_prototypes = profiles.prototypes / np.linalg.norm(
        profiles.prototypes, axis=1, keepdims=True
    )
    text_vectors = np.zeros((len(texts), dimensions))
    ngram_counts = np.zeros(len(texts))
    for weights, vectors in _iter_ngram_blocks(
        letters, offsets, profiles.gram_size, dimensions
    ):
        text_vectors += weights @ vectors
        ngram_counts += np.count_nonzero(weights, axis=1)
    similarities = (
        text_vectors
        @ unit_prototypes.T
        / np.linalg.norm(text_vectors, axis=1, keepdims=True).clip(1)
    )
    nearest = np.where(np.diff(offsets) > 1, similarities.argmax(axis=1), -1)
    return (
        nearest,
        similarities.max(axis=1).clip(0, 1),
        (2 * np.log2(ngram_counts.clip(1))).astype(np.int64),
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased letter code points, with one space around each word, and text offsets."""
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    translation_table = np.zeros(code_points.max() + 1, np.uint32)
    translation_table[code_points] = _SPACE
    for character in filter(str.isalpha, map(chr, np.flatnonzero(translation_table))):
        translation_table[ord(character)] = ord(character.lower()[0])
    letters = translation_table[code_points]
    keep_mask = letters != _SPACE
    keep_mask[1:] |= letters[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return letters[keep_mask], sizes_to_offsets(segment_sums(keep_mask, offsets))


def _iter_ngram_blocks(
    letters: np.ndarray, offsets: np.ndarray, gram_size: int, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-text weights and the vectors for each block of distinct n-grams.

    The weight is the square root of the count, rounded up, so a repeated word cannot dominate
    the text vector.
    """
    num_texts = len(offsets) - 1
    text_indices = get_parent_indices(offsets)
    num_windows = max(len(letters) - gram_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for pos in range(gram_size):
        hashes = hashes * GOLDEN_RATIO_64 + letters[pos : pos + num_windows]
    starts = np.flatnonzero(text_indices[:num_windows] == text_indices[gram_size - 1 :])
    unique_hashes, ngram_ids = factorize(hashes[starts])
    ngram_starts = np.empty(len(unique_hashes), np.int64)
    ngram_starts[ngram_ids] = starts
    flat_indices = ngram_ids.astype(np.int64) * num_texts + text_indices[starts]
    for first_id in range(0, len(unique_hashes), _NGRAMS_PER_BLOCK):
        block = ngram_starts[first_id : first_id + _NGRAMS_PER_BLOCK]
        local_indices = (
            flat_indices[(ngram_ids >= first_id) & (ngram_ids < first_id + len(block))]
            - first_id * num_texts
        )
        counts = np.bincount(local_indices, minlength=len(block) * num_texts).astype(
            np.float32
        )
        ngrams = letters[block[:, None] + np.arange(gram_size)]
        yield np.ceil(np.sqrt(counts)).reshape(-1, num_texts).T, _encode_ngrams(
            ngrams, dimensions
        )


def _encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each n-gram as the product of its letter vectors, each rotated by its position."""
    alphabet, letter_ids = factorize(ngrams.ravel())
    random_words = mix64(
        mix64(alphabet)[:, None] + np.arange(-(-dimensions // 64), dtype=np.uint64)
    )
    bits = np.unpackbits(random_words.view(np.uint8), axis=1, count=dimensions)
    letter_vectors = 1 - 2 * bits.view(np.int8)
    vectors = np.ones((len(ngrams), dimensions), np.int8)
    for pos, ids_at_pos in enumerate(letter_ids.reshape(ngrams.shape).T):
        vectors *= np.roll(letter_vectors, pos, axis=1)[ids_at_pos]
    return vectors.astype(np.float32)
