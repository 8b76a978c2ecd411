"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact similarity checks.

Similarity is the probability Jaccard index (Moulton and Jiang, 2018), which weights shingles by
frequency and reduces to the standard Jaccard index when no shingle repeats. It equals the
probability that two signatures collide in any given slot.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paymart.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    changes,
    mix64,
    factorize,
    get_parent_indices,
    concat_ranges,
    segment_sums,
)
from paymart.llm.words import SpanHasher, hash_words, split_words

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HALF_WORD_BITS = np.uint64(32)


class Shingles(NamedTuple):
    """The distinct shingles of each text, sorted by hash, with their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def extract_shingles(texts: pa.Array, size: int) -> Shingles:
    """Extract ASCII-lowercased `size`-word shingles. A shorter non-empty text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, size), shingle_counts)
    hashes = SpanHasher(hash_words(words))(starts, ends)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_run_start = np.append(changes(hashes), True)
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Compute a signature per text, storing 16 hash bits of the earliest shingle in each slot.

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned
    to a random slot. A shingle is pruned once its arrival time exceeds the largest slot minimum of
    its text, since it can no longer update any slot. In long texts, nearly all shingles are pruned
    after one arrival.
    """
    text_count = len(shingles.bounds) - 1
    # An arrival packs its time (a positive float) into the high 32 bits and part of the shingle
    # hash into the low 32 bits.
    min_arrivals = np.full((text_count, num_slots), np.iinfo(np.uint64).max)
    hashes = shingles.hashes
    text_idx = get_parent_indices(shingles.bounds)
    rates = shingles.weights.astype(np.float32)
    elapsed = np.zeros(len(hashes), np.float32)
    draw_count = 0
    while len(hashes):
        draw_idx = np.arange(
            draw_count, draw_count + 1 + draw_count // 2, dtype=np.uint64
        )[:, None]
        random_bits = mix64(hashes + draw_idx * GOLDEN_RATIO_64)
        uniform = (
            (random_bits >> np.uint64(41)).astype(np.float32) + 0.5
        ) / np.float32(2**23)
        times = elapsed - np.log(uniform).cumsum(axis=0)
        arrivals = (times / rates).view(np.uint32).astype(
            np.uint64
        ) << _HALF_WORD_BITS | hashes & _LOW_32_MASK
        slot_idx = (
            (random_bits & _LOW_32_MASK) * np.uint64(num_slots) >> _HALF_WORD_BITS
        ).view(np.int64)
        np.minimum.at(
            min_arrivals.reshape(-1),
            (text_idx * num_slots + slot_idx).ravel(),
            arrivals.ravel(),
        )
        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[text_idx])
        hashes = hashes[active]
        text_idx = text_idx[active]
        rates = rates[active]
        elapsed = times[-1][active]
        draw_count += len(draw_idx)
    return min_arrivals.astype(np.uint16)


class ShingleComparator:
    """Exact similarity checks between texts in the same chunk."""

    def __init__(self, shingles: Shingles):
        distinct, self._numbers = factorize(shingles.hashes)
        self._weights = shingles.weights.astype(np.int32)
        self._bounds = shingles.bounds
        self._totals = segment_sums(self._weights, self._bounds)
        self._own_weight = np.zeros(len(distinct), np.int32)

    def similar(
        self, text_idx: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of `candidates` whose similarity to text `text_idx` meets `threshold`."""
        text_slice = slice(self._bounds[text_idx], self._bounds[text_idx + 1])
        sizes = self._bounds[candidates + 1] - self._bounds[candidates]
        positions = concat_ranges(self._bounds[candidates], sizes)
        offsets = sizes_to_offsets(sizes)
        self._own_weight[self._numbers[text_slice]] = self._weights[text_slice]
        text_weights = self._own_weight[self._numbers[positions]]
        candidate_weights = self._weights[positions]
        self._own_weight[self._numbers[text_slice]] = 0
        # Treating all shared shingles as one gives a cheap upper bound on the similarity.
        text_overlap = segment_sums(text_weights, offsets) / self._totals[text_idx]
        candidate_overlap = (
            segment_sums(candidate_weights * (text_weights > 0), offsets)
            / self._totals[candidates]
        )
        overlap_product = text_overlap * candidate_overlap
        min_similarity = threshold - 1e-12
        is_similar = (overlap_product > 0) & (
            overlap_product
            >= min_similarity * (text_overlap + candidate_overlap - overlap_product)
        )
        for i in np.flatnonzero(is_similar):
            shared_idx = offsets[i] + np.flatnonzero(
                text_weights[offsets[i] : offsets[i + 1]]
            )
            totals = self._totals[text_idx], self._totals[candidates[i]]
            is_similar[i] = (
                probability_jaccard(
                    text_weights[shared_idx], candidate_weights[shared_idx], *totals
                )
                >= min_similarity
            )
        return is_similar


def probability_jaccard(
    x: np.ndarray, y: np.ndarray, x_total: int, y_total: int
) -> float:
    """Compute sum_i(1 / sum_j(max(x[j] / x[i], y[j] / y[i]))) over shared i and all j.

    `x` and `y` hold the weights of the shared elements. After sorting by x / y, the second term of
    the max dominates up to i and the first after it, so cumulative sums replace the inner sum.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        (1 / ((x_total - x.cumsum()) / x + (y_total - y.sum() + y.cumsum()) / y)).sum()
    )
