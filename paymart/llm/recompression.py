"""Recompression (Jeż, 2015): locally consistent parsing of word sequences.

Each round first replaces every run of a symbol with a new symbol (block compression). It then
partitions the alphabet into left and right symbols and replaces each adjacent left-right pair with
a new symbol (pair compression). A symbol is identified by a fingerprint of what it replaces, and
one bit of that fingerprint determines its side, so all tasks agree without a shared dictionary.
Each step reads only adjacent symbols, so identical passages get identical parses except for a few
symbols at their boundaries.
"""

from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np

from paymart.llm.arrays import GOLDEN_RATIO_64, changes, mix64

# Anchors come from the block and pair compression steps of the second round. Their contexts are
# long enough to be rare, and short enough for several to fit into a window.
_ANCHOR_STEPS = 2, 4
_MIN_CONTEXT = 6


class Level(NamedTuple):
    """The symbols after one compression step. Symbol i spans words `bounds[i]` to `bounds[i + 1]`.

    `names` holds the fingerprints and `is_new` marks symbols created by this step. `reads_from` and
    `reads_to` index the first and last symbol of the previous level that each symbol depends on.
    They are 1-based, so 0 is the position before the start.
    """

    names: np.ndarray
    bounds: np.ndarray
    is_new: np.ndarray
    reads_from: np.ndarray
    reads_to: np.ndarray


def iter_levels(word_hashes: np.ndarray, text_offsets: np.ndarray) -> Iterator[Level]:
    """Yield levels indefinitely, alternating block and pair compression over the word hashes."""
    is_text_start = np.zeros(len(word_hashes) + 1, bool)
    is_text_start[text_offsets] = True
    symbols = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    is_text_start = is_text_start[:-1]
    for round_number in count(1):
        boundaries = np.flatnonzero(np.append(changes(symbols) | is_text_start, True))
        first = boundaries[:-1]
        run_lengths = np.diff(boundaries)
        symbols = mix64(
            symbols[first] + (run_lengths + (round_number << 32)).view(np.uint64)
        )
        offsets = offsets[boundaries]
        is_text_start = is_text_start[first]
        yield Level(symbols, offsets, run_lengths > 1, first, boundaries[1:] + 1)

        is_right = symbols.view(np.int64) < 0
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = is_right[:-1] | ~is_right[1:] | is_text_start[1:]
        boundaries = np.flatnonzero(is_boundary)
        first, last = boundaries[:-1], boundaries[1:] - 1
        reads_from = first + 1 - is_right[first]
        symbols = symbols[first] * (GOLDEN_RATIO_64 + np.uint64(1)) + symbols[last]
        offsets = offsets[boundaries]
        is_text_start = is_text_start[first]
        yield Level(symbols, offsets, last > first, reads_from, reads_from + 1)


def find_long_symbols(
    word_hashes: np.ndarray, text_offsets: np.ndarray, least_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (fingerprints, starts, ends) of symbols at any level with >= `least_words` words."""
    matches = []
    non_empty_text_count = np.count_nonzero(np.diff(text_offsets))
    for level in iter_levels(word_hashes, text_offsets):
        match_idx = np.flatnonzero(
            level.is_new & (np.diff(level.bounds) >= least_words)
        )
        matches.append(
            (
                level.names[match_idx],
                level.bounds[match_idx],
                level.bounds[match_idx + 1],
            )
        )
        if len(level.names) == non_empty_text_count:
            break
    fingerprints, starts, ends = map(np.concatenate, zip(*matches))
    return fingerprints, starts, ends


def find_window_anchors(
    word_hashes: np.ndarray, text_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the anchor context for the window at each word.

    A symbol's context is the span of words read to produce it, so any text containing that span has
    the same symbol there. A window's anchor is the minimum, by (context length, fingerprint,
    position), of the symbols whose context lies inside it. Identical windows therefore have
    identical anchors, and adjacent windows usually share one. If no symbol qualifies, the whole
    window is used as the anchor.
    """
    positions = np.arange(len(word_hashes))
    starts = positions
    ends = positions + 1
    candidates = [positions[:0]]
    for step, level in enumerate(
        islice(iter_levels(word_hashes, text_offsets), _ANCHOR_STEPS[1])
    ):
        starts = np.concatenate([[-1], starts])[level.reads_from]
        ends = np.concatenate([[0], ends, [len(word_hashes) + 1]])[level.reads_to]
        if step >= _ANCHOR_STEPS[0]:
            sizes = ends - starts
            is_valid = (sizes >= _MIN_CONTEXT) & (sizes <= window) & (starts >= 0)
            fingerprint_bits = (level.names >> np.uint64(48)).view(np.int64)
            candidates.append((sizes << 48 | fingerprint_bits << 32 | starts)[is_valid])
    candidates = np.concatenate(candidates)
    sizes = candidates >> 48
    sentinel = np.iinfo(np.int64).max
    anchors = np.full(len(word_hashes) + 1, sentinel)
    for size in range(_MIN_CONTEXT, window + 1):
        anchors[:-1] = np.minimum(anchors[:-1], anchors[1:])
        exact_fits = candidates[sizes == size]
        np.minimum.at(anchors, exact_fits & 0xFFFFFFFF, exact_fits)
    anchors = np.where(anchors[:-1] == sentinel, window << 48 | positions, anchors[:-1])
    starts = anchors & 0xFFFFFFFF
    return starts, starts + (anchors >> 48)
