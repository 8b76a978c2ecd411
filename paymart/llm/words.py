"""Tokenize chunks of text into words, and hash words and word sequences."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paymart.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    unpack_bytes,
)

# Lookup table of word bytes: everything except ASCII whitespace (0x20 and 0x09 to 0x0D).
NOT_SPACE = np.array([byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)])
# Like NOT_SPACE, but all ASCII punctuation and control characters are also separators.
NOT_PUNCTUATION = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenized texts. Word i is `data[starts[i]:ends[i]]`; text t has words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Split each text into maximal runs of word bytes."""
    data, byte_bounds = unpack_bytes(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[byte_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds))


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash over all bytes of each word, deterministic across tasks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[starts] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(blocks) + remaining_bytes.view(np.uint64))

    lengths = words.ends - words.starts
    hashes = hash_blocks(words.starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(
        words.starts[word_indices] + block_offsets,
        lengths[word_indices] - block_offsets,
    )
    hashes[long_word_indices] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


class SpanHasher:
    """A polynomial rolling hash that fingerprints any span of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray, base: int = int(GOLDEN_RATIO_64)):
        count = len(hashes)
        self._prefixes = np.zeros(count + 1, np.uint64)
        np.cumsum(
            hashes * np.full(count, base, np.uint64).cumprod(), out=self._prefixes[1:]
        )
        self._inverses = np.full(count + 1, pow(base, -1, 2**64), np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._inverses[starts]
        )
