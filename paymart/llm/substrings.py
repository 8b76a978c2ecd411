"""Substring deduplication: remove passages that already occur in an earlier document.

Each document is parsed with recompression, then three Spark passes compare fingerprints across the
corpus, from the top of the parse tree down:

1. Match high-level symbols against earlier documents to find long duplicates. This resolves most of
   each duplicated passage using only a few rows.
2. Filter the unresolved windows by anchor, a low-level symbol shared by identical windows.
   A window whose anchor occurs in no other document cannot be a duplicate.
3. Compare the few remaining candidate windows individually.

There are no false negatives. Symbols and windows are compared by 96-bit fingerprints. The texts are
shuffled once, by doc_id, and all passes reuse that shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    changes,
    factorize,
    get_parent_indices,
    pack_bytes,
    pack_lists,
    segment_sums,
    unpack_lists,
)
from paymart.llm.frames import (
    Columns,
    iter_chunks,
    map_batches,
    deduplicate_by_id,
    sanitise_text,
    get_temp_column_name,
    with_fields,
)
from paymart.llm.recompression import find_long_symbols, find_window_anchors
from paymart.llm.words import SpanHasher, Words, hash_words, split_words

_RANGES_TYPE = "array<struct<start: int, end: int>>"
# Base of the second polynomial hash, which supplies the last 32 bits of a fingerprint.
_CHECKSUM_BASE = 0xD1342543DE82EF95
_SPANS_PER_BATCH = 2**19
# Anchors only select candidate windows, so truncated hashes are enough and compress better.
_ANCHOR_HASH_MASK = np.uint64(2**64 - 2**16)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 13, long_symbol_words: int = 32
) -> DataFrame:
    """Remove from `text` the words covered by any window that also occurs in a smaller doc_id.

    A window is `window` consecutive words, matched exactly against the original input. Duplicates
    within one document are kept. `long_symbol_words` only affects how work is split between passes.

    Adds or overwrites `n_words`, `n_removed` and `removed_spans` (the removed word ranges). Other
    columns are preserved. Words are removed with their trailing whitespace and the remaining text
    is untouched, so null, empty and short texts are unchanged. Rows with a null doc_id are dropped.
    The input is deduplicated by doc_id, keeping the row with the greatest text.
    """
    docs = deduplicate_by_id(docs, "doc_id", preferring=F.col("text"))
    texts = docs.select(sanitise_text().alias("text"), "doc_id")
    null_windows = F.lit(None).cast("array<long>").alias("windows")

    extract_symbols = partial(
        _extract_symbol_spans, least_words=max(window, long_symbol_words)
    )
    long_matches = _find_shared_windows(
        texts.select("*", null_windows), extract_symbols, window, later_only=True
    )
    candidates = _find_shared_windows(
        texts.join(long_matches, "doc_id", "left"),
        _extract_anchor_spans,
        window,
        later_only=False,
    )
    window_matches = _find_shared_windows(
        texts.join(candidates, "doc_id"), _extract_window_spans, window, later_only=True
    )

    windows_col = get_temp_column_name(docs)
    duplicates = long_matches.union(window_matches).groupBy("doc_id")
    duplicates = duplicates.agg(F.flatten(F.collect_list("windows")).alias(windows_col))
    output_schema = (
        f"text string, n_words long, n_removed long, removed_spans {_RANGES_TYPE}"
    )
    inputs = [sanitise_text(), F.col("text").isNull(), F.col(windows_col)]
    joined = docs.join(duplicates, "doc_id", "left")
    return with_fields(
        joined, partial(_remove_windows, window=window), inputs, output_schema
    ).drop(windows_col)


class _Spans(NamedTuple):
    """Ranges [`start`, `end`) of window start positions, fingerprinted by `name` and `check`."""

    name: np.ndarray
    check: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc_id: np.ndarray | None = None

    def in_documents(self, words: Words, doc_ids: pa.Array) -> Self:
        """Convert chunk positions to document-relative positions and attach each span's doc_id."""
        doc_indices = np.searchsorted(words.bounds, self.start, "right") - 1
        start = self.start - words.bounds[doc_indices]
        end = self.end - words.bounds[doc_indices]
        return self._replace(
            start=start, end=end, doc_id=doc_ids.to_numpy()[doc_indices]
        )


# Extracts fingerprinted spans from a chunk's words, the previous pass's mask and the window size.
_SpanExtractor = Callable[[Words, np.ndarray, int], _Spans]


def _extract_symbol_spans(
    words: Words, _: np.ndarray, window: int, least_words: int
) -> _Spans:
    hashes = hash_words(words)
    fingerprints, starts, ends = find_long_symbols(hashes, words.bounds, least_words)
    return _Spans(
        fingerprints,
        SpanHasher(hashes, _CHECKSUM_BASE)(starts, ends),
        starts,
        ends - window + 1,
    )


def _extract_anchor_spans(words: Words, settled: np.ndarray, window: int) -> _Spans:
    hashes = hash_words(words)
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    positions = np.flatnonzero(
        ~settled & (np.arange(len(hashes)) + window <= text_ends)
    )
    starts, ends = (
        offsets[positions]
        for offsets in find_window_anchors(hashes, words.bounds, window)
    )
    after_gap = changes(positions - np.arange(len(positions)))
    run_starts = np.flatnonzero(changes(starts) | changes(ends) | after_gap)
    fingerprints = (
        SpanHasher(hashes)(starts[run_starts], ends[run_starts]) & _ANCHOR_HASH_MASK
    )
    run_lengths = np.diff(run_starts, append=len(positions))
    return _Spans(
        fingerprints,
        np.zeros_like(fingerprints),
        positions[run_starts],
        positions[run_starts] + run_lengths,
    )


def _extract_window_spans(words: Words, suspect: np.ndarray, window: int) -> _Spans:
    hashes = hash_words(words)
    starts = np.flatnonzero(suspect)
    fingerprints = SpanHasher(hashes)(starts, starts + window)
    checksums = SpanHasher(hashes, _CHECKSUM_BASE)(starts, starts + window)
    return _Spans(fingerprints, checksums, starts, starts + 1)


def _find_shared_windows(
    texts: DataFrame, extract_spans: _SpanExtractor, window: int, later_only: bool
) -> DataFrame:
    """Return each doc_id's `windows` matching another document (an earlier one if `later_only`)."""

    def iter_spans(batches: Iterator[Columns]) -> Iterator[_Spans]:
        for chunk, doc_ids, windows in iter_chunks(batches):
            words = split_words(chunk)
            yield extract_spans(
                words, _mark_covered_words(words, windows), window
            ).in_documents(words, doc_ids)

    # Row order determines which spans are combined, so sort to keep task retries deterministic.
    spans = map_batches(
        texts.sortWithinPartitions("doc_id").select("text", "doc_id", "windows"),
        lambda batches: (
            _combine_spans(batch, later_only)
            for batch in _batch_spans(iter_spans(batches))
        ),
        "known boolean, check int, name long, span long, doc_id long",
    )
    by_fingerprint = Window.partitionBy("name", "check")
    doc_id = F.col("doc_id")
    is_shared = F.col("known") | (F.min(doc_id).over(by_fingerprint) < doc_id)
    if not later_only:
        is_shared |= F.max(doc_id).over(by_fingerprint) > doc_id
    return (
        spans.withColumn("found", is_shared)
        .where("found")
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("windows"))
    )


def _batch_spans(chunks: Iterable[_Spans]) -> Iterator[_Spans]:
    """Concatenate spans from multiple chunks to make the map-side combine more effective."""
    buffer: list[_Spans] = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(spans.name) for spans in buffer) >= _SPANS_PER_BATCH:
            yield _Spans(*map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield _Spans(*map(np.concatenate, zip(*buffer)))


def _combine_spans(spans: _Spans, later_only: bool) -> Columns:
    """Combine spans map-side so that frequent fingerprints do not skew the shuffle.

    For each fingerprint, only the earliest document in the batch keeps it as the shuffle key. Spans
    from later documents are flagged as `known` matches and keyed by doc_id with a null checksum.
    """
    unique_keys, group_ids = factorize(spans.name ^ spans.check)
    min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, spans.doc_id)
    is_later = spans.doc_id > min_doc_ids[group_ids]
    is_match = (
        is_later
        if later_only
        else np.bincount(group_ids[is_later], minlength=len(unique_keys))[group_ids] > 0
    )
    shuffle_keys = np.where(is_later, spans.doc_id, spans.name.view(np.int64))
    # Merge contiguous duplicate spans within the same document.
    extends_previous = is_later & np.roll(is_later, 1) & ~changes(spans.doc_id)
    extends_previous &= spans.start == np.roll(spans.end, 1)
    first = np.flatnonzero(~extends_previous)
    last = np.flatnonzero(~np.roll(extends_previous, -1))
    checksums = pa.array(spans.check[first].astype(np.int32), mask=is_later[first])
    packed = _pack_ranges(spans.start[first], spans.end[last])
    return is_match[first], checksums, shuffle_keys[first], packed, spans.doc_id[first]


def _pack_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each range into one integer: length in the high 32 bits, start in the low 32 bits."""
    return (ends - starts) << 32 | starts


def _mark_covered_words(words: Words, windows: pa.Array, reach: int = 0) -> np.ndarray:
    """Return a mask of the words covered by their text's ranges, each extended by `reach` words."""
    packed, offsets = unpack_lists(windows)
    lengths, starts = np.divmod(packed.to_numpy(), 2**32)
    starts += words.bounds[get_parent_indices(offsets)]
    return _ranges_to_mask(starts, starts + lengths + reach, len(words.starts))


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return deltas[:-1].cumsum(dtype=np.int32) > 0


def _remove_windows(
    texts: pa.Array, is_null: pa.Array, windows: pa.Array, window: int
) -> Columns:
    words = split_words(texts)
    is_removed = _mark_covered_words(words, windows, reach=window - 1)
    doc_indices = get_parent_indices(words.bounds)
    run_bounds = np.flatnonzero(
        np.append(changes(is_removed) | changes(doc_indices), True)
    )
    starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    doc_indices = doc_indices[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.byte_bounds[doc_indices + 1])
    keep_mask = ~_ranges_to_mask(words.starts[starts], byte_ends, len(words.data))
    cleaned_texts = pack_bytes(
        words.data[keep_mask],
        np.append(0, segment_sums(keep_mask, words.byte_bounds).cumsum()),
    )
    row_indices = pa.array(
        np.arange(len(texts)), mask=is_null.to_numpy(zero_copy_only=False)
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[doc_indices], ends - words.bounds[doc_indices]],
        ["start", "end"],
    )
    spans = pack_lists(spans, np.searchsorted(doc_indices, np.arange(len(texts) + 1)))
    return (
        cleaned_texts.take(row_indices),
        np.diff(words.bounds),
        segment_sums(is_removed, words.bounds),
        spans,
    )
