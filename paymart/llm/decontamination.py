"""Detect benchmark contamination in a corpus using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the tokens selected by a fixed mask, ignoring the mask's gaps. The masks
guarantee that two windows differing in only a few tokens share a seed. Document seeds are joined
to benchmark seeds, and each hit is verified by comparing the surrounding tokens.
A benchmark item too short for such a window becomes a single seed and must match in full.

Tokens are lowercased words, split on punctuation and whitespace in any script, so typographic
quotes, dashes and non-breaking spaces do not prevent a match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import GOLDEN_RATIO_64, pack_lists
from paymart.llm.frames import Columns, iter_chunks, map_batches, sanitise_text
from paymart.llm.words import NOT_PUNCTUATION, hash_words, split_words
from paymart.operators.joins import broadcast_if_few_rows
from paymart.storage.scratch import ScratchSpace, save

# The bitmap filter uses 2**10 bits per benchmark seed, capped at 2**28 bits (32 MiB).
_SCREEN_SPARE_BITS, _SCREEN_MOST_BITS = 10, 28
_SEEDS_PER_BATCH = 2**15
# Matches non-ASCII characters other than letters, marks and numbers.
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
# Composite key of a passage: a benchmark seed and its surrounding tokens.
_PASSAGE_COLUMNS = ["seed", "mask", "around_test"]


def _get_hashed_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Match settings: an overlap is `window` aligned tokens with up to `substitutions` mismatches.

    In a mask, 1 marks a hashed token and 0 an ignored one. Raises ValueError if the masks could
    miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111011101", "1110100111", "1001111011")

    def __post_init__(self):
        alignments = [
            {shift + position for position in _get_hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(alignment.isdisjoint(mismatches) for alignment in alignments):
                raise ValueError(f"no mask avoids substitutions at {mismatches}")

    @property
    def least_equal(self) -> int:
        return self.window - self.substitutions


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping (doc_id, item_id) pair, searching the full text of both.

    `equal_tokens` is the number of matching tokens in the best window. `first_token` and
    `end_token` give the span of the overlaps in the document. Positions outside either text count
    as substitutions. An item shorter than `window - substitutions` tokens, even a single token,
    matches documents that contain its exact token sequence. Texts with no tokens never match. Rows
    with a null doc_id are dropped, and rows sharing a doc_id count as one document. All items that
    share a passage are reported, and null item_ids count as one item. Other columns are ignored.

    Each task prefilters its seeds with a bitmap of bounded size. The filter has no false negatives;
    a larger benchmark only lets more false positives reach the join.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        passages = scratch.save(
            _extract_passages(benchmark, seeds).drop("start").distinct()
        )
        windows = _find_overlapping_windows(docs, passages.rows, seeds, scratch)
        item_passages = broadcast_if_few_rows(passages.rows, passages.count)
        overlaps = (
            windows.join(item_passages, _PASSAGE_COLUMNS)
            .groupBy("doc_id", "item_id")
            .agg(
                F.max("equal_tokens").alias("equal_tokens"),
                F.min("first_token").alias("first_token"),
                F.max("end_token").alias("end_token"),
            )
        )
        return save(overlaps).rows


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return doc_id, a `contaminated` flag and the overlapping item count for each row of `docs`."""
    counts = find_overlaps(docs, benchmark, seeds).groupBy("doc_id").count()
    item_count = F.coalesce("count", F.lit(0))
    flags = (item_count > 0).alias("contaminated"), item_count.alias("n_items")
    return docs.select("doc_id").join(counts, "doc_id", "left").select("doc_id", *flags)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows whose doc_id is null or overlaps a benchmark item. Other rows are unchanged."""
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = _find_overlapping_windows(
            docs, _extract_passages(benchmark, seeds), seeds, scratch
        )
        matched_ids = save(windows.select("doc_id").distinct())
    contaminated_ids = broadcast_if_few_rows(matched_ids.rows, matched_ids.count)
    return docs.dropna(subset="doc_id").join(contaminated_ids, "doc_id", "left_anti")


def flag_leaked_items(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return a `leaked` flag and the smallest overlapping doc_id for each item_id.

    Use this to exclude items when evaluating a model trained on the documents. All items that share
    a passage are flagged, without a many-to-many join to the documents that contain it. Null ids
    are dropped, rows sharing an id count as one, and other columns are ignored.
    """
    items = benchmark.dropna(subset="item_id")
    min_doc_id = F.min("doc_id").alias("doc_id")
    with ScratchSpace(docs.sparkSession) as scratch:
        passages = scratch.save(_extract_passages(items, seeds)).rows
        windows = _find_overlapping_windows(docs, passages, seeds, scratch)
        matched_passages = scratch.save(
            windows.groupBy(_PASSAGE_COLUMNS).agg(min_doc_id)
        ).rows
        leaks = (
            passages.join(matched_passages, _PASSAGE_COLUMNS)
            .groupBy("item_id")
            .agg(min_doc_id)
        )
        flagged_df = items.select("item_id").distinct().join(leaks, "item_id", "left")
        is_leaked = F.col("doc_id").isNotNull().alias("leaked")
        return save(flagged_df.select("item_id", is_leaked, "doc_id")).rows


def _extract_passages(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    benchmark_seeds = _extract_seeds(
        benchmark, "item_id", seeds, range(1, seeds.least_equal)
    )
    return benchmark_seeds.withColumnRenamed("around", "around_test")


def _find_overlapping_windows(
    docs: DataFrame, passages: DataFrame, seeds: SpacedSeeds, scratch: ScratchSpace
) -> DataFrame:
    """Join document seeds to the deduplicated benchmark passages and verify the hits."""
    short_item_lengths = F.collect_set(F.when(F.col("mask") < 0, -F.col("mask")))
    distinct_passages = scratch.save(
        passages.select(_PASSAGE_COLUMNS).distinct(), lengths=short_item_lengths
    )
    lengths = sorted(distinct_passages.figures["lengths"])
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(distinct_passages.rows, distinct_passages.count)
    )
    hits = _extract_seeds(
        docs.dropna(subset="doc_id"), "doc_id", seeds, lengths, bitmap
    ).join(
        broadcast_if_few_rows(distinct_passages.rows, distinct_passages.count),
        ["seed", "mask"],
    )
    return _verify_hits(hits, seeds)


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    seeds: SpacedSeeds,
    lengths: Sequence[int],
    bitmap: Broadcast | None = None,
) -> DataFrame:
    """Return each seed with `around`, the tokens its windows can cover, from position `start`.

    Token n-grams of the given `lengths` are also emitted as seeds, with the negated length as their
    `mask`. They must pass the bitmap filter or, if no bitmap is given, span an entire text.
    """
    mask_specs = [
        (mask_id, mask, seeds.window) for mask_id, mask in enumerate(seeds.masks)
    ]
    mask_specs += [(-length, "1" * length, length) for length in lengths]

    def extract_chunk_seeds(texts: pa.Array, ids: pa.Array) -> Iterator[Columns]:
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
        )
        words = split_words(normalised, NOT_PUNCTUATION)
        tokens = hash_words(words)
        for mask_id, mask, window_size in mask_specs:
            hashes = np.zeros(max(len(tokens) - len(mask) + 1, 0), np.uint64)
            for position in _get_hashed_positions(mask):
                hashes += tokens[position : position + len(hashes)]
                hashes *= GOLDEN_RATIO_64
            if bitmap:
                candidates = _probe_bitmap(hashes, bitmap.value)
            elif mask_id < 0:
                candidates = words.bounds[:-1][np.diff(words.bounds) == window_size]
            else:
                candidates = np.arange(len(hashes))
            for batch_start in range(0, len(candidates), _SEEDS_PER_BATCH):
                seed_starts = candidates[batch_start : batch_start + _SEEDS_PER_BATCH]
                text_indices = np.searchsorted(words.bounds, seed_starts, "right") - 1
                fits_in_text = seed_starts + len(mask) <= words.bounds[text_indices + 1]
                seed_starts = seed_starts[fits_in_text]
                text_indices = text_indices[fits_in_text]
                positions = seed_starts[:, None] + np.arange(
                    len(mask) - window_size, window_size
                )
                text_starts = words.bounds[text_indices, None]
                text_ends = words.bounds[text_indices + 1, None]
                out_of_bounds = (
                    (positions < text_starts) | (positions >= text_ends)
                ).ravel()
                context_tokens = tokens.take(positions.ravel(), mode="clip").view(
                    np.int64
                )
                offsets = np.arange(len(seed_starts) + 1) * positions.shape[1]
                contexts = pack_lists(
                    pa.array(context_tokens, mask=out_of_bounds), offsets
                )
                context_starts = (positions - text_starts)[:, 0]
                mask_ids = np.full(len(seed_starts), mask_id)
                yield ids.take(text_indices), hashes[seed_starts].view(
                    np.int64
                ), mask_ids, context_starts, contexts

    return map_batches(
        df.select(sanitise_text(), id_column),
        lambda batches: (
            seed_batch
            for chunk in iter_chunks(batches)
            for seed_batch in extract_chunk_seeds(*chunk)
        ),
        f"{id_column} long, seed long, mask int, start long, around array<long>",
    )


def _build_seed_bitmap(passages: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by each seed's leading bits."""
    index_bits = min(num_seeds.bit_length() + _SCREEN_SPARE_BITS, _SCREEN_MOST_BITS)
    words = (
        passages.select(F.shiftrightunsigned("seed", 64 - index_bits).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2 ** (index_bits - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _probe_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    index_bits = (64 * len(bitmap)).bit_length() - 1
    bit_positions = (hashes >> np.uint64(64 - index_bits)).view(np.int64)
    return np.flatnonzero((bitmap[bit_positions >> 6] >> (bit_positions & 63)) & 1)


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the windows around each hit that qualify as overlaps, with their matching token spans."""
    short_item_length = F.when(F.col("mask") < 0, -F.col("mask"))
    window_size = short_item_length.otherwise(seeds.window)

    def score_window(shift: Column) -> Column:
        match_flags = F.substring("marks", shift + 1, window_size)
        return F.struct(
            F.length(F.replace(match_flags, F.lit(" "))).alias("equal_tokens"),
            (F.col("start") + shift + F.instr(match_flags, "=") - 1).alias(
                "first_token"
            ),
            (F.col("start") + shift + F.length(F.rtrim(match_flags))).alias(
                "end_token"
            ),
        )

    token_matches = F.zip_with(
        "around", "around_test", lambda left, right: F.when(left == right, "=")
    )
    shifts = F.sequence(F.lit(0), F.length("marks") - window_size)
    return (
        hits.withColumn("marks", F.array_join(token_matches, "", null_replacement=" "))
        .select(
            "doc_id", *_PASSAGE_COLUMNS, F.inline(F.transform(shifts, score_window))
        )
        .where(F.col("equal_tokens") >= short_item_length.otherwise(seeds.least_equal))
    )
