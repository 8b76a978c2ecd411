"""A word unigram model with add-one smoothing, used as a baseline for stronger language models.

A text is tokenized into ASCII-lowercased words followed by one end-of-text token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    sizes_to_offsets,
    pack_bytes,
    pack_lists,
    concat_ranges,
    segment_sums,
)
from paymart.llm.context_mixing import ByteModel, ByteScorer, add_rare_ngram_costs
from paymart.llm.frames import (
    Columns,
    iter_chunks,
    map_batches,
    sanitise_text,
    get_temp_column_name,
    with_fields,
)
from paymart.llm.words import hash_words, split_words
from paymart.storage.scratch import ScratchSpace, save

_MAX_COMMON_WORD_LENGTH = 32
_COUNT_CHUNK_BYTES = 2**25


@dataclass(frozen=True)
class UnigramModel:
    """The `occurrences` of each `word`, plus end-of-text, total and distinct token counts."""

    words: DataFrame
    ends: int
    tokens: int
    distinct_tokens: int


def fit_unigrams(docs: DataFrame) -> UnigramModel:
    """Count the tokens in `text`. Nulls are treated as empty and duplicate rows are all counted."""
    partial_counts = map_batches(
        docs.select(sanitise_text()), _count_words, "word string, occurrences long"
    )
    total = F.sum("occurrences").alias("occurrences")
    word_counts = partial_counts.where(F.col("word") != "").groupBy("word").agg(total)
    vocabulary = save(word_counts, total=F.sum("occurrences"))
    n_docs = docs.count()
    n_tokens = (vocabulary.figures["total"] or 0) + n_docs
    return UnigramModel(
        vocabulary.rows, n_docs, n_tokens, vocabulary.count + bool(n_docs)
    )


def score_unigrams(
    docs: DataFrame,
    model: UnigramModel,
    max_common_words: int = 2**18,
    beside: ByteModel | None = None,
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` and `base_score` (its log10 probability).

    Null text is treated as empty. Duplicate rows, null ids and other columns are preserved, but
    existing output columns are overwritten. Up to `max_common_words` short, frequent words are
    broadcast, which also keeps hot keys out of the join for the remaining words. If `beside` is
    given, its scores are added in the same pass, avoiding a second Python worker per task.
    """
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        _build_common_word_table(model.words, max_common_words)
    )
    scorer = ByteScorer(docs.sparkSession, beside) if beside else None

    def look_up_common_words(texts: pa.Array) -> Columns:
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_words(words)
        table = broadcast_table.value
        entries = table.take(_get_hash_slots(hashes, table))
        is_rare = entries["hash"] != hashes
        starts = words.starts[is_rare]
        sizes = (words.ends - words.starts)[is_rare]
        rare_words = pack_bytes(
            words.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
        rare_word_lists = pack_lists(
            rare_words, sizes_to_offsets(segment_sums(is_rare, words.bounds))
        )
        arrays = [
            np.diff(words.bounds),
            segment_sums(entries["log_count"] * ~is_rare, words.bounds),
            rare_word_lists,
        ]
        unigram_stats = pa.StructArray.from_arrays(
            arrays, ["words", "log_counts", "rare"]
        )
        return [unigram_stats, *scorer(texts)] if scorer else [unigram_stats]

    stats_col = get_temp_column_name(docs)
    row_id_col = f"{stats_col}row"
    rare_stats_col = f"{stats_col}rest"
    output_schema = (
        f"{stats_col} struct<words: long, log_counts: double, rare: array<string>>"
    )
    output_schema += f", {scorer.fields}" if scorer else ""
    doc_stats = with_fields(
        docs, look_up_common_words, [sanitise_text()], output_schema
    ).drop("text")
    with ScratchSpace(docs.sparkSession) as scratch:
        indexed_docs = scratch.save(
            doc_stats.withColumn(row_id_col, F.monotonically_increasing_id())
        ).rows
        log_count = F.log10(F.col("occurrences") + 1)
        rare_word_stats = (
            indexed_docs.select(
                row_id_col, F.explode(f"{stats_col}.rare").alias("word")
            )
            .join(model.words, "word")
            .groupBy(row_id_col)
            .agg(
                F.struct(
                    F.count("*").alias("known"), F.sum(log_count).alias("logs")
                ).alias(rare_stats_col)
            )
        )
        n_words = F.col(f"{stats_col}.words")
        n_known = (
            n_words
            - F.size(f"{stats_col}.rare")
            + F.coalesce(f"{rare_stats_col}.known", F.lit(0))
        )
        log_count_sum = F.col(f"{stats_col}.log_counts") + F.coalesce(
            f"{rare_stats_col}.logs", F.lit(0)
        )
        log_total = log10(model.tokens + model.distinct_tokens + 1)
        score_columns = {
            "n_tokens": n_words + 1,
            "n_known": n_known + int(model.ends > 0),
            "base_score": log_count_sum
            + log10(model.ends + 1)
            - (n_words + 1) * log_total,
        }
        indexed_docs = (
            add_rare_ngram_costs(indexed_docs, row_id_col, beside, scratch)
            if beside
            else indexed_docs
        )
        scored = indexed_docs.join(rare_word_stats, row_id_col, "left").withColumns(
            score_columns
        )
        return save(scored.drop(stats_col, row_id_col, rare_stats_col)).rows


def _count_words(batches: Iterator[Columns]) -> Iterator[Columns]:
    """Yield partial word counts for a partition, buffering a bounded number of bytes."""
    buffer: list[pa.Array] = []
    for (texts,) in iter_chunks(batches):
        buffer.append(pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten())
        if sum(words.nbytes for words in buffer) >= _COUNT_CHUNK_BYTES:
            yield pa.chunked_array(buffer).value_counts().flatten()
            buffer = []
    yield pa.chunked_array(buffer, pa.string()).value_counts().flatten()


def _build_common_word_table(word_counts: DataFrame, max_words: int) -> np.ndarray:
    """Build a hash table of the most frequent short words, dropping the rarer word on collision.

    Words are selected using a histogram of their counts, since a sort would end in a single task.
    """
    short_words = word_counts.where(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    bucket = F.floor(4 * F.log2("occurrences"))
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    n_buckets = np.searchsorted(
        np.cumsum([count for _, count in histogram]), max_words, "right"
    )
    common_words = short_words.where(
        bucket.isin([bucket_id for bucket_id, _ in histogram[:n_buckets]])
    ).toArrow()
    common_words = common_words.sort_by(
        [("occurrences", "descending"), ("word", "ascending")]
    )
    table = np.zeros(4 * max_words, [("hash", np.uint64), ("log_count", np.float64)])
    hashes = hash_words(split_words(common_words["word"].combine_chunks()))
    slots, first_indices = np.unique(_get_hash_slots(hashes, table), return_index=True)
    table["hash"][slots] = hashes[first_indices]
    table["log_count"][slots] = np.log10(
        common_words["occurrences"].to_numpy()[first_indices] + 1.0
    )
    return table


def _get_hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(len(table))).view(np.int64)
