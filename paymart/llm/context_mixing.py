"""Train a context-mixing byte model on a full corpus and score texts in bits per byte.

The model's prediction for a byte depends only on that byte's n-gram. Spark therefore counts the
distinct n-grams in the corpus, and each is processed once, weighted by its count. Long-context
counts grow with the corpus, so they stay in DataFrames and are joined to n-grams as needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    get_parent_indices,
    pack_lists,
    segment_sums,
    unpack_lists,
)
from paymart.llm.bit_mixer import (
    CONTEXT_ORDERS,
    Mixer,
    OrderCounts,
    get_context,
    extract_ngrams,
)
from paymart.llm.frames import (
    Columns,
    iter_chunks,
    map_batches,
    saved_steps,
    sum_vectors,
    sanitise_text,
    get_temp_column_name,
    with_fields,
)
from paymart.storage.scratch import Checkpoint, ScratchSpace, save

_NGRAMS_PER_STEP = 1024
_NGRAMS_PER_LEARNER = 2**19
_NGRAMS_PER_CHUNK = 2**13
_TALLIED_BYTES, _TALLIED_GRAMS = 2**22, 2**20
# Short-order count tables are bounded by the alphabet size, so they are always safe to broadcast.
_SHORT_ORDERS = CONTEXT_ORDERS[:3]
_LONG_ORDERS = CONTEXT_ORDERS[3:]
_MAX_PROBES = 4


@dataclass(frozen=True)
class ContextCounts:
    """Broadcast counts for the short context orders, and one DataFrame per long order.

    Each DataFrame maps a `context` to its `followers`: up to 256 next-byte counts, encoded as
    `256 * count + byte`.
    """

    short: Broadcast
    long: tuple[DataFrame, ...]


@dataclass(frozen=True)
class ByteModel:
    """A trained model: context counts, mixer parameters and the most frequent n-grams."""

    counts: ContextCounts
    parameters: np.ndarray
    common: DataFrame


def fit_byte_model(docs: DataFrame, common_grams: int = 2**20) -> ByteModel:
    """Train a model on every byte of the `text` column, with separate counts for each context.

    N-grams are hash-partitioned into partitions of bounded size. Each partition trains a mixer
    online, and the mixers' parameters are averaged. Null text is treated as empty, and rows are not
    deduplicated. Empty input gives a model that costs 8 bits per byte. Other columns are ignored.

    Scoring broadcasts the costs of up to `common_grams` frequent n-grams and looks up the rest with
    a join, so this setting affects performance but not scores.
    """
    with saved_steps(docs.sparkSession) as scratch:
        partial_counts = map_batches(
            docs.select(sanitise_text()), _count_ngrams, "gram long, occurrences long"
        )
        ngrams = scratch.save(
            partial_counts.groupBy("gram").agg(F.sum("occurrences").alias("total"))
        )
        counts = _count_contexts(ngrams.rows)
        parameters = (
            _train_mixer(ngrams, counts) if ngrams.count else Mixer([]).parameters
        )
        return ByteModel(
            counts,
            parameters,
            save(_get_most_frequent_ngrams(ngrams.rows, common_grams)).rows,
        )


def score_bytes(docs: DataFrame, model: ByteModel) -> DataFrame:
    """Add `bits` (the cost of encoding `text` and its end marker) and `bits_per_byte` columns.

    The end marker counts as one byte and is the only cost of a null or empty text. Scoring does not
    update the model, so rows are scored independently. Duplicate rows and null ids are preserved.
    Existing columns with either output name are overwritten.
    """
    scorer = ByteScorer(docs.sparkSession, model)
    row_id_column = get_temp_column_name(docs)
    partial_scores = with_fields(docs, scorer, [sanitise_text()], scorer.fields)
    with ScratchSpace(docs.sparkSession) as scratch:
        keyed_df = scratch.save(
            partial_scores.withColumn(row_id_column, F.monotonically_increasing_id())
        ).rows
        return save(
            add_rare_ngram_costs(keyed_df, row_id_column, model, scratch).drop(
                row_id_column
            )
        ).rows


class ByteScorer:
    """Sums each text's common n-gram costs and lists its rare n-grams for `add_rare_ngram_costs`."""

    fields = "bits struct<common: double, rare: array<long>, bytes: long>"

    def __init__(self, spark: SparkSession, model: ByteModel):
        self._table = spark.sparkContext.broadcast(_build_cost_table(model))

    def __call__(self, texts: pa.Array) -> Columns:
        (ngrams, offsets), table = extract_ngrams(texts), self._table.value
        slots = _get_hash_slots(ngrams, table)
        entries = table.take(slots)
        costs = entries["cost"]
        misses = np.flatnonzero(entries["gram"] != ngrams)
        for probe in range(1, _MAX_PROBES):
            entries = table.take(slots[misses] + probe, mode="wrap")
            costs[misses] = entries["cost"]
            misses = misses[entries["gram"] != ngrams[misses]]
        costs[misses] = 0
        rare_ngrams = pack_lists(ngrams[misses], np.searchsorted(misses, offsets))
        field_arrays = [segment_sums(costs, offsets), rare_ngrams, np.diff(offsets)]
        return [pa.StructArray.from_arrays(field_arrays, ["common", "rare", "bytes"])]


def add_rare_ngram_costs(
    df: DataFrame, row_id_column: str, model: ByteModel, scratch: ScratchSpace
) -> DataFrame:
    """Add rare n-gram costs to the `ByteScorer` output to produce `bits` and `bits_per_byte`.

    `df` must be checkpointed and keyed by `row_id_column`.
    """
    rare_ngrams = df.select(row_id_column, F.explode("bits.rare").alias("gram"))
    cost_column = get_temp_column_name(df)
    costs = scratch.save(
        _with_costs(rare_ngrams.groupBy("gram").agg(F.count("*").alias("total")), model)
    )
    rare_bits = (
        rare_ngrams.join(costs.rows, "gram")
        .groupBy(row_id_column)
        .agg(F.sum("cost").alias(cost_column))
    )
    bits = F.col("bits.common") + F.coalesce(cost_column, F.lit(0))
    score_columns = {"bits": bits, "bits_per_byte": bits / F.col("bits.bytes")}
    return (
        df.join(rare_bits, row_id_column, "left")
        .withColumns(score_columns)
        .drop(cost_column)
    )


def _count_ngrams(batches: Iterator[Columns]) -> Iterator[Columns]:
    """Count a partition's n-grams, flushing partial counts when the buffer exceeds its limit."""
    ngrams = counts = empty = np.zeros(0, np.int64)
    for (texts,) in iter_chunks(batches, _TALLIED_BYTES):
        chunk_ngrams, chunk_counts = np.unique(
            extract_ngrams(texts)[0], return_counts=True
        )
        ngrams = np.append(ngrams, chunk_ngrams)
        counts = np.append(counts, chunk_counts)
        sort_order = np.argsort(ngrams, kind="stable")
        group_starts = np.flatnonzero(changes(ngrams[sort_order]))
        ngrams = ngrams[sort_order[group_starts]]
        counts = np.add.reduceat(counts[sort_order], group_starts)
        if len(ngrams) > _TALLIED_GRAMS:
            yield from zip(np.array_split(ngrams, 16), np.array_split(counts, 16))
            ngrams = counts = empty
    yield from zip(np.array_split(ngrams, 16), np.array_split(counts, 16))


def _context_column(order: int) -> Column:
    return F.shiftright("gram", 8).bitwiseAND(256**order - 1).alias("context")


def _count_contexts(ngrams: DataFrame) -> ContextCounts:
    def count_suffixes(order: int) -> DataFrame:
        suffix = F.col("gram").bitwiseAND(256 ** (order + 1) - 1).alias("gram")
        return ngrams.groupBy(suffix).agg(F.sum("total").alias("total"))

    suffixes, totals = (
        column.to_numpy()
        for column in count_suffixes(max(_SHORT_ORDERS)).toArrow().columns
    )
    short_counts = [OrderCounts(order, suffixes, totals) for order in _SHORT_ORDERS]
    next_byte_counts = F.collect_list(256 * F.col("total") + F.col("gram") % 256).alias(
        "followers"
    )
    long_counts = (
        count_suffixes(order).groupBy(_context_column(order)).agg(next_byte_counts)
        for order in _LONG_ORDERS
    )
    broadcast_counts = ngrams.sparkSession.sparkContext.broadcast(short_counts)
    return ContextCounts(
        broadcast_counts, tuple(save(table).rows for table in long_counts)
    )


def _with_next_byte_counts(ngrams: DataFrame, counts: ContextCounts) -> DataFrame:
    """Return each n-gram and its total, with one column of next-byte counts per long order."""
    # Shorter contexts have larger next-byte lists, so join them last to shuffle less data.
    for order, table in zip(_LONG_ORDERS[::-1], counts.long[::-1]):
        table = table.withColumnRenamed("followers", f"followers_{order}")
        ngrams = ngrams.withColumn("context", _context_column(order)).join(
            table, "context", "left"
        )
    return ngrams.select(
        "gram", "total", *(f"followers_{order}" for order in _LONG_ORDERS)
    )


def _iter_long_order_counts(
    ngrams: np.ndarray, next_byte_counts: Columns
) -> Iterator[OrderCounts]:
    for order, count_lists in zip(_LONG_ORDERS, next_byte_counts, strict=True):
        contexts, first_indices = np.unique(
            get_context(ngrams, order), return_index=True
        )
        packed_counts, offsets = unpack_lists(count_lists.take(first_indices))
        totals, last_bytes = np.divmod(packed_counts.to_numpy(), 256)
        yield OrderCounts(
            order, contexts[get_parent_indices(offsets)] << 8 | last_bytes, totals
        )


def _train_mixer(ngrams: Checkpoint, counts: ContextCounts) -> np.ndarray:
    short_counts = counts.short

    def train_partition(batches: Iterator[Columns]) -> Iterator[Columns]:
        mixer = Mixer([])
        for batch_ngrams, occurrences, *next_byte_counts in batches:
            mixer.counts = [
                *short_counts.value,
                *_iter_long_order_counts(batch_ngrams.to_numpy(), next_byte_counts),
            ]
            for start in range(0, len(batch_ngrams), _NGRAMS_PER_STEP):
                minibatch = slice(start, start + _NGRAMS_PER_STEP)
                mixer.learn(
                    batch_ngrams[minibatch].to_numpy(),
                    occurrences[minibatch].to_numpy(),
                )
        yield ["parameters", "learners"], [
            mixer.parameters.tobytes(),
            np.ones(1).tobytes(),
        ]

    num_partitions = ngrams.count // _NGRAMS_PER_LEARNER + 1
    partitioned_df = _with_next_byte_counts(ngrams.rows, counts).repartition(
        num_partitions, "gram"
    )
    shuffled_df = partitioned_df.sortWithinPartitions(F.xxhash64("gram"))
    totals = sum_vectors(
        map_batches(shuffled_df, train_partition, "name string, vector binary")
    )
    return totals["parameters"] / totals["learners"]


def _with_costs(ngrams: DataFrame, model: ByteModel) -> DataFrame:
    short_counts = model.counts.short
    parameters = model.parameters

    def compute_costs(batches: Iterator[Columns]) -> Iterator[Columns]:
        for batch_ngrams, totals, *next_byte_counts in batches:
            batch_ngrams = batch_ngrams.to_numpy()
            mixer = Mixer(
                [
                    *short_counts.value,
                    *_iter_long_order_counts(batch_ngrams, next_byte_counts),
                ],
                parameters,
            )
            chunks = np.array_split(
                batch_ngrams, len(batch_ngrams) // _NGRAMS_PER_CHUNK + 1
            )
            yield batch_ngrams, totals, np.concatenate([*map(mixer.costs, chunks)])

    schema_ddl = "gram long, total long, cost double"
    return map_batches(
        _with_next_byte_counts(ngrams, model.counts), compute_costs, schema_ddl
    )


def _get_most_frequent_ngrams(ngrams: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` top n-grams, using a count histogram to avoid a single-task sort."""
    bucket = F.floor(4 * F.log2("total"))
    histogram = sorted(ngrams.groupBy(bucket).count().collect(), reverse=True)
    num_buckets = np.searchsorted(
        np.cumsum([count for _, count in histogram]), limit, "right"
    )
    return ngrams.where(
        bucket.isin([bucket_id for bucket_id, _ in histogram[:num_buckets]])
    )


def _build_cost_table(model: ByteModel) -> np.ndarray:
    """Build a hash table of common n-gram costs. N-grams with no free slot are treated as rare."""
    ngram_costs = _with_costs(model.common, model).toArrow()
    ngrams, totals, costs = (column.to_numpy() for column in ngram_costs.columns)
    table = np.full(
        2 << len(ngrams).bit_length(), -1, [("gram", np.int64), ("cost", np.float64)]
    )
    pending = np.lexsort([ngrams, -totals])
    for probe in range(_MAX_PROBES):
        slots = (_get_hash_slots(ngrams[pending], table) + probe) % len(table)
        slots, first_indices = np.unique(slots, return_index=True)
        is_free = table["gram"][slots] < 0
        slots = slots[is_free]
        to_insert = pending[first_indices[is_free]]
        table["gram"][slots], table["cost"][slots] = ngrams[to_insert], costs[to_insert]
        pending = np.delete(pending, first_indices[is_free])
    return table


def _get_hash_slots(ngrams: np.ndarray, table: np.ndarray) -> np.ndarray:
    shift = np.uint64(65 - len(table).bit_length())
    return (ngrams.view(np.uint64) * GOLDEN_RATIO_64 >> shift).view(np.int64)
