"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

Two texts share an edge if their signatures match in a band and their exact similarity meets the
threshold. Clusters are the connected components. Buckets are not capped, and candidate pairs are
never materialised:

1. Deduplicate identical texts.
2. Group texts transitively by shared buckets, and split each group into blocks of bounded size.
3. In one task per block, compare its texts with each other and with the group's first block. This
   connects a large set of near-duplicates at linear cost.
4. Flag texts that still share a bucket with a larger cluster as minority texts (`stray`). Every
   missing edge has a minority endpoint, so compare each minority block with all blocks of texts
   from such buckets. Texts with too little overlap with all other clusters combined, such as a
   single common passage, are pruned first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.limits import MEBIBYTE, SHUFFLE_PARTITIONS
from paymart.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    get_parent_indices,
    pack_rows,
    segment_sums,
    unpack_rows,
)
from paymart.llm.components import find_connected_components
from paymart.llm.frames import (
    Columns,
    map_batches,
    map_chunks,
    deduplicate_by_id,
    saved_steps,
    sanitise_text,
    rebatch_by_group,
)
from paymart.llm.probminhash import (
    ShingleComparator,
    extract_shingles,
    compute_signatures,
)
from paymart.operators.joins import broadcast_if_few_rows
from paymart.storage.scratch import ScratchSpace, save

# Bytes added to each text's size when sizing blocks, to bound the number of texts per block.
_TEXT_OVERHEAD = 1024
# Skip verification when signature agreement is this many standard deviations below the threshold.
_MAX_STD_DEVIATIONS = 5


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Detection settings. By default, 99.99% of pairs exactly at the threshold share a band."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 6
    block_bytes: int = 2 * MEBIBYTE

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreeing_slots(self) -> int:
        std_dev = sqrt(self.slots * self.threshold * (1 - self.threshold))
        return int(self.slots * self.threshold - _MAX_STD_DEVIATIONS * std_dev)


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return one row per `doc_id`, with the smallest doc_id in its cluster as `class_id`.

    Texts are compared in full. A text shorter than a shingle is treated as one shingle, and a text
    that is null or has no words forms a singleton cluster. Rows with a null doc_id are dropped. For
    duplicate doc_ids, the text with the greatest digest is used. Other columns are ignored.
    """
    with saved_steps(docs.sparkSession) as scratch:
        sketches = scratch.save(_compute_sketches(docs, settings)).rows
        valid_sketches = sketches.dropna(subset="signature")
        canonical_ids = scratch.save(
            valid_sketches.groupBy("digest").agg(F.min("doc_id").alias("first"))
        ).rows
        unique_sketches = valid_sketches.join(
            canonical_ids.select(F.col("first").alias("doc_id")), "doc_id"
        )
        buckets = _find_shared_buckets(unique_sketches, settings, scratch)
        groups = find_connected_components(buckets.drop("bucket"), scratch)
        clusters = _cluster_candidates(
            _get_candidates(docs, valid_sketches, groups, scratch),
            buckets,
            settings,
            scratch,
        )
        return save(
            sketches.join(canonical_ids, "digest", "left")
            .withColumn("first", F.coalesce("first", "doc_id"))
            .join(clusters.toDF("first", "root"), "first", "left")
            .select("doc_id", F.coalesce("root", "first").alias("class_id"))
        ).rows


def remove_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping the unmodified row with the smallest doc_id in each cluster."""
    clusters = cluster_near_duplicates(docs, settings)
    duplicate_ids = clusters.where(F.col("doc_id") != F.col("class_id")).select(
        "doc_id"
    )
    return deduplicate_by_id(docs, "doc_id", _text_digest()).join(
        duplicate_ids, "doc_id", "left_anti"
    )


def _text_digest() -> Column:
    return F.unhex(F.sha1(sanitise_text()))


def _compute_sketches(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def sketch_chunk(texts: pa.Array, doc_ids: pa.Array, digests: pa.Array) -> Columns:
        shingles = extract_shingles(texts, settings.shingle_words)
        non_empty_indices = pa.array(
            np.arange(len(texts)), mask=np.diff(shingles.bounds) == 0
        )
        return (
            doc_ids,
            digests,
            pack_rows(compute_signatures(shingles, settings.slots)).take(
                non_empty_indices
            ),
        )

    texts = docs.select(sanitise_text(), "doc_id", _text_digest())
    sketches = map_chunks(
        texts, sketch_chunk, "doc_id long, digest binary, signature binary"
    )
    return deduplicate_by_id(sketches, "doc_id", F.col("digest"))


def _find_shared_buckets(
    sketches: DataFrame, settings: NearDuplicateSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return the doc_ids in each LSH `bucket` with multiple texts, and the smallest as `leader`."""
    band_bytes = 2 * settings.band_slots
    bands = sketches.select(
        "doc_id", "signature", F.explode(F.lit(list(range(settings.bands))))
    )
    band = F.substring("signature", F.col("col") * band_bytes + 1, F.lit(band_bytes))
    entries = bands.select(F.xxhash64("col", band).alias("bucket"), "doc_id")
    shared_buckets = scratch.save(
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("texts"))
        .where(F.col("texts") > 1)
        .drop("texts")
    )
    return scratch.save(
        entries.join(
            broadcast_if_few_rows(shared_buckets.rows, shared_buckets.count), "bucket"
        )
    ).rows


def _get_candidates(
    docs: DataFrame, sketches: DataFrame, groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the `group`, signature and text of each document that shares a bucket."""
    groups = broadcast_if_few_rows(groups.toDF("doc_id", "group"), groups.count())
    texts = docs.select("doc_id", sanitise_text().alias("text")).join(groups, "doc_id")
    return scratch.save(
        texts.repartition("doc_id")
        .join(sketches.join(groups, "doc_id", "left_semi"), "doc_id")
        .where(F.col("digest") == _text_digest())
        .select("group", "doc_id", "signature", "text")
        .dropDuplicates(["doc_id"])
        .withColumn("size", F.octet_length("text") + _TEXT_OVERHEAD)
    ).rows


def _cluster_candidates(
    candidates: DataFrame,
    buckets: DataFrame,
    settings: NearDuplicateSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each candidate that has a verified edge, with the `root` of its cluster."""
    block_counts = candidates.groupBy("group").agg(
        _block_count(F.col("size"), settings).alias("blocks")
    )
    block_counts = scratch.save(block_counts.where(F.col("blocks") > 1))
    oversized_groups = broadcast_if_few_rows(block_counts.rows, block_counts.count)
    tiles = _build_initial_tiles(
        candidates.join(oversized_groups, "group", "left").fillna({"blocks": 1})
    )
    clusters = find_connected_components(_find_edges(tiles, settings), scratch)
    if not block_counts.count:
        return clusters
    minority_flags = scratch.save(
        _find_unresolved_candidates(buckets, clusters, scratch)
    )
    unresolved = candidates.join(oversized_groups, "group")
    unresolved = unresolved.join(
        broadcast_if_few_rows(minority_flags.rows, minority_flags.count), "doc_id"
    )
    tiles = _build_unresolved_tiles(
        _prune_candidates(unresolved, settings, scratch), settings, scratch
    )
    return find_connected_components(
        clusters.union(_find_edges(tiles, settings)), scratch
    )


def _block_count(size: Column, settings: NearDuplicateSettings) -> Column:
    return F.ceil(F.coalesce(F.sum(size), F.lit(0)) / settings.block_bytes)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.greatest(block_count_col, F.lit(1)))


def _build_initial_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block, containing its own texts (`probing`) and the first block's."""
    block = _assign_block("blocks")
    tile_ids = F.sequence(
        block, F.when(block == 0, F.col("blocks") - 1).otherwise(block)
    )
    return (
        candidates.withColumn("tile", F.explode(tile_ids))
        .withColumns({"probing": F.col("tile") == block, "root": F.col("doc_id")})
        .withColumn("probed", F.lit(True))
    )


def _find_unresolved_candidates(
    buckets: DataFrame, clusters: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Find texts in multi-cluster buckets, flagging as `stray` any outside a bucket's largest."""
    root = F.coalesce("root", "doc_id").alias("root")
    entries = buckets.join(clusters, "doc_id", "left").select("bucket", "doc_id", root)
    mixed_buckets = scratch.save(
        entries.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.count("*").alias("roots"),
        )
        .where(F.col("roots") > 1)
    )
    return (
        entries.join(
            broadcast_if_few_rows(mixed_buckets.rows, mixed_buckets.count), "bucket"
        )
        .groupBy("doc_id", "root")
        .agg(F.bool_or(F.col("root") != F.col("largest")).alias("stray"))
    )


def _prune_candidates(
    candidates: DataFrame, settings: NearDuplicateSettings, scratch: ScratchSpace
) -> DataFrame:
    """Keep candidates whose weighted shingle overlap with other clusters meets the threshold.

    The fraction of a text's weight shared with another text is an upper bound on their similarity.
    """

    def compute_shingle_weights(
        texts: pa.Array, doc_ids: pa.Array, roots: pa.Array
    ) -> Columns:
        hashes, weights, offsets = extract_shingles(texts, settings.shingle_words)
        text_indices = get_parent_indices(offsets)
        normalised_weights = weights / segment_sums(weights, offsets)[text_indices]
        return (
            hashes.view(np.int64),
            doc_ids.take(text_indices),
            roots.take(text_indices),
            normalised_weights,
        )

    schema = "shingle long, doc_id long, root long, share double"
    shingles = map_chunks(
        candidates.select("text", "doc_id", "root"), compute_shingle_weights, schema
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("several")
    )
    shared_shingles = scratch.save(shingle_flags.where("several").select("shingle"))
    eligible_docs = scratch.save(
        shingles.join(
            broadcast_if_few_rows(shared_shingles.rows, shared_shingles.count),
            "shingle",
        )
        .groupBy("doc_id")
        .agg(F.sum("share").alias("shared_weight"))
        .where(F.col("shared_weight") >= settings.threshold - 1e-9)
    )
    return candidates.join(
        broadcast_if_few_rows(eligible_docs.rows, eligible_docs.count), "doc_id"
    )


def _build_unresolved_tiles(
    candidates: DataFrame, settings: NearDuplicateSettings, scratch: ScratchSpace
) -> DataFrame:
    """Build tiles that pair each minority block (`probing`) with itself and every later block."""
    is_minority = F.col("stray")
    size = F.col("size")
    block = F.col("block")
    block_counts = scratch.save(
        candidates.groupBy("group").agg(
            _block_count(F.when(is_minority, size), settings).alias("stray_blocks"),
            _block_count(F.when(~is_minority, size), settings).alias("other_blocks"),
        )
    )
    num_minority_blocks = F.col("stray_blocks")
    assigned_block = F.when(is_minority, _assign_block("stray_blocks"))
    assigned_block = assigned_block.otherwise(
        num_minority_blocks + _assign_block("other_blocks")
    )
    num_tiles = F.when(
        is_minority, num_minority_blocks + F.col("other_blocks")
    ).otherwise(num_minority_blocks)
    return (
        candidates.join(
            broadcast_if_few_rows(block_counts.rows, block_counts.count), "group"
        )
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn(
            "tile", F.array(F.least(block, "partner"), F.greatest(block, "partner"))
        )
        .withColumns(
            {"probing": block <= F.col("partner"), "probed": block >= F.col("partner")}
        )
    )


def _find_edges(tiles: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return enough verified edges between `root` ids to span each tile's connected components."""
    tile_key = F.xxhash64("group", "tile").alias("tile")
    sorted_tiles = (
        tiles.select(tile_key, "root", "probing", "probed", "signature", "text")
        .repartition(SHUFFLE_PARTITIONS.of(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", F.desc("probing"), "root")
    )
    return map_batches(
        sorted_tiles,
        partial(_find_tile_edges, settings=settings),
        "one long, other long",
    )


def _find_tile_edges(
    batches: Iterator[Columns], settings: NearDuplicateSettings
) -> Iterator[Columns]:
    for *columns, packed_signatures, texts in rebatch_by_group(batches):
        tiles, roots, probing, probed = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        signatures = unpack_rows(packed_signatures, np.uint16)
        powers = np.full(settings.band_slots, GOLDEN_RATIO_64).cumprod()
        band_hashes = (
            (signatures.reshape(len(tiles), settings.bands, -1) * powers)
            .sum(axis=2)
            .T.copy()
        )
        comparator = ShingleComparator(extract_shingles(texts, settings.shingle_words))
        tile_offsets = np.flatnonzero(np.append(changes(tiles), True))
        tile_ends, labels, edges = (
            np.repeat(tile_offsets[1:], np.diff(tile_offsets)),
            roots.copy(),
            [],
        )
        for probe_idx in np.flatnonzero(probing):
            later_rows = slice(probe_idx + 1, tile_ends[probe_idx])
            shares_band = (
                band_hashes[:, later_rows] == band_hashes[:, probe_idx, None]
            ).any(axis=0)
            is_eligible = probed[later_rows] & (labels[later_rows] != labels[probe_idx])
            candidates = probe_idx + 1 + np.flatnonzero(shares_band & is_eligible)
            matching_slots = np.count_nonzero(
                signatures[candidates] == signatures[probe_idx], axis=1
            )
            num_to_verify = np.count_nonzero(
                matching_slots >= settings.least_agreeing_slots
            )
            candidates = candidates[
                np.argsort(-matching_slots, kind="stable")[:num_to_verify]
            ]
            batch_size = 1
            # Verify the likeliest matches first: one edge to a cluster lets us skip the rest of it.
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                matched_labels = np.unique(
                    labels[
                        batch[comparator.similar(probe_idx, batch, settings.threshold)]
                    ]
                )
                if len(matched_labels):
                    edges += [(labels[probe_idx], label) for label in matched_labels]
                    labels[later_rows][np.isin(labels[later_rows], matched_labels)] = (
                        labels[probe_idx]
                    )
                    candidates = candidates[labels[candidates] != labels[probe_idx]]
        yield np.array(edges, np.int64).reshape(-1, 2).T
