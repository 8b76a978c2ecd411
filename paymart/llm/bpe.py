"""Byte-level BPE encoding and decoding with a rank file in the tiktoken format."""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import (
    sizes_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from paymart.llm.frames import BATCH_BYTES, Columns, sanitise_text, with_fields
from paymart.llm.merge_tree import MergeRanks, merge_pieces

# GPT-2 style pre-tokenization pattern. It splits text into pieces; merges never cross pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Larger chunks have a lower fraction of distinct pieces, so deduplication saves more work.
_ENCODE_CHUNK_BYTES = 2 * BATCH_BYTES


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary of byte sequences. A token's index is both its id and its merge rank."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens_by_rank.keys() != set(range(len(lines))):
        raise ValueError(f"the ranks in {path} do not run from 0 without gaps")
    return Vocabulary(
        tuple(tokens_by_rank[rank] for rank in range(len(lines))), pattern
    )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full `text` into a `token_ids` column, without special tokens.

    Runs row by row with no shuffle, so duplicate rows and null ids are preserved. Null or empty
    text yields no tokens. When pairs have equal rank, the leftmost is merged first. An existing
    `token_ids` column is replaced. Pieces are deduplicated within each chunk before merging.

    The `regex` package classifies letters and numbers. A tokenizer with older Unicode tables may
    split text differently around newer characters.
    """
    encoder = _Encoder(vocabulary)
    return with_fields(
        docs_df, encoder, [sanitise_text()], "token_ids array<int>", _ENCODE_CHUNK_BYTES
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing it if it already exists.

    A null or empty list decodes to empty bytes. A null or unknown id decodes to U+FFFD in UTF-8.
    """
    return with_fields(
        encoded_df, _Decoder(vocabulary), [F.col("token_ids")], "decoded binary"
    )


def encode_and_decode(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Run `encode` and `decode` in a single pass, using one Python worker per task instead of two.

    If `packed`, `token_ids` holds little-endian uint32 values, the format used by training files.
    """
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def round_trip(texts: pa.Array) -> Columns:
        (id_lists,) = encoder(texts)
        ids, offsets = unpack_lists(id_lists)
        id_bytes = ids.to_numpy().astype("<u4").view(np.uint8)
        return pack_bytes(id_bytes, 4 * offsets) if packed else id_lists, *decoder(
            id_lists
        )

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    return with_fields(
        docs_df, round_trip, [sanitise_text()], output_schema, _ENCODE_CHUNK_BYTES
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.tokens, pa.binary())
        self._ranks = MergeRanks(vocabulary.tokens)
        self._pattern = vocabulary.pattern

    def __call__(self, texts: pa.Array) -> Columns:
        pretokenize = regex.compile(self._pattern).findall
        matches = [
            pa.array(pretokenize(text), pa.binary()) for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(matches).dictionary_encode()
        vocab_ids = (
            pc.index_in(pieces.dictionary, self._tokens).fill_null(-1).to_numpy()
        )
        merged = pack_lists(
            *merge_pieces(*unpack_bytes(pieces.dictionary), vocab_ids, self._ranks)
        )
        ids, piece_offsets = unpack_lists(merged.take(pieces.indices))
        return [
            pack_lists(
                ids, piece_offsets[sizes_to_offsets(np.array([*map(len, matches)]))]
            )
        ]


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array([*vocabulary.tokens, replacement], pa.large_binary())

    def __call__(self, id_lists: pa.Array) -> Columns:
        (ids, offsets), unknown_id = unpack_lists(id_lists), len(self._tokens) - 1
        ids = ids.fill_null(unknown_id).to_numpy()
        in_vocab = (ids >= 0) & (ids < unknown_id)
        data, token_offsets = unpack_bytes(
            self._tokens.take(np.where(in_vocab, ids, unknown_id))
        )
        return [pack_bytes(data, token_offsets[offsets])]
