import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tiktoken import Encoding

from paymart.llm import bpe, queries
from paymart.llm.arrays import unpack_bytes
from paymart.llm.corpus import load_multilingual_vocabulary, read_table
from paymart.llm.merge_tree import MergeRanks, merge_pieces
from tests.llm.corpus import prose, table, add_conflicting_columns
from tests.rows import collect_sorted

SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary) -> Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return Encoding(
        "", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_reference_bpe(piece: bytes, tokens: list[bytes]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (tokens.index(merged, 256), pos)
        for pos in range(len(parts) - 1)
        if (merged := parts[pos] + parts[pos + 1]) in tokens[256:]
    ]:
        rank, pos = min(pairs)
        parts[pos : pos + 2] = [tokens[rank]]
    return [tokens.index(part) for part in parts]


@settings(deadline=None, database=None)
@given(
    merges=st.lists(st.text("ab", min_size=2, max_size=5).map(str.encode), unique=True),
    piece=st.text("ab", min_size=1, max_size=70).map(str.encode),
    copies=st.sampled_from([1, 20]),
)
def test_merges_leftmost_lowest_rank_pair_first(merges, piece, copies):
    tokens = SINGLE_BYTE_TOKENS + merges
    pieces = unpack_bytes(pa.array([piece] * copies))
    ids, _ = merge_pieces(*pieces, np.full(copies, -1), MergeRanks(tokens))
    assert ids.tolist() == encode_reference_bpe(piece, tokens) * copies


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    characters = "aeth sld'1٣²\t\n\r\0\x1c\x85\xa0\u2028\u0301é漢😀.<|>"
    texts = [
        None,
        "",
        "<|endoftext|>",
        "it's  THEY'LL ",
        "a" * 30_001,
        prose(1, 120_000),
    ]
    texts += ["".join(rng.choices(characters, k=40)) for _ in range(300)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    decoded_df = bpe.decode(
        bpe.encode(add_conflicting_columns(table(spark, rows)), vocabulary), vocabulary
    )
    actual = decoded_df.select("text", "token_ids", "decoded").collect()
    assert len(actual) == len(rows)
    for text, ids, decoded_bytes in actual:
        assert (ids, decoded_bytes) == (
            library.encode_ordinary(text or ""),
            (text or "").encode(),
        )


def test_empty_table_and_null_text_produce_no_tokens(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary).collect() == []
    )
    assert bpe.encode(table(spark, [(1, None)]), vocabulary).collect() == [
        (1, None, [])
    ]


def test_decode_handles_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([97, None, -1, 256],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode(ids_df, bpe.Vocabulary(tuple(SINGLE_BYTE_TOKENS)))
    assert collect_sorted(decoded_df, "decoded") == [
        (b"",),
        (("a" + "\ufffd" * 3).encode(),),
    ]


def test_rejects_incomplete_vocabulary(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        bpe.read_vocabulary(tmp_path / "ranks")
    with pytest.raises(ValueError, match="every single byte"):
        MergeRanks([b"a"])


def test_round_trip_query_hashes_match_tiktoken(spark, sample, library):
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for doc_id, text in collect_sorted(
            read_table(spark, sample, "documents"), "doc_id", "text"
        )
        for ids in [np.array(library.encode_ordinary(text), "<u4")]
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, sample)) == expected
