import random
import re

import numpy as np
import pytest

from paymart.llm import queries, sql
from paymart.llm.arrays import sizes_to_offsets, mix64
from paymart.llm.recompression import find_long_symbols, find_window_anchors
from paymart.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import prose, table, add_conflicting_columns, words
from tests.rows import collect_sorted
from tests.sql_check import assert_same_rows, run_sql


def deduplicate_by_brute_force(
    docs: dict[int, list[str]], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, tokens in sorted(docs.items()):
        ngrams = [
            tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]
        duplicate_starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        covered = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated[doc_id] = [
            token for i, token in enumerate(tokens) if i not in covered
        ]
        seen.update(ngrams)
    return deduplicated


def generate_overlapping_corpus(seed: int) -> dict[int, list[str]]:
    """Generate documents from slices of earlier ones, runs, periodic patterns and random words."""
    rng, docs = random.Random(seed), {}
    for doc_id in rng.sample(range(-100, 900), 150):
        tokens = []
        for _ in range(rng.randrange(6)):
            source = rng.choice([[], *docs.values()])
            start = rng.randrange(len(source) + 1)
            length = rng.choice([5, 12, 13, 14, 40, 200])
            periodic_tokens = words(
                rng.random(), rng.randrange(1, 4), 3
            ) * rng.randrange(30)
            random_tokens = words(rng.random(), length, rng.choice([2, 50, 10**6]))
            tokens += rng.choice(
                [
                    source[start : start + length],
                    source[:length],
                    periodic_tokens,
                    random_tokens,
                ]
            )
        docs[doc_id] = tokens
    return docs


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
def test_identical_windows_have_same_anchor_regardless_of_context(alphabet):
    rng = np.random.default_rng(alphabet)
    for _ in range(200):
        window, pad_lengths = rng.integers(alphabet, size=13), rng.integers(
            0, 8, size=(6, 2)
        )
        texts = [
            np.concatenate(
                [
                    rng.integers(4, size=left_pad),
                    window,
                    rng.integers(4, size=right_pad),
                ]
            )
            for left_pad, right_pad in pad_lengths
        ]
        offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
        window_starts = offsets[:-1] + pad_lengths[:, 0]
        starts, ends = find_window_anchors(mix64(np.concatenate(texts)), offsets, 13)
        ((start, end),) = set(
            zip(
                starts[window_starts] - window_starts,
                ends[window_starts] - window_starts,
            )
        )
        assert 0 <= start < end <= 13


def test_shared_long_symbols_cover_most_of_duplicated_passage():
    passage = np.arange(2000)
    tokens = np.concatenate([[-1] * 7, passage, [-2, -3], passage, [-4]])
    symbols, starts, ends = find_long_symbols(
        mix64(tokens), np.array([0, 2008, len(tokens)]), 32
    )
    is_shared = (starts >= 2008) & np.isin(symbols, symbols[starts < 2008])
    covered = {
        i
        for start, end in zip(starts[is_shared], ends[is_shared])
        for i in range(start, end)
    }
    assert len(covered) > 1700 and covered <= set(range(2009, 4009))


@pytest.mark.parametrize(("seed", "window"), [(1, 13), (2, 4), (3, 50)])
def test_deduplication_matches_brute_force(spark, configure, seed, window):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = generate_overlapping_corpus(seed)
    deduplicated = remove_repeated_substrings(
        table(spark, [(doc_id, " ".join(docs[doc_id])) for doc_id in docs]), window
    )
    actual = {
        row.doc_id: (row.text.split(), row.n_words, row.n_removed)
        for row in deduplicated.collect()
    }
    assert actual == {
        doc_id: (
            remaining_tokens,
            len(docs[doc_id]),
            len(docs[doc_id]) - len(remaining_tokens),
        )
        for doc_id, remaining_tokens in deduplicate_by_brute_force(docs, window).items()
    }


def test_handles_edge_case_rows(spark):
    passage = prose(1, 13)
    long_text = prose(2, 200_000)
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, f"{passage} {passage}"),
        (3, f"{passage} {passage}"),
        (3, "a lesser text"),
        (4, f" é\tbefore\n{passage.replace(' ', '\r\n ')}\n\nafter  all "),
        (5, long_text),
        (6, f"{long_text} end"),
    ]
    deduplicated = remove_repeated_substrings(
        add_conflicting_columns(table(spark, rows))
    )
    actual = deduplicated.select(
        "doc_id", "text", "n_words", "removed_spans", "windows"
    ).collect()
    assert sorted(actual) == [
        (1, None, 0, [], "extra"),
        (2, "", 0, [], "extra"),
        (3, f"{passage} {passage}", 26, [], "extra"),
        (4, " é\tbefore\nafter  all ", 17, [(2, 15)], "extra"),
        (5, long_text, 200_000, [], "extra"),
        (6, "end", 200_001, [(0, 200_000)], "extra"),
    ]
    assert collect_sorted(remove_repeated_substrings(table(spark, []))) == []


def test_query_matches_sql_and_scans_input_once(spark, sample, plan_of):
    result = queries.substring_dedup(spark, sample)
    assert_same_rows(result, run_sql(sample, sql.REPEATED_WORDS))
    assert len(re.findall("FileScan", plan_of(result))) == 1
