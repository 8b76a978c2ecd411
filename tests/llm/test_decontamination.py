import random
from itertools import combinations

import pytest

from paymart.llm import queries, sql
from paymart.llm.decontamination import (
    SpacedSeeds,
    find_overlaps,
    flag_contaminated,
    flag_leaked_items,
    remove_contaminated,
)
from tests.llm.corpus import prose, table, add_conflicting_columns, words
from tests.rows import collect_sorted
from tests.sql_check import run_sql


def benchmark(spark, rows):
    return table(spark, rows).withColumnRenamed("doc_id", "item_id")


def count_max_matching_tokens(doc_tokens: list[str], item_tokens: list[str]) -> int:
    max_matches = 0
    for shift in range(-len(doc_tokens), len(item_tokens)):
        matches = [
            0 <= i + shift < len(item_tokens) and item_tokens[i + shift] == w
            for i, w in enumerate(doc_tokens)
        ]
        max_matches = max(
            [max_matches, *(sum(matches[i : i + 13]) for i in range(len(doc_tokens)))]
        )
    return max_matches


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SpacedSeeds(masks=("1111111",))


def test_tolerates_two_substitutions_but_not_three(spark):
    item = words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (
            doc_id,
            " ".join(
                [
                    "so",
                    *("x" if i in positions else w for i, w in enumerate(item)),
                    "on",
                ]
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    overlaps_df = find_overlaps(
        table(spark, docs), benchmark(spark, [(7, " ".join(item))])
    )
    assert collect_sorted(overlaps_df, "doc_id", "item_id", "equal_tokens") == [
        (n, 7, 11) for n in range(78)
    ]


def test_overlaps_match_brute_force_alignment(spark, as_if_large):
    rng = random.Random(1)
    docs = {doc_id: words(doc_id, rng.randrange(60), 3) for doc_id in range(150)}
    items = {
        item_id: words(-item_id - 1, rng.randrange(9, 30), 3) for item_id in range(6)
    }
    expected = [
        (doc_id, item_id, max_matches)
        for doc_id, doc_tokens in docs.items()
        for item_id, item_tokens in items.items()
        if (max_matches := count_max_matching_tokens(doc_tokens, item_tokens)) >= 11
    ]
    docs, items = (
        [(key, " ".join(rows[key])) for key in rows] for rows in (docs, items)
    )
    overlaps_df = find_overlaps(table(spark, docs), benchmark(spark, items))
    assert (
        len(expected) > 10
        and collect_sorted(overlaps_df, "doc_id", "item_id", "equal_tokens") == expected
    )


def test_handles_edge_case_rows(spark):
    item = f"{prose(1, 19)} été"
    items = [
        (5, item),
        (3, item),
        (3, item),
        (4, None),
        (6, "too short"),
        (None, prose(3, 20)),
    ]
    uppercase_quote_doc = f"{prose(2, 200_000)}\n{item.upper().replace(' ', ', ')}!"
    docs = [
        (None, item),
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, uppercase_quote_doc),
        (5, prose(3, 20)),
    ]
    docs = add_conflicting_columns(table(spark, docs + docs[2:]))
    items = add_conflicting_columns(benchmark(spark, items))
    actual = collect_sorted(find_overlaps(docs, items))
    shared_text_overlaps = [(4, item_id, 13, 200_000, 200_020) for item_id in (3, 5)]
    assert actual == [(3, 6, 2, 0, 2), *shared_text_overlaps, (5, None, 13, 0, 20)]
    assert collect_sorted(remove_contaminated(docs, items), "doc_id") == [
        (1,),
        (2,),
        (2,),
    ]


def test_counts_distinct_items_containing_quoted_passage(spark):
    items = benchmark(spark, [(i % 50, prose(1, 20)) for i in range(60)])
    docs = table(spark, [(1, f"so {prose(1, 20)} on"), (2, prose(2, 20))])
    assert collect_sorted(flag_contaminated(docs, items)) == [
        (1, True, 50),
        (2, False, 0),
    ]


def test_short_item_matches_when_quoted_in_full(spark):
    items = [(length, prose(length, length)) for length in range(1, 13)]
    full_quotes = [(length, f"so, {item.upper()}! on") for length, item in items]
    partial_quotes = [
        (100 + length, f"so {prose(length, length - 1)} on") for length in range(1, 11)
    ]
    docs, items = table(spark, full_quotes + partial_quotes), benchmark(spark, items)
    assert collect_sorted(find_overlaps(docs, items)) == [
        (n, n, n, 1, n + 1) for n in range(1, 13)
    ]
    assert collect_sorted(remove_contaminated(docs, items)) == partial_quotes
    assert collect_sorted(flag_leaked_items(docs, items)) == [
        (n, True, n) for n in range(1, 13)
    ]


def test_finds_overlap_despite_typographic_punctuation(spark):
    item = " ".join(f'{word}\'s - "é{word}"' for word in words(1, 5))
    typographic_text = item.translate(str.maketrans("'-\" ", "’—”\N{NO-BREAK SPACE}"))
    docs = table(
        spark, [(1, typographic_text), (2, typographic_text.replace("é", "ü"))]
    )
    assert collect_sorted(find_overlaps(docs, benchmark(spark, [(7, item)]))) == [
        (1, 7, 13, 0, 15)
    ]


def test_flags_all_items_sharing_quoted_passage_as_leaked(spark):
    passage = prose(1, 40)
    items = [
        (1, f"a b {passage}"),
        (2, f"c {passage} d"),
        (2, None),
        (3, prose(2, 20)),
        (4, ""),
    ]
    items = add_conflicting_columns(benchmark(spark, [*items, (None, passage)]))
    quote = " ".join(passage.split()[12:27])
    docs = add_conflicting_columns(
        table(spark, [(9, quote), (8, quote), (7, None), (None, prose(2, 20))])
    )
    expected_clean = [(3, False, None), (4, False, None)]
    assert collect_sorted(flag_leaked_items(docs, items)) == [
        (1, True, 8),
        (2, True, 8),
        *expected_clean,
    ]
    assert (
        collect_sorted(flag_leaked_items(table(spark, []), items), "leaked")
        == [(False,)] * 4
    )
    assert collect_sorted(flag_leaked_items(docs, benchmark(spark, []))) == []


def test_empty_tables_produce_no_overlaps(spark):
    rows = [(1, prose(1, 20))]
    assert collect_sorted(
        flag_contaminated(table(spark, rows), benchmark(spark, []))
    ) == [(1, False, 0)]
    assert (
        collect_sorted(flag_contaminated(table(spark, []), benchmark(spark, rows)))
        == []
    )


def test_query_flags_documents_quoting_benchmark(spark, sample):
    flags = dict(
        collect_sorted(
            queries.benchmark_contamination(spark, sample), "doc_id", "contaminated"
        )
    )
    quoting_doc_ids = run_sql(sample, sql.QUOTING_DOCUMENTS)["doc_id"].to_pylist()
    assert quoting_doc_ids and all(flags[doc_id] for doc_id in quoting_doc_ids)
    assert sum(flags.values()) <= 1.1 * len(quoting_doc_ids)
