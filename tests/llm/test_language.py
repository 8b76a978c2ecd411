import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paymart.llm import queries
from paymart.llm.corpus import read_table
from paymart.llm.language import fit_profiles, identify_language
from tests.llm.corpus import table, add_conflicting_columns
from tests.rows import collect_sorted

LABELLED_TEXT_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})
# Synthetic test sentences.
SENTENCES = [
    (
        "en",
        "the weather in the north is rather cold, and the children play in the house",
    ),
    (
        "de",
        "die Kinder spielen im Haus, denn das Wetter ist schlecht und die Straßen sind glatt",
    ),
    ("ru", "погода на севере холодная, и дети играют в доме"),
    ("zh", "北方的天气很冷，孩子们在家里玩"),
    ("digits", "123 456"),
    ("en", None),
    (None, "a text without a label"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(
        add_conflicting_columns(table(spark, SENTENCES, LABELLED_TEXT_SCHEMA))
    )


def test_profiles_do_not_depend_on_order_or_partitioning(spark, profiles):
    refitted = fit_profiles(
        table(spark, SENTENCES[::-1], LABELLED_TEXT_SCHEMA).coalesce(1)
    )
    assert refitted.languages == profiles.languages == ("de", "en", "ru", "zh")
    assert np.array_equal(refitted.prototypes, profiles.prototypes)


def test_handles_edge_case_rows(spark, profiles):
    large_alphabet_text = (
        "".join(map(chr, range(0x5000, 0x7000))) + SENTENCES[3][1] * 2000
    )
    expected = [
        (None, "THE COLD WEATHER", "en"),
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 = 15!", "und"),
        (4, "холодная погода", "ru"),
        (4, "холодная погода", "ru"),
        (5, "12 " * 400_000 + "die schlechten Straßen", "de"),
        (6, large_alphabet_text, "zh"),
    ]
    predictions = identify_language(
        add_conflicting_columns(table(spark, [row[:2] for row in expected])), profiles
    )
    actual = collect_sorted(predictions, "doc_id", "text", "lang_pred", "lang_score")
    assert [row[:3] for row in actual] == expected
    assert all(
        score == 0 if lang == "und" else 0.2 < score <= 1 for *_, lang, score in actual
    )


def test_letter_order_matters_and_ties_break_alphabetically(spark):
    labelled = table(
        spark,
        [("b", "abcd"), ("a", "abcd"), ("mirrored", "dcba")],
        LABELLED_TEXT_SCHEMA,
    )
    predictions = identify_language(labelled, fit_profiles(labelled))
    assert collect_sorted(predictions, "lang", "lang_pred") == [
        ("a", "a"),
        ("b", "a"),
        ("mirrored", "mirrored"),
    ]


def test_handles_empty_training_data_and_empty_input(spark, profiles):
    empty_profiles = fit_profiles(table(spark, [], LABELLED_TEXT_SCHEMA))
    assert collect_sorted(
        identify_language(table(spark, [(1, "the")]), empty_profiles)
    ) == [(1, "the", "und", 0)]
    assert collect_sorted(identify_language(table(spark, []), profiles)) == []


def test_identifies_language_of_held_out_documents(spark, sample):
    predictions = queries.document_languages(spark, sample).where("held_out")
    predictions = predictions.join(read_table(spark, sample, "documents"), "doc_id")
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
