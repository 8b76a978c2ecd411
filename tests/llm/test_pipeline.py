import random
from string import ascii_lowercase

import pyarrow as pa
import pytest

import corpus_pipeline
from paymart.llm import stages
from paymart.llm.corpus import read_table
from tests.llm.corpus import DOCUMENT_SCHEMA, table, add_conflicting_columns
from tests.rows import collect_sorted

CORPUS_SCHEMA = pa.schema(
    [*DOCUMENT_SCHEMA, ("lang", pa.string()), ("n_chars", pa.int64())]
)


def generate_sentence(seed: int, word_count: int) -> str:
    """Generate text in a synthetic language."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(word_count))


def write_corpus(spark, folder, texts) -> str:
    rows = [
        (doc_id, text, "xx" if doc_id else None, text and len(text) or None)
        for doc_id, text in texts
    ]
    add_conflicting_columns(table(spark, rows, CORPUS_SCHEMA)).write.parquet(
        str(folder / "documents.parquet")
    )
    benchmark = table(spark, [(1, generate_sentence(99, 30))]).toDF("item_id", "text")
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_text = generate_sentence(1, 200)
    passage = generate_sentence(2, 60)
    long_text = generate_sentence(3, 150_000)
    text_with_passage = f"{generate_sentence(4, 100)}\n{passage}"
    unique_text = generate_sentence(5, 100)
    texts = [
        *[(0, clean_text)] * 2,
        (1, None),
        (2, ""),
        (3, "404 %%% 17"),
        (4, clean_text),
        (5, f"{clean_text} bakeli"),
        (6, text_with_passage),
        (7, f"{passage}\n{unique_text}"),
        (8, passage),
        (9, f"{generate_sentence(6, 100)} {generate_sentence(99, 30)}"),
        (10, long_text),
        (None, generate_sentence(7, 100)),
    ]
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    expected = [
        (0, clean_text),
        (6, text_with_passage),
        (7, unique_text),
        (10, long_text),
    ]
    extra_columns = "row", "lang_score", "n_words"
    actual = collect_sorted(
        result, "doc_id", "text", "n_chars", "round_trip", *extra_columns
    )
    assert actual == [
        (doc_id, text, len(text), True, *["extra"] * 3) for doc_id, text in expected
    ]
    assert result.where("n_tokens = size(token_ids) AND n_tokens > 0").count() == len(
        expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_schema_on_empty_input(spark, tmp_path, name, stage):
    corpus_dir = write_corpus(spark, tmp_path, [])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = stage(spark, docs, corpus_dir)
    assert result.collect() == []
    assert stage is stages.tokenize or result.dtypes == docs.dtypes


def test_language_filter_is_noop_without_labels(spark):
    docs = table(
        spark,
        [(1, "123", None, 3), (2, generate_sentence(1, 5), None, None)],
        CORPUS_SCHEMA,
    )
    assert collect_sorted(
        stages.keep_known_languages(spark, docs, "")
    ) == collect_sorted(docs)


def test_language_filter_drops_long_unknown_texts_and_keeps_single_known_words(
    spark, sample
):
    # The Finnish and Italian passages and the random letters are synthetic test data.
    rng = random.Random(1)
    unknown_texts = [
        "Aamulla kalastaja souti hiljaisen järven yli ja katseli, kuinka aurinko nousi metsän "
        "takaa. Rannalla odottivat lapset, jotka olivat keränneet koriinsa marjoja ja sieniä. "
        "Illalla koko perhe istui saunan portailla ja puhui tulevan talven pitkistä öistä.",
        "Ogni mattina il pescatore attraversava il lago silenzioso e guardava il sole sorgere "
        "dietro gli alberi. Sulla riva lo aspettavano i bambini, che avevano raccolto funghi e "
        "frutti di bosco. Più tardi tutta la famiglia parlava a lungo del prossimo viaggio.",
        " ".join("".join(rng.choices(ascii_lowercase, k=5)) for _ in range(2000)),
    ]
    known_words = ["Von.", "the", "und"]
    rows = [(-1, text, None, None) for text in unknown_texts + known_words] + [
        (-1, unknown_texts[2], "en", None)
    ]
    docs = read_table(spark, sample, "documents").select(CORPUS_SCHEMA.names)
    filtered = stages.keep_known_languages(
        spark, docs.union(table(spark, rows, CORPUS_SCHEMA)), sample
    )
    assert collect_sorted(filtered.where("doc_id = -1"), "text") == [
        (text,) for text in known_words
    ]


def test_main_writes_output_and_logs_row_counts(spark, tmp_path, monkeypatch, caplog):
    table(spark, [(1, "a"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    stub_stages = [
        ("all", lambda _, docs, __: docs),
        ("texts", lambda _, docs, __: docs.dropna()),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    with caplog.at_level("INFO", "paymart"):
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "encoded")])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "encoded"))) == [(1, "a")]
    assert {"all kept 2 documents", "texts kept 1 documents"} <= set(caplog.messages)
