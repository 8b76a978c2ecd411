"""Pipeline stages that turn raw documents into token ids. Each takes (spark, docs, folder).

Every stage except `tokenize` returns its input columns. Empty input produces empty output.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import bpe, decontamination, language, near_duplicates, substrings
from paymart.llm.corpus import load_multilingual_vocabulary, read_table
from paymart.llm.frames import column_named, sanitise_text
from paymart.storage.scratch import ScratchSpace, save

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on the documents in `folder`, materialising each result as Parquet."""
    docs = read_table(spark, folder, "documents")
    with ScratchSpace(spark) as scratch:
        for stage_number, (name, stage) in enumerate(stages, 1):
            write = save if stage_number == len(stages) else scratch.save
            saved = write(stage(spark, docs, folder))
            log.info("%s kept %d documents", name, saved.count)
            docs = saved.rows
    return docs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that match none of the language profiles fitted on the `lang` labels.

    Each text is compared with labelled texts of similar length. Null texts and texts with no
    letters are dropped. If no text is labelled, there are no profiles and all documents are kept.
    """
    profiles = language.fit_profiles(docs)
    if not profiles.languages:
        return docs
    thresholds = language.fit_thresholds(docs, profiles)
    flagged = language.flag_known_language(
        _wrap_row_in_struct(docs), profiles, thresholds
    )
    return flagged.where("lang_known").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest doc_id. Drop null ids."""
    return near_duplicates.remove_near_duplicates(docs).select(
        *map(column_named, docs.columns)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose all words.

    `n_chars` is recomputed for modified texts. Null ids are dropped and rows are deduplicated by id.
    """
    other_columns = F.struct(
        *(column_named(name) for name in docs.columns if name != "text")
    )
    deduplicated = substrings.remove_repeated_substrings(
        docs.select("doc_id", "text", other_columns.alias("row"))
    )
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered = deduplicated.where(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered.select(*(value.alias(name) for name, value in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that overlap an item in the folder's benchmark table or have a null id."""
    decontaminated = decontamination.remove_contaminated(
        docs, read_table(spark, folder, "benchmark")
    )
    return decontaminated.select(*map(column_named, docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text).

    All rows are kept, and null text yields no tokens. Existing columns with these names are
    overwritten.
    """
    decoded = bpe.encode_and_decode(
        _wrap_row_in_struct(docs), load_multilingual_vocabulary()
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.col("decoded") == sanitise_text().cast("binary"),
    }
    return decoded.select(*(value.alias(name) for name, value in columns.items()))


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))
