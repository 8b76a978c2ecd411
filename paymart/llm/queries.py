"""Queries that run each corpus operator on a full table and return a compact result per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import bpe, warc
from paymart.llm.context_mixing import fit_byte_model
from paymart.llm.corpus import in_fold, load_multilingual_vocabulary, read_table
from paymart.llm.decontamination import flag_contaminated
from paymart.llm.frames import sanitise_text
from paymart.llm.html_text import extract_main_text
from paymart.llm.language import fit_profiles, identify_language
from paymart.llm.near_duplicates import cluster_near_duplicates
from paymart.llm.neighbour_graph import build_index
from paymart.llm.neighbour_search import search_to_recall
from paymart.llm.quality import fit_quality_model, score_quality
from paymart.llm.substrings import remove_repeated_substrings
from paymart.llm.unigrams import fit_unigrams, score_unigrams
from paymart.storage.scratch import new_scratch_location


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return word counts and a hash of the rest."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(sanitise_text(), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    score = F.col("quality_score")
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vec_id divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return search_to_recall(
        build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page, removing boilerplate."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_language(docs, fit_profiles(docs.where(~held_out)))
    score = F.col("lang_score").alias("score")
    return predictions.select("doc_id", held_out.alias("held_out"), "lang_pred", score)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under context mixing and a unigram baseline."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(2, 7)
    train_docs = docs.where(~held_out)
    unigram_model = fit_unigrams(train_docs)
    byte_model = fit_byte_model(train_docs)
    return score_unigrams(docs, unigram_model, beside=byte_model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-F.col("bits") * F.log10(F.lit(2))).alias("score"),
        "bits_per_byte",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode_and_decode(
        docs, load_multilingual_vocabulary(), packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark 13-gram with at most two words changed."""
    docs = read_table(spark, folder, "documents")
    return flag_contaminated(docs, read_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, identified by its smallest doc_id."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the record metadata."""
    archive_path = new_scratch_location(spark, "archive")
    warc.write_archive(read_table(spark, folder, "pages"), archive_path)
    records = warc.read_archive(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
