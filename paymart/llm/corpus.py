"""Corpus table readers and helpers shared by queries and pipeline stages."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.bpe import Vocabulary, read_vocabulary

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether doc_id hashes to `fold`. Folds are deterministic, and null ids match none."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def load_multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from `folder`, defaulting to $TOKENIZER_DIR."""
    return read_vocabulary(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
