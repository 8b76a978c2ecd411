"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that collide with columns created by the operators, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"bits block col count decoded digest found group label lang_pred lang_score n_tokens".split(),
    *"n_words node payload place quality_score root row score size token_ids windows word".split(),
    "a.b",
    "back`quote",
    "_" * 20,
)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could cause collisions or quoting errors in an operator."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words(seed: object, count: int, vocabulary: int = 10**9) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def prose(seed: object, count: int) -> str:
    return " ".join(words(seed, count))
