"""Apply vectorised functions to DataFrame columns in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paymart.llm.arrays import sizes_to_offsets, changes
from paymart.session import SKEW_SETTINGS, apply_default_settings, default_settings
from paymart.storage.scratch import ScratchSpace

Columns = Sequence[pa.Array | np.ndarray | list]

CHUNK_SIZE = 2**20
# Fixed overhead added to each row's size, which caps the number of short rows per chunk.
ROW_OVERHEAD = 256
BATCH_BYTES = 4 * 2**20
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_chunks(
    batches: Iterable[Columns], size: int = CHUNK_SIZE
) -> Iterator[list[pa.Array]]:
    """Yield chunks of whole rows, each with about `size` bytes or elements in the first column."""
    for columns in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        row_sizes = length_func(columns[0]).fill_null(0).to_numpy() + ROW_OVERHEAD
        chunk_starts = np.flatnonzero(changes(sizes_to_offsets(row_sizes)[:-1] // size))
        for start, end in pairwise([*chunk_starts, len(row_sizes)]):
            yield [column[start:end] for column in columns]


def rebatch_by_group(batches: Iterable[Columns]) -> Iterator[list[pa.Array]]:
    """Rebatch so that consecutive rows with the same first-column value stay in one batch."""
    pending: list[Columns] = []
    for columns in batches:
        last_group_start = np.flatnonzero(changes(columns[0].to_numpy()))[-1]
        if last_group_start or (pending and pending[-1][0][-1] != columns[0][0]):
            pending.append([column[:last_group_start] for column in columns])
            yield [pa.concat_arrays(parts) for parts in zip(*pending)]
            pending = []
        pending.append([column[last_group_start:] for column in columns])
    if pending:
        yield [pa.concat_arrays(parts) for parts in zip(*pending)]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[Columns]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's column batches, producing batches that match `schema_ddl`."""
    schema = _prepare_session_and_schema(df, schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch.columns for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, schema)
        pa.default_memory_pool().release_unused()

    input_names = [f"input_{index}" for index in range(len(df.columns))]
    return df.toDF(*input_names).mapInArrow(process_partition, schema_ddl)


def map_chunks(
    df: DataFrame, func: Callable[..., Columns], schema_ddl: str, size: int = CHUNK_SIZE
) -> DataFrame:
    """Apply `func` to each chunk's columns, producing any number of rows that match `schema_ddl`."""
    return map_batches(
        df,
        lambda batches: (func(*chunk) for chunk in iter_chunks(batches, size)),
        schema_ddl,
    )


def with_fields(
    df: DataFrame,
    func: Callable[..., Columns],
    inputs: Sequence[Column],
    schema_ddl: str,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add columns computed from chunks of `inputs`, overwriting columns with the same names."""
    schema = _prepare_session_and_schema(df, schema_ddl)

    @F.arrow_udf(schema_ddl)
    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks((batch.flatten() for batch in batches), size):
            yield _to_record_batch(func(*chunk), schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    # Wrap the UDF in a generator so the optimizer cannot duplicate it into filters on its output.
    return df.select(
        *_get_other_columns(df, schema.names),
        F.inline(F.array(compute_fields(input_struct))),
    )


def sum_vectors(df: DataFrame, dtype: type = np.float64, max_keys: int = 4096) -> dict:
    """Sum (key, packed vector) rows by key in double precision.

    Raises ValueError if there are more than `max_keys` distinct keys.
    """

    def sum_partition(batches: Iterator[Columns]) -> Iterator[Columns]:
        totals: dict = {}
        for keys, vectors in batches:
            for key, vector in zip(keys.to_pylist(), vectors):
                total = totals.get(key, np.float64(0))
                totals[key] = total + np.frombuffer(vector.as_buffer(), dtype)
        for key, total in totals.items():
            yield [key], [total.astype(dtype).tobytes()]

    key_column, key_type = df.dtypes[0]
    summed_df = map_batches(
        df.repartition(key_column), sum_partition, f"key {key_type}, vector binary"
    )
    totals = summed_df.take(max_keys + 1)
    if len(totals) > max_keys:
        raise ValueError(f"{key_column} has more than {max_keys} distinct values")
    return {key: np.frombuffer(vector, dtype) for key, vector in totals}


@contextmanager
def saved_steps(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield scratch space with shuffle file cleanup enabled, for jobs that checkpoint every step."""
    with ScratchSpace(spark) as scratch, default_settings(spark, SHUFFLE_CLEANUP_CONF):
        yield scratch


def deduplicate_by_id(df: DataFrame, id_column: str, preferring: Column) -> DataFrame:
    """Drop rows with a null id and keep the row with the highest `preferring` value for each id."""
    tiebreaker = F.struct(*_get_other_columns(df, ["text"])).cast("string")
    id_window = Window.partitionBy(id_column).orderBy(preferring.desc(), tiebreaker)
    rank_column = get_temp_column_name(df)
    return (
        df.where(F.col(id_column).isNotNull())
        .repartition(id_column)
        .withColumn(rank_column, F.row_number().over(id_window))
        .where(F.col(rank_column) == 1)
        .drop(rank_column)
    )


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (max(map(len, df.columns)) + 1)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def _get_other_columns(df: DataFrame, excluded_names: Sequence[str]) -> list[Column]:
    return [
        column_named(name) for name in df.columns if name.lower() not in excluded_names
    ]


def _prepare_session_and_schema(df: DataFrame, schema_ddl: str) -> pa.Schema:
    """Apply defaults for unset session configs and parse `schema_ddl` into an Arrow schema."""
    apply_default_settings(df.sparkSession, ARROW_BATCH_CONF | SKEW_SETTINGS)
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
