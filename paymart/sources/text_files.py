"""Line-based text file I/O that tracks each line's source file and position."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

# Spark's folder name for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the `file_name`, `raw_line` and `block` of each line in a file or folder at any URI."""
    return _load_lines(spark.read, location)


def watch_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines from files as they land in a folder, with the same schema as `read_lines`."""
    return _load_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write numbered lines, such as repaired rejects, as text files that can be reloaded.

    Each file becomes a folder of ordered part files, so large files are written in parallel.
    """
    sort_cols = ["file_name", "line_no"]
    sorted_df = lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df.select("file_name", "raw_line").write.partitionBy("file_name").text(
        folder
    )


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a `position` that increments within each block. Apply directly to the reader's output."""
    return lines.withColumn("position", F.monotonically_increasing_id())


def with_line_numbers(lines: DataFrame, condition: Column) -> DataFrame:
    """Return the lines matching `condition`, each with its 1-based `line_no`.

    `lines` must already be materialized with positions. File blocks are read in parallel, so no
    task knows its starting line number; offsets come from a running sum of per-block line counts.
    """
    block_window = Window.partitionBy("block.file").orderBy("block.part", "block.start")
    offset = (
        F.sum("lines").over(block_window) - F.col("lines") - F.col("first_position") + 1
    )
    block_offsets = (
        lines.groupBy("block")
        .agg(F.count("*").alias("lines"), F.min("position").alias("first_position"))
        .select("block", offset.alias("offset"))
    )
    line_no = F.col("position") + F.col("offset")
    return (
        lines.where(condition)
        .join(block_offsets, "block")
        .withColumn("line_no", line_no)
    )


def _load_lines(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    lines = reader.text(location, lineSep="\n", recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    basename = F.col("_metadata.file_name")
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    is_part_file = parent.startswith("file_name=")
    # Decode twice: Spark escapes the partition value in the folder name, then URI-encodes the path.
    partition_value = _unescape_name(_unescape_name(F.substring_index(parent, "=", -1)))
    file_name = (
        F.when(parent == f"file_name={HIVE_DEFAULT_PARTITION}", "")
        .when(is_part_file, partition_value)
        .otherwise(_unescape_name(basename))
    )
    block = F.struct(
        F.when(is_part_file, F.replace(path, basename)).otherwise(path).alias("file"),
        basename.alias("part"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    return lines.select(file_name, "value", block).toDF(
        "file_name", "raw_line", "block"
    )


def _unescape_name(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
