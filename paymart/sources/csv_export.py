"""Daily CSV extracts of the event log: UTF-8, no header, one folder per day.

Records are formatted with column expressions, because Spark's CSV writer options cannot express
the format: minimal quoting, and fractional seconds only when they are non-zero.
"""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from paymart import schema
from paymart.functions.times import iso_timestamp
from paymart.operators.runs import DailyRuns
from paymart.storage.layout import repartition_by_day

log = logging.getLogger(__name__)

# Text fields containing any of these characters are enclosed in double quotes.
SPECIAL_CHARACTERS = ',"\r\n'


def export_events(events: DataFrame, folder: str, runs: DailyRuns) -> int:
    """Write each run's events, unvalidated, to `<folder>/extract_day=<day>`; return the row count.

    Re-exporting a day overwrites only that day's partition. Days without rows are not written,
    so any existing extract for them is preserved.
    """
    write_metrics = Observation()
    (
        repartition_by_day(
            runs.assign(events, "transaction_dt"), "load_day", "transaction_dt"
        )
        .withColumn("transaction_dt", iso_timestamp("transaction_dt"))
        .select(F.col("load_day").alias("extract_day"), _format_record().alias("line"))
        .observe(write_metrics, F.count("*").alias("records"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_day")
        .text(folder, lineSep="\n")
    )
    log.info("exported %d events to %s", write_metrics.get["records"], folder)
    return write_metrics.get["records"]


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `extract_day` and `line` of every exported record, exactly as it was written.

    Files are read line by line and multiline records are reassembled: a line preceded by an odd
    number of quotes in its file continues the previous record.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    extract_day = F.regexp_extract("file_path", "extract_day=([^/]+)/[^/]+$", 1).cast(
        "date"
    )
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    running_window = Window.partitionBy("file_path").orderBy("place")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    record_lines = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    return (
        lines.select("*", "_metadata.file_path", line_position.alias("place"))
        .withColumn(
            "opens_record",
            (F.sum(quote_count).over(running_window) - quote_count) % 2 == 0,
        )
        .withColumn("record", F.count_if("opens_record").over(running_window))
        .groupBy("file_path", "record")
        .agg(F.array_join(record_lines, "\n").alias("line"))
        .select(extract_day.alias("extract_day"), "line")
    )


def _format_record() -> Column:
    fields = [
        (
            _quote_field(field.name)
            if field.type == schema.TEXT
            else F.col(field.name).cast("string")
        )
        for field in schema.EVENTS.fields
    ]
    return F.concat_ws(",", *(F.coalesce(field, F.lit("")) for field in fields))


def _quote_field(column: str) -> Column:
    text, quote = F.col(column), F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(
        reduce(or_, map(text.contains, SPECIAL_CHARACTERS)), quoted
    ).otherwise(text)
