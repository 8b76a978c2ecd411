"""A query that runs the CSV export on a snapshot and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from paymart.operators.runs import DailyRuns
from paymart.periods import CATCH_UP
from paymart.sources.csv_export import export_events, read_extracts
from paymart.sources.snapshot import read_events
from paymart.storage.scratch import new_scratch_location


def csv_export(
    spark: SparkSession, folder: str, runs: DailyRuns = CATCH_UP
) -> DataFrame:
    """Write one headerless CSV extract per day and return the exported records."""
    output_path = new_scratch_location(spark, "extracts")
    export_events(read_events(spark, folder), output_path, runs)
    return read_extracts(spark, output_path)
