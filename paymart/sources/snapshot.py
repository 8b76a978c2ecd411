"""Readers for snapshots: folders with one Parquet export per raw input or warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from paymart import schema
from paymart.functions.times import is_on_days
from paymart.session import SKEW_SETTINGS, apply_default_settings
from paymart.storage.manifest import Days
from paymart.storage.spec import TableSpec
from paymart.storage.warehouse import TableSource, Warehouse

# Warehouse tables that have a different name in a snapshot.
EXPORT_NAMES = {
    schema.STAGED_EVENTS.name: schema.EVENTS.name,
    schema.STAGED_QUOTES.name: schema.QUOTES.name,
    schema.MART.name: "published_metrics",
}


class Snapshot:
    """Read-only access to `<folder>/<table>.parquet`, with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        apply_default_settings(spark, SKEW_SETTINGS)

    def location(self, spec: TableSpec) -> str:
        """Return the path of a table's Parquet file or folder."""
        return f"{self.folder}/{EXPORT_NAMES.get(spec.name, spec.name)}.parquet"

    def read(self, spec: TableSpec, days: Days | None = None) -> DataFrame:
        """Read a table, optionally filtered to `days`. Missing audit columns are null."""
        df = self.spark.read.schema(spec.schema).parquet(self.location(spec))
        return df if days is None else df.where(is_on_days(spec.dated_by, days))

    def key_index(self, spec: TableSpec) -> None:
        """Return None, since snapshots have no key index."""


def open_tables(spark: SparkSession, folder: str) -> TableSource:
    """Open `folder` as a live warehouse if it contains one, otherwise as a snapshot."""
    warehouse = Warehouse(spark, folder)
    return warehouse if warehouse.exists() else Snapshot(spark, folder)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read a snapshot's source events or a warehouse's staged events."""
    return (
        open_tables(spark, folder)
        .read(schema.STAGED_EVENTS)
        .select(schema.EVENTS.columns)
    )


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged exchange rate history from a snapshot or a warehouse."""
    return (
        open_tables(spark, folder)
        .read(schema.STAGED_QUOTES)
        .select(schema.QUOTES.columns)
    )


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the status fact table from a snapshot or a warehouse."""
    return open_tables(spark, folder).read(schema.FACTS).select(schema.FACTS.columns)
