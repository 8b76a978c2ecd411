"""A warehouse that stores the tables of all layers under one root directory."""

from functools import partial
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from paymart import schema
from paymart.session import SKEW_SETTINGS, apply_default_settings, run_concurrently
from paymart.storage.files import Folder
from paymart.storage.key_index import KeyIndex
from paymart.storage.manifest import MANIFESTS_FOLDER, Days, IdempotencyToken
from paymart.storage.scratch import new_scratch_location
from paymart.storage.spec import TableSpec
from paymart.storage.table import Table


class TableSource(Protocol):
    """Interface for reading tables from a live warehouse or a snapshot."""

    spark: SparkSession

    def read(self, spec: TableSpec, days: Days | None = None) -> DataFrame:
        """Read a table, optionally filtered to `days`."""

    def key_index(self, spec: TableSpec) -> KeyIndex | None:
        """Return the table's bucketed key index, or None if it is missing or stale."""


class Warehouse:
    """The tables under `root`. All sessions that open the same root see the same data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[TableSpec, Table] = {}
        apply_default_settings(spark, SKEW_SETTINGS)

    @classmethod
    def working_copy(cls, source: TableSource, *specs: TableSpec) -> Self:
        """Create a warehouse in the checkpoint directory with the given tables from `source`."""
        warehouse = cls(source.spark, new_scratch_location(source.spark, "warehouse"))
        warehouse.restore(source, *specs)
        return warehouse

    def exists(self) -> bool:
        """Return whether any table exists under the root."""
        return bool(self.stored_tables())

    def stored_tables(self) -> list[Table]:
        """List all tables under the root, without schemas, for file-level maintenance."""
        manifest_dirs = Folder(self.spark, self.root).paths(f"*/{MANIFESTS_FOLDER}")
        return [
            self.table(TableSpec(path.split("/")[-2], ())) for path in manifest_dirs
        ]

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(self.spark, spec, f"{self.root}/{spec.name}")
        return self._tables[spec]

    def read(self, spec: TableSpec, days: Days | None = None) -> DataFrame:
        """Read a table, optionally filtered to `days`. `date_column` filters also prune partitions."""
        return self.table(spec).read_with_date(days)

    def key_index(self, spec: TableSpec) -> KeyIndex | None:
        return KeyIndex.current(self.table(spec))

    def written_tables(self) -> list[Table]:
        """Return the tables modified through this instance."""
        return [table for table in self._tables.values() if table.was_written]

    def ensure_tables(self) -> None:
        """Create any missing tables in all three layers."""
        for specs in schema.LAYERS.values():
            for spec in specs:
                self.table(spec).ensure()

    def restore(self, source: TableSource, *specs: TableSpec) -> None:
        """Copy tables into this warehouse's layout, preserving ids. Each is restored only once."""
        copy_tasks = [
            partial(
                self.table(spec).append, source.read(spec), IdempotencyToken("restore")
            )
            for spec in specs
        ]
        run_concurrently(self.spark, copy_tasks)
