"""A Parquet table with atomic commits.

Spark's overwrite modes cannot replace a partition safely: a static overwrite loses the old data if
the job fails, and a dynamic one keeps it if the new partition is empty. Instead, every change goes
to a new directory, and a small manifest, written last, lists the table's directories. Data files
are never modified or deleted, so readers get snapshot isolation.

A table supports only one writer at a time.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from itertools import groupby
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paymart.functions.times import date_of, is_on_days
from paymart.session import default_settings
from paymart.storage.files import Folder, UniqueFolder
from paymart.storage.layout import (
    MAX_FOLDERS,
    build_compressed_writer,
    select_folders_to_merge,
    repartition_by_day,
)
from paymart.storage.manifest import (
    NULL_DATE_PARTITION,
    Days,
    Manifest,
    ManifestLog,
    Partition,
    IdempotencyToken,
    get_partition_days,
)
from paymart.storage.spec import Field, TableSpec
from paymart.storage.views import show_folders

# Listing a few months of partitions on the driver is faster than launching a listing job.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "128"}
# Records where a table is registered in the catalog and which version was last synced.
CATALOG_METADATA_KEY = "catalog"


@dataclass(frozen=True)
class UncommittedWrite:
    """A completed write that has not yet been committed to a table."""

    folder: UniqueFolder
    partitions: list[Partition]
    row_count: int
    figures: dict[str, Any]


class Table:
    """The table defined by `spec` and stored at `location`."""

    def __init__(self, spark: SparkSession, spec: TableSpec, location: str):
        self.spark = spark
        self.spec = spec
        self._manifests = ManifestLog(spark, location)
        self.location = self._manifests.location
        self.was_written = False

    def manifest(self) -> Manifest:
        """Return the current manifest. Version 0 means the table does not exist yet."""
        return self._manifests.current()

    def ensure(self) -> Self:
        """Create an empty table if it does not exist. Any write also creates the table."""
        if self.manifest().version == 0:
            self.publish(Manifest())
        return self

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the whole table, or only `days`, pruning partitions that do not cover them."""
        partitions = self.manifest().covering(days)
        df = self.scan(partitions)
        if days is not None and any(partition.is_group for partition in partitions):
            return df.where(is_on_days(self.spec.dated_by, days))
        return df

    def read_with_date(self, days: Days | None = None) -> DataFrame:
        """Like `read`, but include the table's `date_column` so that filters on it can skip data.

        Daily partitions are pruned. Monthly and yearly partitions are sorted by time, so predicate
        pushdown can use their Parquet statistics.
        """
        if not self.spec.dated_by:
            return self.read()
        dated_by = self.spec.dated_by
        partitions = self.manifest().covering(days)
        daily_paths = sorted(
            partition.path for partition in partitions if not partition.is_group
        )
        paths_by_base = groupby(daily_paths, lambda path: path.rsplit("/", 2)[0])
        scans = [
            self._scan_days(base_path, paths) for base_path, paths in paths_by_base
        ]
        if (
            compacted := [partition for partition in partitions if partition.is_group]
        ) or not scans:
            df = self.scan(compacted).withColumn(
                self.spec.date_column, date_of(dated_by)
            )
            scans.append(df if days is None else df.where(is_on_days(dated_by, days)))
        return reduce(DataFrame.union, scans)

    def days(self) -> list[date]:
        """Return the dates covered by the table's partitions, without scanning any data."""
        return get_partition_days(self.manifest().partitions)

    def periods(self) -> set[str]:
        """Return the partition periods (days, months and years) of a date-partitioned table."""
        return {
            period for period, _ in self.manifest().partitions if self.spec.dated_by
        }

    def days_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct partition dates in `df`, with None for null dates."""
        return [
            day
            for (day,) in df.select(date_of(self.spec.dated_by)).distinct().collect()
        ]

    def append(
        self, df: DataFrame, stamp: IdempotencyToken | None = None, gather: bool = True
    ) -> int:
        """Append `df` atomically and return the number of rows added."""
        base = self.manifest()
        if base.has(stamp):
            return 0
        pending_write = self.write_aside(df, gather=gather)
        self.extend(base, pending_write.partitions, [stamp])
        return pending_write.row_count

    def extend(
        self,
        base: Manifest,
        new_partitions: Collection[Partition],
        stamps: Iterable[IdempotencyToken | None] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit partitions from `write_aside`, then compact to bound the directory count."""
        self.publish(base, add=new_partitions, stamps=stamps, notes=notes)
        self.merge_small_folders()

    def merge_small_folders(self) -> None:
        """Compact the smallest directories of each period that has more than `MAX_FOLDERS`."""
        base, to_compact = self.manifest(), []
        for period, count in Counter(period for period, _ in base.partitions).items():
            if count > MAX_FOLDERS:
                candidates = [
                    partition
                    for partition in base.partitions
                    if partition.period == period
                ]
                sizes = {
                    partition: Folder(self.spark, partition.path).size()
                    for partition in candidates
                }
                to_compact += select_folders_to_merge(sizes)
        if to_compact:
            self.regroup(
                base, {partition: partition.period for partition in to_compact}
            )

    def regroup(self, base: Manifest, periods: Mapping[Partition, str]) -> None:
        """Compact partitions into one directory per target period, without changing any rows."""
        if not self.spec.dated_by:
            pending_write = self.write_aside(self.scan(periods))
        else:
            date_str = date_of(self.spec.dated_by).cast("string")
            scans = []
            for length in set(map(len, periods.values())):
                same_grain = [
                    partition
                    for partition in periods
                    if len(periods[partition]) == length
                ]
                scans.append(
                    self.scan(same_grain).withColumn(
                        "period", F.substring(date_str, 1, length)
                    )
                )
            pending_write = self.write_aside(
                reduce(DataFrame.union, scans), F.col("period")
            )
        self.publish(base, add=pending_write.partitions, remove=periods, same_rows=True)

    def replace(
        self,
        df: DataFrame,
        days: Days | None = None,
        stamp: IdempotencyToken | None = None,
        notes: Mapping[str, Any] | None = None,
        gather: bool = True,
    ) -> int:
        """Overwrite `days`, or the whole table, with `df`. Days without new rows are emptied."""
        if self.manifest().has(stamp):
            return 0
        base = self.manifest() if days is None else self.isolate(days)
        pending_write = self.write_aside(df, gather=gather)
        new_partitions = pending_write.partitions
        if Manifest(partitions=tuple(new_partitions)).covering(days) != new_partitions:
            raise ValueError(
                f"rows for {self.spec.name} lie outside the days to replace"
            )
        self.publish(
            base,
            add=new_partitions,
            remove=base.covering(days),
            stamps=[stamp],
            notes=notes,
        )
        return pending_write.row_count

    def isolate(self, days: Days) -> Manifest:
        """Split the months and years that hold any of the days back into daily folders."""
        base = self.manifest()
        compacted = [
            partition for partition in base.covering(days) if partition.is_group
        ]
        if not compacted:
            return base
        daily_partitions = self.write_aside(self.scan(compacted)).partitions
        return self.publish(
            base, add=daily_partitions, remove=compacted, same_rows=True
        )

    def scan(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions."""
        if not partitions:
            return self._conform(
                self.spark.range(0), absent=self.spec.stored_fields
            ).limit(0)
        paths = [partition.path for partition in partitions]
        with default_settings(self.spark, LISTING_SETTINGS):
            return self.spark.read.schema(self.spec.schema).parquet(*paths)

    def write_aside(
        self,
        df: DataFrame,
        period: Column | None = None,
        gather: bool = True,
        derived: Mapping[str, Column] | None = None,
        **figures: Column,
    ) -> UncommittedWrite:
        """Write `df` in the table's layout without committing it.

        `period` overrides the default daily partition value. Disabling `gather` skips the shuffle
        that prevents small files; use it when tasks are well sized and span only a day or two.
        `derived` columns are computed from the other columns after that shuffle.
        `figures` are small aggregate metrics observed during the write.
        """
        spec = self.spec
        target = UniqueFolder(self.spark, f"{self.location}/data")
        absent = [field for field in spec.bookkeeping if field.name not in df.columns]
        absent += map(spec.field, derived or ())
        partition_columns = [spec.partition_name] if spec.dated_by else []
        if partition_columns:
            period = date_of(spec.dated_by) if period is None else period
            df = self._conform(
                df.withColumn(spec.partition_name, period), absent, *partition_columns
            )
            if gather or spec.small_days:
                df = repartition_by_day(
                    df, spec.partition_name, spec.dated_by, spec.small_days
                )
        else:
            df = self._conform(df.hint("rebalance") if gather else df, absent)
        if derived:
            df = df.withColumns(dict(derived))
        observation = Observation()
        metric_exprs = [expr.alias(name) for name, expr in figures.items()]
        df = df.observe(observation, F.count("*").alias("rows"), *metric_exprs)
        if spec.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, *spec.sorted_by)
        build_compressed_writer(df).partitionBy(*partition_columns).parquet(
            target.location
        )

        metrics = dict(observation.get)
        row_count = metrics.pop("rows")
        if partition_columns:
            partition_paths = target.paths(f"{spec.partition_name}=*")
            partitions = [
                Partition(path.rpartition("=")[2], path) for path in partition_paths
            ]
        else:
            partitions = (
                [Partition(NULL_DATE_PARTITION, target.location)] if row_count else []
            )
        if not partitions:
            target.discard()
        return UncommittedWrite(target, partitions, row_count, metrics)

    def written_folders(self) -> list[str]:
        """List all of the table's data directories, including those no manifest references."""
        data_dir = Folder(self.spark, f"{self.location}/data")
        partition_paths = data_dir.paths("*/*=*")
        parent_paths = {path.rpartition("/")[0] for path in partition_paths}
        return partition_paths + [
            path for path in data_dir.paths("*") if path not in parent_paths
        ]

    def publish(
        self,
        base: Manifest,
        add: Iterable[Partition] = (),
        remove: Iterable[Partition] = (),
        stamps: Iterable[IdempotencyToken | None] = (),
        notes: Mapping[str, Any] | None = None,
        same_rows: bool = False,
    ) -> Manifest:
        """Commit the version after `base`, then sync the catalog if the table is registered.

        Raises FileExistsError if another writer has already committed that version.
        """
        partitions = tuple(sorted(set(base.partitions).difference(remove).union(add)))
        metadata = {**base.notes, **dict(filter(None, stamps)), **(notes or {})}
        rows_unchanged = same_rows or partitions == base.partitions
        rows_version = base.rows_version if rows_unchanged else base.version + 1
        self._manifests.write(
            Manifest(base.version + 1, partitions, metadata, rows_version)
        )
        self.was_written = True
        return self.update_catalog()

    def register(self, namespace: str) -> Manifest:
        """Register the table in a catalog namespace. Later commits keep it in sync."""
        base = self.ensure().manifest()
        catalog_partitions = self.shown_partitions()
        show_folders(
            self.spark,
            namespace,
            self.spec,
            self.location,
            base.partitions,
            catalog_partitions,
        )
        if namespace == self._catalog_note(base).get(
            "namespace"
        ) and catalog_partitions == {*base.partitions}:
            return base
        metadata = {
            "location": self.location,
            "namespace": namespace,
            "version": base.version,
        }
        new_manifest = replace(
            base,
            version=base.version + 1,
            notes={**base.notes, CATALOG_METADATA_KEY: metadata},
        )
        self._manifests.write(new_manifest)
        return new_manifest

    def update_catalog(self) -> Manifest:
        """Sync the catalog if the table is registered, and return the current manifest."""
        base = self.manifest()
        metadata = self._catalog_note(base)
        if (
            metadata
            and self._manifests.read(metadata["version"]).partitions != base.partitions
        ):
            return self.register(metadata["namespace"])
        return base

    def shown_partitions(self) -> set[Partition]:
        """Return all partitions the catalog may reference, even after an interrupted sync."""
        base = self.manifest()
        first_version = self._catalog_note(base).get("version", base.version + 1)
        manifests = map(self._manifests.read, range(first_version, base.version + 1))
        return {
            partition for manifest in manifests for partition in manifest.partitions
        }

    def _catalog_note(self, manifest: Manifest) -> dict[str, Any]:
        """Return the catalog metadata if it was recorded for this table's location.

        The check prevents a copied warehouse from taking over the original's catalog entry.
        """
        metadata = manifest.notes.get(CATALOG_METADATA_KEY, {})
        return metadata if metadata.get("location") == self.location else {}

    def _scan_days(self, base_path: str, paths: Iterable[str]) -> DataFrame:
        """Read daily directories from multiple writes under `base_path` as one partitioned table."""
        spec = self.spec
        reader = self.spark.read.schema(f"{spec.schema}, {spec.partition_name} date")
        with default_settings(self.spark, LISTING_SETTINGS):
            df = reader.options(
                basePath=base_path, ignoreInvalidPartitionPaths=True
            ).parquet(*paths)
        if spec.date_column == spec.partition_name:
            return df
        return df.withColumn(spec.dated_by, F.col(spec.partition_name)).drop(
            spec.partition_name
        )

    def _conform(
        self, df: DataFrame, absent: Collection[Field], *extra_columns: str
    ) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({'NULL' if field in absent else field.name} AS {field.type})"
                f" AS {field.name}"
                for field in self.spec.stored_fields
            ),
            *extra_columns,
        )
