"""A narrow, bucketed index of a table's keys, for joining a batch without shuffling stored keys.

Tables are partitioned by date, but loads look rows up by key. The index is a regular bucketed Spark
table with an entry for each row. An entry's `slot` is the hash of its natural key and determines
its bucket (`segment`). A join shuffles only the batch, regardless of the size of either side.

The table's manifest lists the index partitions, so both are committed atomically. Any data change
that does not update the index makes it stale, and it is ignored until a load rebuilds it.
"""

from dataclasses import dataclass, replace
from datetime import date
from hashlib import blake2s
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.keys import hash_key
from paymart.functions.times import date_of, is_on_days
from paymart.limits import is_large
from paymart.storage.files import Folder
from paymart.storage.layout import select_folders_to_merge
from paymart.storage.manifest import Days
from paymart.storage.table import Table
from paymart.storage.views import to_sql_literal

INDEX_METADATA_KEY = "key index"
NAMESPACE = "paymart_keys"
# Target rows per bucket in a new index, and the growth factor that triggers a rebuild.
SEGMENT_ROWS, MOST_GROWTH = 16_000_000, 8
MIN_SEGMENTS = 4


@dataclass(frozen=True)
class KeyIndex:
    """A key index with `segments` buckets. `parts` maps each partition to its entry count."""

    table: Table
    segments: int
    parts: dict[str, int]

    @classmethod
    def current(cls, table: Table) -> Self | None:
        """Return the table's index, or None if it is missing or stale."""
        manifest = table.manifest()
        metadata = manifest.notes.get(INDEX_METADATA_KEY)
        if metadata and metadata["rows_version"] == manifest.rows_version:
            return cls(table, metadata["segments"], metadata["parts"])
        return None

    @classmethod
    def for_writing(cls, table: Table) -> Self | None:
        """Like `current`, but build the index for a large table or if it is stale or oversized."""
        if not table.spec.indexed:
            return None
        index = cls.current(table)
        metadata = table.manifest().notes.get(INDEX_METADATA_KEY)
        if (
            index
            and sum(index.parts.values()) > MOST_GROWTH * SEGMENT_ROWS * index.segments
        ):
            return cls.build(table)
        if index is None and (metadata or is_large(table.read())):
            return cls.build(table, metadata and metadata["segments"])
        return index

    @classmethod
    def build(cls, table: Table, segments: int | None = None) -> Self:
        """Rebuild the full index. The default bucket count scales with table and cluster size."""
        base_manifest = table.ensure().manifest()
        df = table.read()
        min_buckets = max(table.spark.sparkContext.defaultParallelism, MIN_SEGMENTS)
        index = cls(table, segments or max(min_buckets, df.count() // SEGMENT_ROWS), {})
        index = index._with_part(index._entries_of(df))
        table.publish(base_manifest, notes=index._note(base_manifest.rows_version))
        return index

    def notes_for(self, df: DataFrame) -> dict[str, Any]:
        """Index the rows added by the next table version; return the metadata to commit with it."""
        index = self._with_part(self._entries_of(df))
        if parts_to_merge := select_folders_to_merge(index.parts):
            remaining_parts = {
                name: size
                for name, size in index.parts.items()
                if name not in parts_to_merge
            }
            merged_df = (
                replace(index, parts=dict.fromkeys(parts_to_merge))
                ._stored()
                .select(*self._fields)
            )
            index = replace(index, parts=remaining_parts)._with_part(merged_df)
        return index._note(self.table.manifest().version + 1)

    def entries(self) -> DataFrame:
        """Return the key, id and audit columns of each row, with its `slot` and `segment`."""
        return self._stored().where("by_key")

    def find(self, *key: object) -> DataFrame:
        """Return the distinct entries matching a key's hash, reading only their bucket."""
        matched_df = self.entries().where(F.col("slot") == hash_key(*map(F.lit, key)))
        return matched_df.drop("row_day").distinct()

    def entries_like(self, batch: DataFrame) -> DataFrame:
        """Return the distinct entries for a batch's keys, plus any rare hash collisions."""
        matched_df = self._in_slots(
            self.entries(), batch, hash_key(*self.table.spec.key)
        )
        return matched_df.drop("row_day", "segment").distinct().drop("slot", "by_key")

    def ids_like(self, batch: DataFrame) -> DataFrame:
        """Return the ids in a batch that already exist in the table."""
        id_col = self.table.spec.id
        id_entries = self._stored().where(F.col("slot") == F.col(id_col))
        return self._in_slots(id_entries, batch, F.col(id_col)).select(id_col)

    def days_like(
        self, batch: DataFrame, candidate_days: Days | None = None
    ) -> list[date | None]:
        """Return the days on which the table may contain rows matching a batch's keys."""
        entries = self.entries()
        entries = (
            entries
            if candidate_days is None
            else entries.where(is_on_days("row_day", candidate_days))
        )
        matched_df = self._in_slots(entries, batch, hash_key(*self.table.spec.key))
        return [day for (day,) in matched_df.select("row_day").distinct().collect()]

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by `slot` to match the index buckets, and hint a shuffle hash join."""
        return df.repartition(self.segments, "slot").hint("shuffle_hash")

    def _in_slots(
        self, entries: DataFrame, batch: DataFrame, slot: Column
    ) -> DataFrame:
        batch_slots = batch.select(slot.alias("slot")).distinct()
        return entries.join(self.dealt(batch_slots), "slot", "left_semi")

    @property
    def _fields(self) -> dict[str, str]:
        spec = self.table.spec
        table_fields = [
            *map(spec.field, dict.fromkeys([spec.id, *spec.key])),
            *spec.bookkeeping,
        ]
        index_fields = {"slot": "bigint", "by_key": "boolean", "row_day": "date"}
        return index_fields | {field.name: field.type for field in table_fields}

    def _entries_of(self, df: DataFrame) -> DataFrame:
        """Build an entry per row by key hash, and a second by id in the rare case they differ."""
        spec = self.table.spec
        key_slot = F.col("key_slot")
        slots = (
            F.array(key_slot)
            if spec.id in spec.key
            else F.array_distinct(F.array(key_slot, spec.id))
        )
        missing_fields = [
            field for field in spec.bookkeeping if field.name not in df.columns
        ]
        return (
            df.withColumns(
                {field.name: F.lit(None).cast(field.type) for field in missing_fields}
            )
            .withColumn("key_slot", hash_key(*spec.key))
            .withColumn("slot", F.explode(slots))
            .withColumns(
                {"by_key": F.col("slot") == key_slot, "row_day": date_of(spec.dated_by)}
            )
            .select(*self._fields)
        )

    def _with_part(self, entries: DataFrame) -> Self:
        part_id = uuid4().hex
        bucketed_df = entries.repartition(self.segments, "slot").withColumn(
            "part", F.lit(part_id)
        )
        bucketed_df.write.insertInto(self._catalog_table())
        entry_count = replace(self, parts={part_id: 0})._stored().count()
        return (
            replace(self, parts={**self.parts, part_id: entry_count})
            if entry_count
            else self
        )

    def _stored(self) -> DataFrame:
        spark = self.table.spark
        table_name = self._catalog_table()
        if partition_specs := " ".join(
            f"PARTITION (part = '{part_id}')" for part_id in self.parts
        ):
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
        df = spark.table(table_name).where(F.col("part").isin(list(self.parts)))
        return df.select(*self._fields, bucket_id.alias("segment"))

    def _catalog_table(self) -> str:
        """Create the index's catalog table if it is missing, and return its name.

        Spark reads bucketing metadata only from the catalog.
        """
        spark = self.table.spark
        location = f"{self.table.location}/keys/{self.segments}"
        table_name = (
            f"{NAMESPACE}.keys_{blake2s(location.encode(), digest_size=10).hexdigest()}"
        )
        if not spark.catalog.tableExists(table_name):
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {NAMESPACE} LOCATION {to_sql_literal(location)}"
            )
            columns_ddl = ", ".join(
                f"{column} {data_type}" for column, data_type in self._fields.items()
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, part string) USING parquet"
                f" PARTITIONED BY (part) CLUSTERED BY (slot) SORTED BY (slot)"
                f" INTO {self.segments} BUCKETS LOCATION {to_sql_literal(location)}"
            )
        return table_name

    def _note(self, rows_version: int) -> dict[str, Any]:
        return {
            INDEX_METADATA_KEY: dict(
                rows_version=rows_version, segments=self.segments, parts=self.parts
            )
        }


def unused_parts(table: Table) -> list[str]:
    """Return the index partition folders that the table's manifest no longer references."""
    referenced_parts = (
        table.manifest().notes.get(INDEX_METADATA_KEY, {}).get("parts", {})
    )
    part_paths = Folder(table.spark, table.location).paths("keys/*/part=*")
    return [
        path for path in part_paths if path.rpartition("=")[2] not in referenced_parts
    ]
