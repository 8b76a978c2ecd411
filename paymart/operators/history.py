"""Look up the existing rows that match a batch without shuffling the full table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame

from paymart.limits import is_bulk_batch, is_large
from paymart.operators.joins import prefilter_history
from paymart.storage.key_index import INDEX_METADATA_KEY, KeyIndex
from paymart.storage.manifest import Days
from paymart.storage.scratch import ScratchSpace
from paymart.storage.spec import TableSpec
from paymart.storage.table import Table, UncommittedWrite
from paymart.storage.warehouse import TableSource


@dataclass(frozen=True)
class TableHistory:
    """A table's existing `rows`, optionally limited to `days`, and its key index if it has one.

    Lookups return all matches and may include false positives. Each one re-evaluates the batch, so
    pass expensive batches through `prepared` first. If `whole` is set, lookups skip prefiltering
    and return all rows.
    """

    spec: TableSpec
    rows: DataFrame
    index: KeyIndex | None = None
    days: Days | None = None
    whole: bool = False

    @classmethod
    def of(cls, tables: TableSource, spec: TableSpec, days: Days | None = None) -> Self:
        """Open a table's history for read-only use."""
        return cls(spec, tables.read(spec, days), tables.key_index(spec), days)

    @classmethod
    def for_writing(cls, table: Table, days: Days | None = None) -> Self:
        """Open a table's history for a write. Commit the write with metadata from `notes_for`."""
        return cls(table.spec, table.read(days), KeyIndex.for_writing(table), days)

    @classmethod
    def for_loading(cls, table: Table, batch: DataFrame) -> Self:
        """Like `for_writing`, but use a full scan for a bulk load into a never-indexed table.

        Building the index would also shuffle every existing key, and then the new keys again, so
        it is deferred until the first load small enough to benefit from it.
        """
        existing_df = table.read()
        had_index = INDEX_METADATA_KEY in table.manifest().notes
        if (
            not had_index
            and is_large(existing_df)
            and is_bulk_batch(batch.count(), existing_df)
        ):
            return cls(table.spec, existing_df, whole=True)
        return cls(table.spec, existing_df, KeyIndex.for_writing(table))

    @property
    def is_large(self) -> bool:
        return self.index is not None or is_large(self.rows)

    def prepared(self, batch: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the batch, checkpointed if a lookup would otherwise recompute it."""
        return scratch.save(batch).rows if self.is_large and not self.whole else batch

    def keys_like(self, batch: DataFrame) -> DataFrame:
        """Return at least the key, id and metadata columns of rows matching the batch's keys."""
        if self.index:
            return self.index.entries_like(batch)
        return self._screened(self.rows, batch, self.spec.key)

    def ids_like(self, batch: DataFrame) -> DataFrame:
        """Return the existing ids that also appear in the batch."""
        if self.index:
            return self.index.ids_like(batch)
        return self._screened(self.rows.select(self.spec.id), batch, [self.spec.id])

    def rows_like(self, batch: DataFrame) -> DataFrame:
        """Return full rows matching the batch's keys, pruning day partitions if indexed."""
        df = self.rows
        if self.index:
            df = self.index.table.read(self.index.days_like(batch, self.days))
        return self._screened(df, batch, self.spec.key)

    def notes_for(self, new_data: DataFrame | UncommittedWrite) -> dict[str, Any]:
        """Return the metadata that keeps the index in sync when the next commit adds `new_data`."""
        if self.index is None:
            return {}
        if isinstance(new_data, DataFrame):
            return self.index.notes_for(new_data)
        new_df = self.index.table.scan(new_data.partitions)
        return self.index.notes_for(new_df) if new_data.row_count else {}

    def _screened(
        self, df: DataFrame, batch: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return df if self.whole else prefilter_history(df, batch, join_keys)
