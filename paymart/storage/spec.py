"""Table specifications: columns, constraints and storage layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("load_dt", "load_src")


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is the maximum string length, in Unicode code points."""

    name: str
    type: str
    width: int | None = None
    nullable: bool = False

    def too_wide(self) -> Column:
        """Return an error message if the value is longer than `width`, otherwise null."""
        message = f"{self.name} is over {self.width} characters"
        return F.when(F.length(self.name) > self.width, message)


@dataclass(frozen=True)
class ForeignKey:
    """`column` references the id of `parent`; `source` is the input column with its natural key."""

    column: str
    parent: TableSpec
    source: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Parquet does not enforce constraints, so loads validate before writing.

    Attributes:
        fields: the business columns. In the detail layer the first is the surrogate key.
        key: the columns that uniquely identify a row.
        dated_by: the column that the partition date is derived from, or None if unpartitioned.
        partition_name: the name of the partition column in paths and in the catalog.
        sorted_by: the sort columns within each file.
        small_days: whether daily row counts are bounded by the currency count and fit in one file.
        indexed: whether writers maintain a bucketed key index once the table is large.
        bookkeeping: nullable metadata columns used by jobs, such as the run that wrote a row.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    dated_by: str | None = None
    partition_name: str = "event_date"
    sorted_by: tuple[str, ...] = ()
    small_days: bool = False
    indexed: bool = False
    bookkeeping: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def attributes(self) -> list[str]:
        """The columns of a detail table, excluding its id, key and audit columns."""
        return [
            name
            for name in self.columns
            if name not in (self.id, *self.key, *AUDIT_COLUMNS)
        ]

    @property
    def date_column(self) -> str:
        """The column to filter on for partition pruning in a date-partitioned table."""
        return (
            self.dated_by
            if self.field(self.dated_by).type == "date"
            else self.partition_name
        )

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.bookkeeping

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.stored_fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def fields_except(self, *names: str) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.name not in names)

    def violation(self, *columns: str) -> Column:
        """Return the error message for a row's first not-null or length violation, or null.

        Only `columns` are checked, if any are given.
        """
        fields = [self.field(name) for name in columns or self.columns]
        null_checks = [
            F.when(F.col(field.name).isNull(), f"{field.name} is null")
            for field in fields
            if not field.nullable
        ]
        length_checks = [field.too_wide() for field in fields if field.width]
        return F.coalesce(*null_checks, *length_checks, F.lit(None).cast("string"))
