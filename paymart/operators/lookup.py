"""Dimension lookups from natural keys to surrogate ids and back.

Lookups use no join hints. Spark broadcasts a dimension as long as its measured size allows. The
account and transaction dimensions grow with the data; once they are too large, only the members
referenced by a batch are shuffled. Adaptive query execution (AQE) handles skewed keys.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.keys import hash_key
from paymart.limits import is_small_table
from paymart.operators.history import TableHistory
from paymart.operators.runs import DailyRuns, is_known_on
from paymart.operators.skew import summarise_groups
from paymart.storage.spec import ForeignKey
from paymart.storage.warehouse import TableSource


@dataclass(frozen=True)
class _DimensionLookup:
    """Dimension members that a batch may reference, aliased to the foreign key's column names."""

    link: ForeignKey
    members: DataFrame
    is_large: bool

    @classmethod
    def of(
        cls,
        batch_df: DataFrame,
        tables: TableSource,
        fk: ForeignKey,
        runs: DailyRuns | None,
    ) -> Self:
        history = TableHistory.of(tables, fk.parent)
        dimension_df = history.keys_like(
            batch_df.select(fk.source).toDF(*fk.parent.key)
        ).select(
            F.col(fk.parent.id).alias(fk.column),
            F.col(*fk.parent.key).alias(fk.source),
            *([runs.known_from().alias("known_from")] if runs else []),
        )
        return cls(fk, dimension_df, history.is_large)

    def apply(self, df: DataFrame, how: str = "inner") -> DataFrame:
        df = df.join(self.members, self.link.source, how).drop(self.link.source)
        if "known_from" in self.members.columns:
            return df.where(is_known_on("load_day")).drop("known_from")
        return df

    def finds_only_hashes(self, batch_df: DataFrame) -> bool:
        """Check that every natural key in the batch matches a member whose id is the key's hash."""
        natural_key = self.link.source
        joined_df = (
            batch_df.select(natural_key)
            .distinct()
            .join(self.members.hint("merge"), natural_key, "left")
        )
        return joined_df.where(
            ~F.equal_null(self.link.column, hash_key(natural_key))
        ).isEmpty()


def with_dimension_ids(
    df: DataFrame,
    tables: TableSource,
    foreign_keys: Iterable[ForeignKey],
    how: str = "inner",
) -> DataFrame:
    """Replace natural keys with dimension ids. An inner join drops unmatched rows."""
    for lookup in [_DimensionLookup.of(df, tables, fk, None) for fk in foreign_keys]:
        df = lookup.apply(df, how)
    return df


def aggregate_with_dimension_ids(
    df: DataFrame,
    tables: TableSource,
    foreign_keys: Iterable[ForeignKey],
    group_by: Sequence[str],
    agg_exprs: Sequence[Column],
    runs: DailyRuns | None = None,
) -> DataFrame:
    """Compute `with_dimension_ids(...).groupBy(...).agg(...)` using the cheapest join order.

    Small dimensions are joined first because they narrow and filter the rows. A large dimension in
    the grouping columns is joined after the aggregation has removed duplicates. For large inputs,
    so is any such dimension that grows with the data. The first deferred join reuses the
    aggregation's shuffle. The rest are checked against the distinct natural keys: if every id is
    the hash of its key, the ids are computed instead of joined.

    With `runs`, rows are also dropped if their member was not yet loaded as of their `load_day`.
    """
    batch_df = df
    deferred_lookups = {}
    is_large_batch = not is_small_table(df)
    for lookup in [_DimensionLookup.of(df, tables, fk, runs) for fk in foreign_keys]:
        if (
            lookup.is_large or (is_large_batch and lookup.link.parent.indexed)
        ) and lookup.link.column in group_by:
            deferred_lookups[lookup.link.column] = lookup
        else:
            df = lookup.apply(df)
    group_cols = [
        deferred_lookups[name].link.source if name in deferred_lookups else name
        for name in group_by
    ]

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(group_cols).agg(*agg_exprs)
            if agg_exprs
            else subset_df.select(group_cols).distinct()
        )

    if not deferred_lookups:
        return aggregate(df)
    first_lookup, *remaining_lookups = deferred_lookups.values()
    df = summarise_groups(
        df,
        [first_lookup.link.source],
        lambda subset_df: first_lookup.apply(aggregate(subset_df)),
    )
    for lookup in remaining_lookups:
        fk = lookup.link
        if is_large_batch and not runs and lookup.finds_only_hashes(batch_df):
            df = df.withColumn(fk.column, hash_key(fk.source)).drop(fk.source)
        else:
            df = lookup.apply(df)
    return df


def with_dimension_values(
    df: DataFrame, tables: TableSource, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Add the natural key and attributes for each dimension id, dropping unmatched rows."""
    for fk in foreign_keys:
        dimension_df = tables.read(fk.parent).select(
            F.col(fk.parent.id).alias(fk.column),
            F.col(*fk.parent.key).alias(fk.source),
            *fk.parent.attributes,
        )
        df = df.join(dimension_df, fk.column)
    return df
