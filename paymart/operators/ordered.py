"""Window functions that stay parallel on skewed data.

A standard window sorts each group in a single task. Here, skewed groups are range-partitioned into
slices. Each slice is windowed independently, and values carried across slice boundaries come from
a summary table with one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paymart.limits import SHUFFLE_PARTITIONS, is_large
from paymart.operators.skew import Transform, repartition_by_keys, split_hot_groups
from paymart.storage.scratch import save

WindowFunction = Callable[[Column | str, WindowSpec], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`. These columns must be non-null.

    `whole` holds groups that fit in one task; `sliced` holds skewed groups, with a `slice` column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        pre_aggregate: Transform = lambda df: df,
    ) -> Self:
        """Group and order the rows after applying `pre_aggregate` within each group.

        For non-skewed groups, the aggregation and the windows share one shuffle. Rows that tie on
        `order_by` land in the same slice, so `pre_aggregate` should leave few ties.
        """
        regular_df, skewed_df = split_hot_groups(df, keys)
        sliced_df = (
            None
            if skewed_df is None
            else _range_partition(pre_aggregate(skewed_df), keys, order_by)
        )
        return cls(
            keys,
            order_by,
            pre_aggregate(repartition_by_keys(regular_df, keys)),
            sliced_df,
        )

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop("slice"))

    def where(self, condition: Column) -> Self:
        """Filter the rows. Subsequent window operations see only the matching rows."""
        sliced_df = (
            None if self.sliced is None else save(self.sliced.where(condition)).rows
        )
        return replace(self, whole=self.whole.where(condition), sliced=sliced_df)

    def with_previous(self, **columns: str) -> Self:
        """Add the `lag` of non-null columns within each group, given as `new_name=column`."""
        return self._with_neighbour(F.lag, F.max_by, columns)

    def with_next(self, **columns: str) -> Self:
        """Add the `lead` of non-null columns within each group, given as `new_name=column`."""
        return self._with_neighbour(F.lead, F.min_by, columns)

    def with_running_sums(self, **exprs: Column) -> Self:
        """Add running sums of non-null expressions within each group, including the current row."""

        def cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
            return window.rowsBetween(Window.unboundedPreceding, end)

        return self._extend(
            exprs,
            within=lambda expr, window: F.sum(expr).over(cumulative_frame(window, 0)),
            per_slice=F.sum,
            across=lambda total, window: F.sum(total).over(
                cumulative_frame(window, -1)
            ),
            combine=lambda local_sum, offset: F.coalesce(local_sum + offset, local_sum),
        )

    def _with_neighbour(
        self, offset_fn: Callable, boundary_agg: Callable, columns: Mapping[str, str]
    ) -> Self:
        def shift(column: Column | str, window: WindowSpec) -> Column:
            return offset_fn(column).over(window)

        return self._extend(
            columns,
            within=shift,
            per_slice=lambda column: boundary_agg(column, F.struct(*self.order)),
            across=shift,
            combine=F.coalesce,
        )

    def _extend(
        self,
        exprs: Mapping[str, Column | str],
        within: WindowFunction,
        per_slice: Callable[[Column | str], Column],
        across: WindowFunction,
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Add one column per expression by applying `within` over each group or slice.

        For sliced groups, `per_slice` aggregates each slice, `across` applies a window function
        over those aggregates, and `combine` merges the result with each row's slice-local value.
        """
        group_window = Window.partitionBy(*self.keys)
        ordered_window = group_window.orderBy(*self.order)
        regular_df = self.whole.withColumns(
            {name: within(expr, ordered_window) for name, expr in exprs.items()}
        )
        if self.sliced is None:
            return replace(self, whole=regular_df)
        slice_keys = [*self.keys, "slice"]
        summary_df = self.sliced.groupBy(*slice_keys).agg(
            *(per_slice(expr).alias(name) for name, expr in exprs.items())
        )
        carry = F.struct(
            *(
                across(F.col(name), group_window.orderBy("slice")).alias(name)
                for name in exprs
            )
        )
        # Safe to broadcast: at most one row per range and per skewed group, five per shuffle partition.
        carry_df = F.broadcast(summary_df.select(*slice_keys, carry.alias("carry")))
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        sliced_df = (
            self.sliced.withColumns(
                {name: within(expr, slice_window) for name, expr in exprs.items()}
            )
            .join(carry_df, slice_keys)
            .withColumns(
                {name: combine(F.col(name), F.col("carry")[name]) for name in exprs}
            )
        )
        return replace(self, whole=regular_df, sliced=sliced_df.drop("carry"))


def with_preceding_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, **exprs: Column
) -> DataFrame:
    """Add sums over the group's rows with a strictly smaller integer `order_col`, or 0 if none."""
    regular_df, skewed_df = split_hot_groups(df, keys)
    ordered_window = Window.partitionBy(*keys).orderBy(order_col)
    preceding_window = ordered_window.rangeBetween(Window.unboundedPreceding, -1)
    regular_df = regular_df.withColumns(
        {
            name: F.coalesce(F.sum(expr).over(preceding_window), F.lit(0))
            for name, expr in exprs.items()
        }
    )
    if skewed_df is None:
        return regular_df
    join_keys = [*keys, order_col]
    subtotals_df = skewed_df.groupBy(*join_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    groups = OrderedGroups(
        keys,
        [order_col],
        subtotals_df.limit(0),
        _range_partition(subtotals_df, keys, [order_col]),
    )
    running_df = groups.with_running_sums(
        **{f"running_{name}": F.col(name) for name in exprs}
    ).rows
    preceding_sums = [
        (F.col(f"running_{name}") - F.col(name)).alias(name) for name in exprs
    ]
    return regular_df.unionByName(
        skewed_df.join(running_df.select(*join_keys, *preceding_sums), join_keys)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so checkpoint the slices before anything depends on them.
    # Use more slices than tasks because the slices are later hash-partitioned across tasks.
    num_tasks = SHUFFLE_PARTITIONS.of(df.sparkSession)
    if not is_large(df):
        num_tasks = min(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
    partitioned_df = df.repartitionByRange(4 * num_tasks, *keys, *order_by)
    return save(partitioned_df.withColumn("slice", F.spark_partition_id())).rows
