"""Exact distinct counts for every grouping set of a cube, shuffling the input rows only once."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cube_count_distinct(
    df: DataFrame, dimensions: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the distinct values of `value_col` as `output_col` for each subset of the dimensions.

    Spark's built-in cube would shuffle every value once per grouping set. Instead, each value is
    reduced to the set of cube cells it occurs in, values with identical sets are counted together,
    and only those sets are rolled up. Set size is bounded by the size of the cube, so dimensions
    should have low cardinality. They must not contain nulls.
    """

    def expand_cell(cell: Column) -> Column:
        return F.array(
            *(
                F.struct(
                    *(
                        F.when(F.lit(k), cell[d]).alias(d)
                        for d, k in zip(dimensions, mask)
                    )
                )
                for mask in product((True, False), repeat=len(dimensions))
            )
        )

    return (
        df.groupBy(value_col)
        .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .count()
        .select(
            F.inline(F.array_distinct(F.flatten(F.transform("cells", expand_cell)))),
            "count",
        )
        .groupBy(*dimensions)
        .agg(F.sum("count").alias(output_col))
    )
