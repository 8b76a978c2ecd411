"""Collision resolution for hash-based ids in large tables."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.keys import hash_key
from paymart.operators.history import TableHistory
from paymart.storage.scratch import ScratchSpace


def with_unique_ids(
    df: DataFrame,
    history: TableHistory,
    scratch: ScratchSpace,
    rehash: Callable[..., Column] = hash_key,
) -> DataFrame:
    """Reassign the id of any new row whose id collides with an existing row or another new row.

    Hash collisions are likely among a billion keys. Rehashing the colliding keys with a counter
    keeps ids unique without dropping rows or blocking later loads. `df` must be checkpointed and
    have distinct keys. If there are no collisions, the same DataFrame object is returned.
    """
    spec, unchecked = history.spec, df
    for attempt in count(1):
        collisions = scratch.save(
            _find_id_collisions(df, history.ids_like(unchecked), spec.id)
        )
        if not collisions.count:
            return df
        colliding = df.join(collisions.rows, spec.id, "left_semi")
        unchecked = scratch.save(
            colliding.withColumn(spec.id, rehash(*spec.key, F.lit(attempt)))
        ).rows
        df = df.join(collisions.rows, spec.id, "left_anti").unionByName(unchecked)


def _find_id_collisions(df: DataFrame, existing: DataFrame, id_col: str) -> DataFrame:
    ids = df.select(id_col, F.lit(True).alias("is_new")).union(
        existing.select(id_col, F.lit(False))
    )
    return (
        ids.groupBy(id_col)
        .agg(((F.count("*") > 1) & F.bool_or("is_new")).alias("is_shared"))
        .where("is_shared")
        .select(id_col)
    )
