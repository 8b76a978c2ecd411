"""Deterministic surrogate keys that any engine can recompute from natural keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_HEX_DIGITS = 15


def hash_key(*values: Column | str) -> Column:
    """Return the first 15 hex digits of the MD5 hash of the values as a bigint.

    Values are encoded as `<length>:<text>` and nulls as `-`, so the concatenation is unambiguous.
    """
    digest = F.md5(F.concat(*map(_length_prefixed, values)))
    return F.conv(F.substring(digest, 1, KEY_HEX_DIGITS), 16, 10).cast("bigint")


def content_digest(*columns: str) -> Column:
    """Return an aggregate checksum of the columns that ignores row order and duplicate rows."""
    hash_inputs = [
        expr for name in columns for expr in (F.col(name), F.col(name).isNull())
    ]
    return F.sum_distinct(F.xxhash64(*hash_inputs).cast("decimal(20,0)")).cast("string")


def _length_prefixed(value: Column | str) -> Column:
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(
        F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )
