"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond one machine's memory.

All bits for a key fall in one 64-bit word, so building the filter is an aggregation by word and
probing it is an equi-join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 6


@dataclass(frozen=True)
class BloomFilter:
    """A distributed Bloom filter of `size` 64-bit words.

    `words` holds the `word` index and `bits` of each non-zero word. Probe columns must have the
    same types as the columns the filter was built from.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], size: int) -> Self:
        """Build a filter on `columns`. The false positive rate is 0.4% at four keys per word."""
        word = _word_index(columns, size).alias("word")
        return cls(
            df.groupBy(word).agg(F.bit_or(_bit_mask(columns)).alias("bits")), size
        )

    def keep(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(self.words, self._may_hold(columns), "left_semi")

    def flag(self, df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
        """Add a boolean `output_col` that is false only if the row's key is definitely absent."""
        is_match = F.col("word").isNotNull().alias(output_col)
        return df.join(self.words, self._may_hold(columns), "left").select(
            *df.columns, is_match
        )

    def _may_hold(self, columns: Sequence[str]) -> Column:
        missing_bits = _bit_mask(columns).bitwiseAND(F.bitwise_not("bits"))
        return (_word_index(columns, self.size) == F.col("word")) & (missing_bits == 0)


def _word_index(columns: Sequence[str], size: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(size))


def _bit_mask(columns: Sequence[str]) -> Column:
    """Build a key's bit mask, using six-bit slices of a second hash as bit positions."""
    key_hash = F.xxhash64(F.lit("bits"), *columns)
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        position = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    return mask
