"""A Bloom filter that avoids shuffling a large table when only a few of its keys are needed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Caps the broadcast size (one row per 64-bit word). Overfilling the filter only raises the false positive rate.
MAX_WORDS = 2**22
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyBloomFilter:
    """Splits a DataFrame into rows whose key may be in a given set and rows whose key definitely is not."""

    key: str
    word_count: int
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, key: str, count: int) -> KeyBloomFilter:
        """Build a filter sized for about `count` keys. Filtered DataFrames need a `key` column of the same type."""
        word_count = min(count // _KEYS_PER_WORD + 1, MAX_WORDS)
        words_df = keys.groupBy(_word_index(key, word_count).alias("word")).agg(
            bit_or(_bits(key)).alias("bits")
        )
        return cls(key, word_count, words_df)

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives. Null keys never match."""
        return self._select(rows, passing=True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the non-matching rows, the exact complement of `suspects`."""
        return self._select(rows, passing=False)

    def _select(self, rows: DataFrame, passing: bool) -> DataFrame:
        words_df = broadcast(self.words).alias("filter")
        key = f"rows.{self.key}"
        has_bits = col("filter.bits").bitwiseAND(_bits(key)) == _bits(key)
        join_condition = (
            isnotnull(key)
            & (_word_index(key, self.word_count) == col("filter.word"))
            & has_bits
        )
        return rows.alias("rows").join(
            words_df, join_condition, "left_semi" if passing else "left_anti"
        )


def _word_index(key: str, word_count: int) -> Column:
    return shiftrightunsigned(xxhash64(key), 6 * _BITS_PER_KEY) % word_count


def _bits(key: str) -> Column:
    offsets = (
        shiftright(xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets),
    )
