"""A Bloom filter built from DataFrame operations, used to pre-filter rows before a shuffle.

The filter is a table of 64-bit words with at most ``FILTER_WORDS`` rows, so it can be broadcast
regardless of the number of keys. The default size gives a 2 percent false positive rate at 30
million keys. With more keys, more rows reach the downstream exact match, but results do not change.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyflow.session import IntSetting

FILTER_WORDS = IntSetting("spark.tallyflow.llm.filterWords", 2**22)
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    key: str
    size: int
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, key_col: str) -> BloomFilter:
        """Build a filter from the values in the ``key_col`` column of ``keys``."""
        num_words = FILTER_WORDS.of(keys.sparkSession)
        by_word = keys.groupBy(_word(key_col, num_words).alias("_word"))
        return cls(
            key_col, num_words, by_word.agg(bit_or(_bit_mask(key_col)).alias("_bits"))
        )

    def hits(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._where(df, True)

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of :meth:`hits`."""
        return self._where(df, False)

    def _where(self, df: DataFrame, keep_hits: bool) -> DataFrame:
        join_condition = _word(self.key, self.size) == col("_word")
        bits = coalesce("_bits", lit(0))
        mask = _bit_mask(self.key)
        joined = df.join(broadcast(self.words), join_condition, "left")
        return joined.filter((bits.bitwiseAND(mask) == mask) == keep_hits).drop(
            "_word", "_bits"
        )


def _word(key_col: str, num_words: int) -> Column:
    return shiftrightunsigned(xxhash64(key_col), 6 * _BITS_PER_KEY) % num_words


def _bit_mask(key_col: str) -> Column:
    one = lit(1).cast("long")
    positions = (
        shiftright(xxhash64(key_col), 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
