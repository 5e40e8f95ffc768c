"""Bloom filter pre-filtering to keep non-matching rows out of a join or aggregation.

The filter is bounded in size and broadcast. It has no false negatives, but its false positive rate grows as it
fills up. It therefore affects only how much data is shuffled, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from loanlake.functions.quoting import quote_identifier

# Maximum number of 64-bit words in the filter. Each key sets a few bits in a single word.
WORDS = 2**20
BITS_PER_KEY = 4


class KeyBloomFilter:
    """A Bloom filter over ``key`` values, including nulls. Key types must match on the build and probe sides."""

    def __init__(self, hashes: DataFrame, key: Sequence[str]):
        self._key = key
        word_index, mask = _word_index_and_mask(col("_hash"))
        self._words = broadcast(
            hashes.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> KeyBloomFilter:
        """Build a filter from all keys in ``rows``."""
        return cls(rows.select(_hash(key).alias("_hash")), key)

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[str]) -> KeyBloomFilter:
        """Build a filter from the duplicate keys in ``rows``. Only hashes are shuffled to find them."""
        return cls(
            rows.groupBy(_hash(key).alias("_hash")).count().filter("count > 1"), key
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        word_index, mask = _word_index_and_mask(_hash(self._key))
        joined_df = rows.join(self._words, word_index == col("_word"), "left")
        is_candidate = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
        return joined_df.filter(is_candidate).drop("_word", "_bits"), joined_df.filter(
            ~is_candidate
        ).drop("_word", "_bits")

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.split(rows)[0]


def _hash(key: Sequence[str]) -> Column:
    return xxhash64(*map(quote_identifier, key))


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Derive the word index from the low bits of the hash and the bit mask from the high bits."""
    mask = lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit_position = (
            shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    return pmod(key_hash, lit(WORDS)), mask
