"""Broadcast pre-filters that reduce shuffle size when only a few keys of a large table are needed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from strongroom.functions.bits import bit_mask
from strongroom.runtime import materialize

MOST_BROADCAST_CODES = 4_000_000
MOST_FILTER_BLOCKS = 2_000_000

_KEYS_PER_BLOCK = 32
_WORDS_PER_BLOCK = 4


def split_by_code(
    df: DataFrame, code: Column, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate and remaining rows with a broadcast join on an integer ``code``.

    ``lookup_df`` is a materialized table with one column of codes. If it is too large to broadcast,
    all rows are returned as candidates, so the caller's result must not depend on the split.
    """
    count = lookup_df.count()
    if count == 0:
        return df.where(lit(False)), df
    if count > MOST_BROADCAST_CODES:
        return df, df.where(lit(False))
    codes = broadcast(lookup_df.toDF("_wanted"))
    is_match = code == col("_wanted")
    return df.join(codes, is_match, "left_semi"), df.join(codes, is_match, "left_anti")


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter on key columns, with no false negatives and few false positives.

    It is a broadcast table of at most ``MOST_FILTER_BLOCKS`` rows. The false positive rate rises
    beyond that capacity, so the caller's result must not depend on which extra rows pass.
    """

    keys: Sequence[str]
    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], count: int) -> Self:
        """Build a filter from the keys in ``df``, sized for about ``count`` rows."""
        size = min(MOST_FILTER_BLOCKS, count // _KEYS_PER_BLOCK + 1)
        words = (
            bit_or(mask).alias(word) for word, mask in _bloom_bit_masks(keys).items()
        )
        blocks = df.groupBy(_block(keys, size).alias("_block")).agg(*words)
        return cls(keys, materialize(blocks), size)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. Key types must match the filter's."""
        return self._probed(df, "left_semi")

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of ``passed``."""
        return self._probed(df, "left_anti")

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        in_block = _block(self.keys, self.size) == col("_block")
        bit_checks = (
            col(word).bitwiseAND(mask) != 0
            for word, mask in _bloom_bit_masks(self.keys).items()
        )
        return df.join(broadcast(self.blocks), [in_block, *bit_checks], how)


def _block(keys: Sequence[str], size: int) -> Column:
    return pmod(shiftright(xxhash64(*keys), 6 * _WORDS_PER_BLOCK), lit(size))


def _bloom_bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Return the key's bit mask for each word of its block."""
    key_hash = xxhash64(*keys)
    return {
        f"_word_{n}": bit_mask(shiftright(key_hash, 6 * n))
        for n in range(_WORDS_PER_BLOCK)
    }
