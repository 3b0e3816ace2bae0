"""A blocked Bloom filter that is built and probed with column expressions only.

A key sets one bit in each of the eight 64-bit words of one block, so a probe touches a single
cache line (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplume.llm import layout

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


@dataclass(frozen=True)
class BloomFilterSize:
    """Bloom filter sizing. A ``bits_per_key`` of 16 gives a false positive rate of about 0.1%.

    ``max_blocks`` caps the number of 64-byte blocks collected to the driver and sent to tasks
    (8 MiB by default). Exceeding that capacity only increases the false positive rate.
    """

    bits_per_key: int = 16
    max_blocks: int = 2**17


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A blocked Bloom filter stored as an array literal of 64-bit words."""

    words: Column
    block_count: int

    @classmethod
    def build(
        cls, df: DataFrame, key: Column, size: BloomFilterSize = BloomFilterSize()
    ) -> "BlockedBloomFilter":
        """Build a Bloom filter from the ``key`` values in ``df``."""
        required_blocks = math.ceil(df.count() * size.bits_per_key / _BLOCK_BITS)
        block_count = min(max(required_blocks, 1), size.max_blocks)
        one = F.lit(1).cast("bigint")
        masks = [
            F.bit_or(F.call_function("shiftleft", one, bit))
            for bit in _bit_positions(key)
        ]
        blocks_df = df.groupBy(_block_index(key, block_count).alias("block")).agg(
            *masks
        )

        words = [0] * (block_count * _BLOCK_WORDS)
        for block, *block_words in blocks_df.collect():
            words[block * _BLOCK_WORDS : (block + 1) * _BLOCK_WORDS] = block_words
        return cls(layout.constant_array(words), block_count)

    def might_contain(self, key: Column) -> Column:
        """Test ``key`` for membership. False positives are possible; false negatives are not."""
        block_offset = _block_index(key, self.block_count) * _BLOCK_WORDS
        bit_checks = [
            F.bit_get(F.get(self.words, block_offset + word_index), bit) == 1
            for word_index, bit in enumerate(_bit_positions(key))
        ]
        return reduce(operator.and_, bit_checks)


def _block_index(key: Column, block_count: int) -> Column:
    return F.pmod(F.hash(key), F.lit(block_count))


def _bit_positions(key: Column) -> list[Column]:
    digest = F.xxhash64(key)
    shifted = (
        F.shiftright(digest, 6 * word_index) for word_index in range(_BLOCK_WORDS)
    )
    return [value.bitwiseAND(63).cast("int") for value in shifted]
