"""A blocked Bloom filter using built-in Spark functions (Putze, Sanders and Singler, 2007).

All bits for a key fall in one 256-bit block, so a probe is a single lookup in a broadcast table.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from roadtide.runtime import compact, materialize

_WORDS_PER_BLOCK = 4


class BloomFilter:
    """A Bloom filter over one column, sized for `count` keys.

    The filter is capped at `max_blocks` rows to bound the broadcast size. Exceeding that capacity
    only increases the false positive rate.
    """

    def __init__(
        self,
        keys: DataFrame,
        column: str,
        count: int,
        bits_per_key: int = 16,
        max_blocks: int = 2**20,
    ):
        num_blocks = min(
            math.ceil(count * bits_per_key / (64 * _WORDS_PER_BLOCK)), max_blocks
        )
        bit_expr = (
            f"shiftleft(1L, int(shiftright(xxhash64(1, {column}), {{}}) & 63))".format
        )
        self._column = column
        self._block = pmod(xxhash64(column), lit(max(num_blocks, 1)))
        # A key sets two bits in each word of its block.
        self._masks = {
            f"word_{word_idx}": expr(
                f"{bit_expr(12 * word_idx)} | {bit_expr(12 * word_idx + 6)}"
            )
            for word_idx in range(_WORDS_PER_BLOCK)
        }
        word_aggs = (bit_or(mask).alias(name) for name, mask in self._masks.items())
        self.blocks = materialize(
            compact(keys.groupBy(self._block.alias("block")).agg(*word_aggs))
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add `possible_hit`, which is true for every key in the filter and false for nulls."""
        joined_df = df.join(broadcast(self.blocks), self._block == col("block"), "left")
        bit_checks = (
            col(name).bitwiseAND(mask) == mask for name, mask in self._masks.items()
        )
        possible_hit = reduce(and_, bit_checks, isnotnull(self._column)).eqNullSafe(
            True
        )
        return joined_df.select(*df.columns, possible_hit.alias("possible_hit"))
