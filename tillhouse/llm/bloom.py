"""A blocked Bloom filter as a table of 512-bit blocks, built and probed with SQL functions alone.

A value picks one block and one bit in each of its eight words (Putze, Sanders and Singler, "Cache-, Hash-
and Space-Efficient Bloom Filters", 2007). So a probe is one lookup in a broadcast table.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import materialize

# 64 MiB of bits, which bounds the broadcast. A fuller filter lets more values pass, but never misses one.
MAX_BLOCKS = 1 << 20

_WORD_COLUMNS = [f"bloom_word_{number}" for number in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    block_ct: int

    @classmethod
    def of(
        cls, values: DataFrame, column: str, bits_per_value: float = 16
    ) -> "BlockedBloomFilter":
        """A filter of the values in `column`. At 16 bits each, about one other value in a thousand passes."""
        block_ct = min(max(ceil(values.count() * bits_per_value / 512), 1), MAX_BLOCKS)
        words = (
            F.bit_or(bit).alias(word)
            for word, bit in zip(_WORD_COLUMNS, _bit_masks(column))
        )
        return cls(
            materialize(
                values.groupBy(_block_index(column, block_ct).alias("bloom_block")).agg(
                    *words
                )
            ),
            block_ct,
        )

    def probe(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add the flag `name`, which is false only if `column` is null or certainly not in the filter."""
        found = rows.join(
            F.broadcast(self.blocks),
            _block_index(column, self.block_ct) == F.col("bloom_block"),
            "left",
        )
        all_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(bit) != 0
                for word, bit in zip(_WORD_COLUMNS, _bit_masks(column))
            ),
        )
        passes = F.col(column).isNotNull() & F.coalesce(all_set, F.lit(False))
        return found.withColumn(name, passes).drop("bloom_block", *_WORD_COLUMNS)


def _block_index(column: str, block_ct: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(block_ct))


def _bit_masks(column: str) -> list[Column]:
    """One bit for each word, chosen by six bits of a second hash."""
    second = F.xxhash64(F.lit("bits"), column)
    places = (
        F.shiftrightunsigned(second, 6 * number).bitwiseAND(63).cast("int")
        for number in range(len(_WORD_COLUMNS))
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    ]
