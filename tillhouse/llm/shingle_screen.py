"""A single-scan prefilter that drops texts sharing too few shingles with a reference set of any size.

The set is broadcast as a Bloom filter in which each shingle sets four bits of one 64-bit word. A lookup needs
only the shingle's hash, so a task can probe all shingles of a text at once.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import map_partitions

# Caps the broadcast at 32 MiB. A fuller filter has more false positives, but never false negatives.
MAX_FILTER_WORDS = 1 << 22

# A hash's low bits select the filter word. The six bits at each of these offsets select one bit in that word.
_SHIFTS = (40, 46, 52, 58)


def build_shingle_filter(hashes: DataFrame, word_count: int) -> np.ndarray:
    """Build a Bloom filter over the `shingle` column with `word_count` 64-bit words, capped at `MAX_FILTER_WORDS`."""
    bloom_filter = np.zeros(min(max(word_count, 1), MAX_FILTER_WORDS), np.int64)
    bit_positions = (
        F.shiftright("shingle", shift).bitwiseAND(63).cast("int") for shift in _SHIFTS
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions))
    word_masks = (
        hashes.groupBy(F.pmod("shingle", F.lit(len(bloom_filter))))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    bloom_filter[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom_filter


def count_possible_hits(bloom_filter: np.ndarray, hashes: np.ndarray) -> int:
    """Count the `hashes` that may be in the filter: all true members, plus any false positives."""
    words = bloom_filter[hashes % len(bloom_filter)]
    return np.count_nonzero(
        reduce(
            np.bitwise_and, (words >> (hashes >> shift & 63) for shift in _SHIFTS), 1
        )
    )


def prefilter_texts(
    texts: DataFrame,
    bloom_filter: np.ndarray,
    hash_shingles: Callable[[bytes], np.ndarray],
    window: int,
    min_hit_ratio: float,
) -> DataFrame:
    """Return the `texts` (`key`, `content`) whose possible hits reach `min_hit_ratio` of `window` shingles.

    For a text with fewer than `window` shingles, its shingle count is used instead. At least one hit is required.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, content in rows:
            hashes = hash_shingles(content)
            if count_possible_hits(broadcast_filter.value, hashes) >= max(
                int(min_hit_ratio * min(window, len(hashes))), 1
            ):
                yield key, content

    return map_partitions(texts, filter_partition, "key binary, content binary")


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)
