"""Utilities for generating and hashing word shingles, and for converting hashes to and from bit arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

# Spark's `xxhash64` uses this seed, so SQL can reproduce a shingle's hash.
SEED = 42

Shingle = tuple[bytes, ...]


def shingles(words: Sequence[bytes], size: int) -> Iterator[Shingle]:
    """Return every shingle of `size` consecutive words, in order."""
    return zip(*(islice(words, offset, None) for offset in range(size)))


def shingle_hashes(ngrams: Iterable[Shingle]) -> np.ndarray:
    """Return the XXH64 hash of each shingle's space-joined words, as signed integers to match Spark."""
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, ngrams), repeat(SEED)), "<u8"
    ).view("<i8")


def to_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits."""
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into signed 64-bit hashes. This is the inverse of `to_bits`."""
    return np.packbits(bits).view("<i8")
