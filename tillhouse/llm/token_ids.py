"""Shared tokenization helpers: the packed token id format and a word-level encoding cache.

In a DataFrame, a text's token ids are packed into one binary value of little-endian uint32s. Spark transfers
this much faster than an array column, and `numpy.frombuffer` reads it without copying.
"""

import os
from collections.abc import Callable
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_ID_DTYPE = np.dtype("<u4")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_ids(ids: str | Column) -> Column:
    return (F.length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def unpack_ids(ids: str | Column) -> Column:
    """Convert packed token ids to an array of longs."""

    def unpack_id(_, index: Column) -> Column:
        id_bytes = (
            F.substring(ids, index * TOKEN_ID_DTYPE.itemsize + pos, 1)
            for pos in range(TOKEN_ID_DTYPE.itemsize, 0, -1)
        )
        return F.conv(F.hex(F.concat(*id_bytes)), 16, 10).cast("long")

    return F.transform(F.array_repeat(F.lit(0), count_ids(ids).cast("int")), unpack_id)


def split_packed_ids(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Pack `ids` and return the slice between each pair of consecutive `bounds`."""
    packed = ids.astype(TOKEN_ID_DTYPE).tobytes()
    return [
        packed[start:end]
        for start, end in pairwise((bounds * TOKEN_ID_DTYPE.itemsize).tolist())
    ]


class CachedWordEncoder:
    """Encodes texts already split into words, calling `encode_words` only for cache misses.

    When the cache exceeds `capacity` words, the newer half is evicted, since frequent words tend to be seen first.
    """

    _LONGEST_REMEMBERED = 64

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[bytes]],
        capacity: int = 1_500_000,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.ListArray) -> list[bytes]:
        """Return the packed token ids for each list of words."""
        words = texts.flatten().dictionary_encode()
        encoded = pa.array(
            self._look_up(words.dictionary.to_pylist()), pa.large_binary()
        ).take(words.indices)
        if not len(encoded):
            return [b""] * len(texts)
        _, offsets, packed = encoded.buffers()
        word_bounds = texts.offsets.to_numpy()
        byte_bounds = np.frombuffer(offsets, np.int64)[
            word_bounds - word_bounds[0]
        ].tolist()
        return [packed[start:end].to_pybytes() for start, end in pairwise(byte_bounds)]

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        encoded = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        if miss_indices:
            for index, ids in zip(
                miss_indices,
                self._encode_words([words[index] for index in miss_indices]),
                strict=True,
            ):
                encoded[index] = ids
                if len(words[index]) <= self._LONGEST_REMEMBERED:
                    self._known[words[index]] = ids
        return encoded
