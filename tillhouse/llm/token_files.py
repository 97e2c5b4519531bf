"""Store a tokenized corpus as flat binary files that a training loop can memory-map.

Shards are written to `shards/`, each as three headerless little-endian files:

- `NAME.ids`: the shard's token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- `NAME.offsets`: the start offset of each document in tokens, plus the end offset of the last, as uint64;
- `NAME.docs`: the document ids, as int64. Documents with a null id come last and have no entry.

The Parquet table `manifest` lists the shards in order. A shard's `base` is the prefix sum of the token counts of
the preceding shards, so `base + offset` is a global position in the corpus and tasks can write independently.
"""

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise, zip_longest
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tillhouse.llm import files
from tillhouse.llm.frames import or_empty
from tillhouse.llm.tasks import map_partitions, prepare_workers
from tillhouse.llm.token_ids import TOKEN_ID_DTYPE, CachedWordEncoder, split_packed_ids
from tillhouse.storage import Location

_OFFSET_DTYPE = np.dtype("<u8")
_DOC_ID_DTYPE = np.dtype("<i8")
_SHARD_SCHEMA = "shard long, name string, id_type string, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize `docs` (`doc_id`, `text`) with a `tokenizers` file and write them to a new `folder`, sorted by id.

    The only special token added is `end_id`, after each document; null or empty text encodes to just that token.
    Rows are not deduplicated. Null ids sort last, and ties are broken by the hash of the text.

    `by_word` encodes each distinct word once, which is several times faster. Enable it only for a tokenizer
    that discards whitespace and encodes each whitespace-separated word independently.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    root = Location(spark, folder)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(or_empty("text")).alias("text")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    write_shard = partial(
        _write_shard,
        (root / "shards").create().qualified(),
        definition,
        end_id,
        by_word,
    )
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _SHARD_SCHEMA)
    )
    # An unpartitioned window is safe here: it holds one row per shard, regardless of corpus size.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_offset = F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0))
    shards.withColumn("base", base_offset).write.parquet((root / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset (`start`) and packed `ids`."""
    root = Location(spark, folder)
    manifest = spark.read.parquet((root / "manifest").path)
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "shard").select(
        "name", "id_type", "base"
    )
    read_shards = partial(_read_shards, (root / "shards").qualified())
    return map_partitions(shards, read_shards, "doc_id long, start long, ids binary")


class _Encoder:
    """Encodes a batch of texts as packed token ids."""

    _WORDS_PER_CALL = 128

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        self._memo = CachedWordEncoder(self._encode_words) if by_word else None
        if by_word:
            # Words never contain a newline, so a newline token can delimit each word's ids.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._memo:
            return self._memo.encode(pc.ascii_split_whitespace(texts))
        return [
            np.array(self._ids(text), TOKEN_ID_DTYPE).tobytes()
            for text in texts.to_pylist()
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        chunk_starts = range(0, len(words), self._WORDS_PER_CALL)
        chunks = (
            "\n".join(words[start : start + self._WORDS_PER_CALL]) + "\n"
            for start in chunk_starts
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), TOKEN_ID_DTYPE)
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return split_packed_ids(ids[~is_delimiter], np.r_[0, end_offsets])


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> _Encoder:
    # Spark allocates one core per task, but by default `tokenizers` starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition, by_word)


def _write_shard(
    folder: str,
    definition: Broadcast,
    end_id: int,
    by_word: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = _get_encoder(definition.value, by_word)
    id_type = (
        np.dtype("<u2")
        if max(encoder.greatest_id, end_id) < 1 << 16
        else TOKEN_ID_DTYPE
    )
    packed_end_id = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    name = files.unique_file_name("shard")
    n_docs = 0
    n_tokens = 0
    with (
        files.create(f"{folder}/{name}.ids") as id_file,
        files.create(f"{folder}/{name}.offsets") as offset_file,
        files.create(f"{folder}/{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET_DTYPE).tobytes())
        for batch in chain([first_batch], batches):
            encoded = [ids + packed_end_id for ids in encoder.encode(batch["text"])]
            end_offsets = n_tokens + np.cumsum(
                [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded]
            )
            id_file.write(
                np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)
                .astype(id_type)
                .tobytes()
            )
            offset_file.write(end_offsets.astype(_OFFSET_DTYPE).tobytes())
            doc_file.write(
                batch["doc_id"].drop_null().to_numpy().astype(_DOC_ID_DTYPE).tobytes()
            )
            n_docs, n_tokens = n_docs + len(encoded), int(end_offsets[-1])
    shard_id = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard_id,
                "name": name,
                "id_type": id_type.str,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
        ]
    )


def _read_shards(folder: str, shards: Iterator[tuple]) -> Iterator[tuple]:
    for name, id_type, base_offset in shards:
        with (
            files.open_mapped(f"{folder}/{name}.ids") as id_file,
            files.open_mapped(f"{folder}/{name}.offsets") as offset_file,
            files.open_mapped(f"{folder}/{name}.docs") as doc_file,
        ):
            bytes_per_id = np.dtype(id_type).itemsize
            offsets = map(int, np.frombuffer(offset_file.read_buffer(), _OFFSET_DTYPE))
            doc_ids = map(int, np.frombuffer(doc_file.read_buffer(), _DOC_ID_DTYPE))
            for doc_id, (start, end) in zip_longest(doc_ids, pairwise(offsets)):
                ids = np.frombuffer(
                    id_file.read_at((end - start) * bytes_per_id, start * bytes_per_id),
                    id_type,
                )
                yield doc_id, base_offset + start, ids.astype(TOKEN_ID_DTYPE).tobytes()
