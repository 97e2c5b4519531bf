"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries within each Spark partition.

A word is represented as token-position rows. A recursive query joins them to the merge table and merges the
word's leftmost minimum-rank pair until no mergeable pair remains. Decoding is an ordered aggregation over the
vocabulary. No shuffle is needed, and the token IDs match those of `tiktoken` without special tokens.
"""

import base64
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import or_empty, to_utf8_bytes
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.token_ids import TOKEN_ID_DTYPE, CachedWordEncoder, split_packed_ids
from tillhouse.llm.word_splitting import WORD_PATTERN, split_words

_LONG_WORD_BYTES = 96
_ROWS_PER_QUERY = 250_000
_IDS_PER_ROW = 8

# Every split of a token into two tokens is a merge. `spelling` has one character per byte. A merge is
# `ascending` if it ranks after its parts, which holds for all merges that occur with a trained vocabulary.
# `reach` is the length of the longest token that could consume either part in a competing merge.
_MERGE_TABLE_SQL = """
CREATE TABLE merges AS
WITH cuts AS (SELECT token AS rank, spelling, unnest(range(1, length(spelling))) AS cut FROM vocabulary),
pairs AS (
    SELECT l.token, r.token AS follower, rank, length(cuts.spelling) AS size,
        (cut = 1 OR l.token < rank) AND (cut = size - 1 OR r.token < rank) AS ascending
    FROM cuts
    JOIN vocabulary l ON l.spelling = substring(cuts.spelling, 1, cut)
    JOIN vocabulary r ON r.spelling = substring(cuts.spelling, cut + 1)
),
leftward AS (SELECT follower AS token, max(size) AS left_reach FROM pairs GROUP BY ALL),
rightward AS (SELECT token AS follower, max(size) AS right_reach FROM pairs GROUP BY ALL)
SELECT token, follower, rank, ascending, greatest(left_reach, right_reach, 1) AS reach
FROM pairs LEFT JOIN leftward USING (token) LEFT JOIN rightward USING (follower)
"""

# Each row also stores the next token, so an iteration needs only joins and no sort.
_MERGE_LEFTMOST_MINIMUM_SQL = """
WITH RECURSIVE state(word, place, token, follower, done) AS (
    SELECT word, place, token, follower, false FROM symbols
    UNION ALL (
        WITH minimum AS (
            SELECT word, min(rank::BIGINT << 32 | place) AS pair
            FROM state JOIN merges USING (token, follower) WHERE NOT done GROUP BY word
        ),
        chosen AS (SELECT word, (pair >> 32)::INTEGER AS rank, (pair & 4294967295)::INTEGER AS spot FROM minimum)
        SELECT word, place - coalesce(place > spot, false)::INTEGER,
            if(place = spot + 1, rank, token), if(place = spot - 1, rank, follower), spot IS NULL
        FROM state LEFT JOIN chosen USING (word) WHERE NOT done AND place IS DISTINCT FROM spot
    )
)
SELECT word, token FROM state WHERE done ORDER BY place
"""

# One merge per iteration is quadratic in word length. A pair with the minimum rank within its `reach` is
# guaranteed to be merged eventually, so for long words all such pairs are merged in one iteration, with the
# same result. In a run of identical overlapping pairs, every other pair is merged, starting from the left.
_MERGE_LOCAL_MINIMA_SQL = """
WITH RECURSIVE state(word, place, token, done) AS (
    SELECT word, place, token, false FROM symbols
    UNION ALL (
        WITH pairs AS (
            SELECT word, place, token, lead(token) OVER (PARTITION BY word ORDER BY place) AS follower
            FROM state WHERE NOT done
        ),
        ranked AS (
            SELECT word, place, token, rank, row_number() OVER along AS n,
                count(rank) OVER (PARTITION BY word) = 0 AS done,
                rank IS DISTINCT FROM lag(rank) OVER along AS opens_run,
                coalesce(rank = min(rank) OVER nearby, false) AS lowest
            FROM pairs LEFT JOIN (FROM merges WHERE ascending) USING (token, follower)
            WINDOW along AS (PARTITION BY word ORDER BY place), nearby AS (
                PARTITION BY word ORDER BY place
                ROWS BETWEEN coalesce(reach, 0) PRECEDING AND coalesce(reach, 0) FOLLOWING
            )
        ),
        runs AS (
            SELECT *, max(if(opens_run, n, 0)) OVER so_far AS head,
                max(if(opens_run AND lowest, n, 0)) OVER so_far AS lowest_head
            FROM ranked WINDOW so_far AS (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING)
        ),
        chosen AS (SELECT *, lowest AND head = lowest_head AND (n - head) % 2 = 0 AS contracts FROM runs)
        SELECT word, place, if(contracts, rank, token), done FROM chosen
        QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY place)
    )
)
SELECT word, token FROM state WHERE done ORDER BY place
"""

# Sorting dominates the cost of decoding, so each row holds several IDs; `remaining` counts the text's IDs from that
# row onward. Out-of-vocabulary IDs decode to the three UTF-8 bytes of the replacement character.
_TOKEN_TEXT_SQL = (
    "if(remaining > {0}, coalesce(v{0}.spelling, chr(239) || chr(191) || chr(189)), '')"
)
_VOCABULARY_JOIN_SQL = "LEFT JOIN vocabulary v{0} ON v{0}.token = id{0}"
_DECODE_SQL = f"""
SELECT text, string_agg(concat({", ".join(map(_TOKEN_TEXT_SQL.format, range(_IDS_PER_ROW)))}), '' ORDER BY remaining DESC)
FROM tokens {" ".join(map(_VOCABULARY_JOIN_SQL.format, range(_IDS_PER_ROW)))} GROUP BY text
"""


def encode(docs: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Tokenize `text` with a `.tiktoken` rank file, returning `doc_id` and packed `ids`. Null text yields no IDs."""
    ranks = _broadcast_ranks(docs, ranks_path)

    def encode_batch(doc_ids, texts):
        return doc_ids, _get_codec(ranks.value, pattern).encode(texts.to_pylist())

    return map_batches(_prepare_texts(docs), encode_batch, "doc_id long, ids binary")


def decode(encoded_docs: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's packed `ids`, returning `doc_id` and the `decoded` bytes.

    Null decodes to empty bytes, and an unknown ID to U+FFFD. Trailing bytes after the last complete ID are ignored.
    """
    ranks = _broadcast_ranks(encoded_docs, ranks_path)

    def decode_batch(doc_ids, ids):
        return doc_ids, _get_codec(ranks.value, WORD_PATTERN).decode(ids.to_pylist())

    inputs = encoded_docs.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_batches(inputs, decode_batch, "doc_id long, decoded binary")


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `ids`, `decoded` and `lossless` (`decoded` equals the text)."""
    ranks = _broadcast_ranks(docs, ranks_path)

    def round_trip_batch(doc_ids, contents):
        codec, contents = _get_codec(ranks.value, pattern), contents.to_pylist()
        ids = codec.encode([content.decode(errors="replace") for content in contents])
        decoded = codec.decode(ids)
        return (
            doc_ids,
            ids,
            decoded,
            [original == restored for original, restored in zip(contents, decoded)],
        )

    inputs = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("content")
    )
    return map_batches(
        inputs,
        round_trip_batch,
        "doc_id long, ids binary, decoded binary, lossless boolean",
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(or_empty("text")).alias("text")
    )


def _broadcast_ranks(df: DataFrame, ranks_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


class Codec:
    """A BPE codec that stores its vocabulary and merge table in a single-threaded, in-memory DuckDB database."""

    def __init__(self, rank_file: bytes, pattern: str = WORD_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = pattern
        self._memo = CachedWordEncoder(self._encode_words, capacity=400_000)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        token_texts = [token.decode("latin-1") for token in self._ranks]
        vocabulary_table = pa.table(
            {
                "token": pa.array(self._ranks.values(), pa.int32()),
                "spelling": token_texts,
            }
        )
        self._database.from_arrow(vocabulary_table).create("vocabulary")
        self._database.execute(_MERGE_TABLE_SQL)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text as packed token IDs."""
        return self._memo.encode(split_words(texts, self._pattern)) if texts else []

    def decode(self, packed_ids: Sequence[bytes]) -> list[bytes]:
        """Decode each sequence of packed token IDs to bytes."""
        id_table = _build_id_table(packed_ids)
        chunks_by_text = [[] for _ in packed_ids]
        for batch in id_table.to_batches(_ROWS_PER_QUERY):
            self._database.register("tokens", pa.Table.from_batches([batch]))
            for text_index, chunk in self._database.execute(_DECODE_SQL).fetchall():
                chunks_by_text[text_index].append(chunk.encode("latin-1"))
        return [b"".join(chunks) for chunks in chunks_by_text]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        utf8_words = [word.encode() for word in words]
        ids = {
            word: self._ranks[word].to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            for word in utf8_words
            if word in self._ranks
        }
        for query, is_long in (
            (_MERGE_LEFTMOST_MINIMUM_SQL, False),
            (_MERGE_LOCAL_MINIMA_SQL, True),
        ):
            pending = [
                word
                for word in utf8_words
                if word not in ids and (len(word) > _LONG_WORD_BYTES) == is_long
            ]
            batch_indices = (
                np.cumsum([len(word) for word in pending]) // _ROWS_PER_QUERY
            )
            batch_starts = np.unique(batch_indices, return_index=True)[1].tolist()
            for start, end in zip(batch_starts, [*batch_starts[1:], len(pending)]):
                ids.update(
                    zip(
                        pending[start:end],
                        self._contract(pending[start:end], query),
                        strict=True,
                    )
                )
        return [ids[word] for word in utf8_words]

    def _contract(self, words: list[bytes], query: str) -> list[bytes]:
        word_lengths = np.array([len(word) for word in words])
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(word_lengths) - 1] = -1
        symbols = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), word_lengths),
            "place": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "follower": next_tokens,
        }
        merged = (
            self._database.register("symbols", pa.table(symbols))
            .execute(query)
            .fetchnumpy()
        )
        return split_packed_ids(
            merged["token"], np.searchsorted(merged["word"], np.arange(len(words) + 1))
        )


def _build_id_table(packed_ids: Sequence[bytes]) -> pa.Table:
    """Build the input table for `_DECODE_SQL`. Each text starts on a new row, and its last row is zero-padded."""
    token_cts = np.array(
        [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in packed_ids], np.int32
    )
    row_cts = -(-token_cts // _IDS_PER_ROW)
    padded_sizes = (row_cts * _IDS_PER_ROW * TOKEN_ID_DTYPE.itemsize).tolist()
    padded_ids = b"".join(
        ids[:size].ljust(size, b"\0") for ids, size in zip(packed_ids, padded_sizes)
    )
    columns = np.frombuffer(padded_ids, "<i4").reshape(-1, _IDS_PER_ROW).T
    text_indices = np.repeat(np.arange(len(packed_ids), dtype=np.int32), row_cts)
    row_offsets = (
        np.arange(len(text_indices)) - (np.cumsum(row_cts) - row_cts)[text_indices]
    )
    remaining = (token_cts[text_indices] - _IDS_PER_ROW * row_offsets).astype(np.int32)
    return pa.table(
        {
            "text": text_indices,
            "remaining": remaining,
            **{f"id{n}": ids for n, ids in enumerate(columns)},
        }
    )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes, pattern: str) -> Codec:
    return Codec(rank_file, pattern)
