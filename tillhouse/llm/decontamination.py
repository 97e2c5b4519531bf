"""Detect benchmark contamination in documents using SimHash over item-length sliding windows.

Each window's fingerprint is looked up in an eight-block Hamming index, which is guaranteed to find every item
whose fingerprint is within the radius. Candidates are then verified by exact weighted shingle similarity.

The benchmark is broadcast in size-bounded batches, so searching the corpus needs no shuffle. The full corpus is
searched only once: multiple batches read only the texts that pass a prefilter built from all benchmark shingles.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from math import log2
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns, total
from tillhouse.llm.frames import (
    Workspace,
    wrap_rows,
    content_key,
    materialize,
    to_utf8_bytes,
)
from tillhouse.llm.hamming import hamming_ball
from tillhouse.llm.shingle_screen import prefilter_texts, build_shingle_filter
from tillhouse.llm.shingles import Shingle, from_bits, shingle_hashes, shingles, to_bits
from tillhouse.llm.tasks import map_partitions, map_rows
from tillhouse.operators.joins import salted_join

_NUM_BLOCKS = 8
_WINDOW_BATCH_SIZE = 2048
_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_LEAKS_TYPE = (
    "array<struct<item_id: long, similarity: double, first_word: int, n_words: int>>"
)


@dataclass(frozen=True)
class LeakRules:
    """Match thresholds: a leak needs fingerprints within `radius` bits and a similarity of at least `min_similarity`.

    Similarity is the weighted Jaccard similarity of the window's and the item's shingles. Shingles that occur in
    more items get lower weights, so a prompt shared by all items is weak evidence. A verbatim match has Hamming
    distance 0, and a match with similarity 0.8 has a distance of about 10.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15


class BenchmarkItem(NamedTuple):
    item_id: int | None
    content: bytes
    # Shingle hash -> number of items containing it, only for shingles that also occur in other items.
    shared: dict[int, int]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    portion_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id`, `contaminated` and the `leaks` of `benchmark` items for each row of `docs` (`doc_id`, `text`).

    `benchmark` has columns `item_id` and `text`. Each leak holds the `item_id` and the `similarity`, `first_word`
    and `n_words` of the best-matching window, with ties going to the earliest. Case, whitespace and ASCII
    punctuation are ignored. A document shorter than an item is treated as a single window. Texts and items that
    are null or shorter than a shingle never match, and duplicate items count once. `portion_bytes` limits the
    item text per broadcast and does not affect the result.
    """
    leaks_df = _find_contaminated_texts(docs, benchmark, rules, portion_bytes)
    keyed_df = docs.select("doc_id", content_key(to_utf8_bytes("text")).alias("key"))
    joined_df = salted_join(
        keyed_df, leaks_df, ["key"], leaks_df.select("key", "copies"), "doc_id"
    )
    leaks = F.coalesce("leaks", F.array().cast(_LEAKS_TYPE))
    return joined_df.select(
        "doc_id", *alias_columns(contaminated=F.col("leaks").isNotNull(), leaks=leaks)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    portion_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` reports no leaks."""
    leaks_df = _find_contaminated_texts(docs, benchmark, rules, portion_bytes)
    keyed_df = wrap_rows(docs, key=content_key(to_utf8_bytes("text")))
    key_counts = leaks_df.select("key", "copies")
    return salted_join(
        keyed_df, leaks_df.select("key"), ["key"], key_counts, "row.doc_id", "left_anti"
    ).select("row.*")


def normalize_words(content: bytes) -> list[bytes]:
    return (
        content.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_AS_SPACE)
        .split()
    )


def shingle_weight(item_frequency: int, item_count: int) -> int:
    """Return the IDF weight of a shingle found in `item_frequency` items, as an integer so that sums are exact."""
    return round(16 * log2(1 + item_count / item_frequency))


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, portion_bytes: int
) -> DataFrame:
    """Return `key`, `copies` and `leaks` for each distinct text with at least one leak."""
    spark = docs.sparkSession
    texts = docs.select(
        *alias_columns(
            key=content_key(to_utf8_bytes("text")), content=to_utf8_bytes("text")
        )
    )
    with Workspace(spark) as workspace:
        items = workspace.stage(
            _prepare_items(benchmark, rules.shingle_words, workspace)
        )
        item_count, item_bytes = items.agg(
            F.count("*"), total(F.length("content"))
        ).first()
        if item_bytes > portion_bytes:
            texts = workspace.stage(_filter_candidates(texts, items, rules))
        batch_results = []
        item_iter = (
            BenchmarkItem(row.item_id, bytes(row.content), row.shared or {})
            for row in items.toLocalIterator()
        )
        for batch in _batch_items(item_iter, portion_bytes):
            broadcast = spark.sparkContext.broadcast(
                _ItemBatch(batch, item_count, rules)
            )
            matches = map_partitions(
                texts,
                partial(_scan_for_leaks, broadcast),
                f"key binary, leaks {_LEAKS_TYPE}",
            )
            dedup_aggs = alias_columns(
                copies=F.count("*"), leaks=F.sort_array(F.first("leaks"))
            )
            batch_results.append(materialize(matches.groupBy("key").agg(*dedup_aggs)))
            broadcast.unpersist()
    if len(batch_results) == 1:
        return batch_results[0]
    merge_aggs = alias_columns(
        copies=F.max("copies"), leaks=F.sort_array(F.flatten(F.collect_list("leaks")))
    )
    return materialize(
        reduce(DataFrame.union, batch_results).groupBy("key").agg(*merge_aggs)
    )


def _filter_candidates(
    texts: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Prefilter `texts` to those that could match a benchmark item.

    Shingles absent from the benchmark get the maximum weight, so at least a `min_similarity` fraction of a matching
    window's shingles must come from an item. No text dropped here could therefore pass the exact check.
    """
    shingle_count, min_size = (
        items.filter(F.col("size") > 0).agg(total("size"), F.min("size")).first()
    )
    shingle_filter = build_shingle_filter(
        items.select(F.explode("hashes").alias("shingle")), shingle_count
    )
    return prefilter_texts(
        texts,
        shingle_filter,
        partial(_hash_text_shingles, rules.shingle_words),
        min_size or 1,
        rules.min_similarity,
    )


def _hash_text_shingles(shingle_words: int, content: bytes) -> np.ndarray:
    return shingle_hashes(shingles(normalize_words(content), shingle_words))


def _prepare_items(
    benchmark: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Return deduplicated items with the `BenchmarkItem` fields, their `size` in shingles and shingle `hashes`."""

    def add_shingle_hashes(key, item_id, content):
        hashes = _hash_text_shingles(shingle_words, content)
        return key, item_id, content, len(hashes), np.unique(hashes).tolist()

    columns = alias_columns(
        key=content_key(to_utf8_bytes("text"), "item_id"),
        item_id=F.col("item_id"),
        content=to_utf8_bytes("text"),
    )
    schema = "key binary, item_id long, content binary, size int, hashes array<long>"
    items = workspace.stage(
        map_rows(benchmark.select(*columns), add_shingle_hashes, schema).dropDuplicates(
            ["key"]
        )
    )
    item_shingles = items.select("key", F.explode("hashes").alias("shingle"))
    shared_counts = workspace.stage(
        item_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    shared_shingles = salted_join(
        item_shingles, shared_counts, ["shingle"], shared_counts, "key", "inner"
    )
    shared_map = F.map_from_entries(F.collect_list(F.struct("shingle", "count"))).alias(
        "shared"
    )
    return items.join(
        shared_shingles.groupBy("key").agg(shared_map), "key", "left"
    ).drop("key")


def _batch_items(
    items: Iterable[BenchmarkItem], portion_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one batch, each holding either a single item or at most `portion_bytes` of text."""
    batch, batch_bytes = [], 0
    for item in items:
        if batch and batch_bytes + len(item.content) > portion_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += len(item.content) + 1
    yield batch


@dataclass
class _ItemBatch:
    items: list[BenchmarkItem]
    item_ct: int
    rules: LeakRules

    @cached_property
    def index(self) -> "ItemIndex":
        """The batch's index, built once per worker because workers cache broadcast values across tasks."""
        return ItemIndex(self.items, self.item_ct, self.rules)


def _scan_for_leaks(portion: Broadcast, texts: Iterator[tuple]) -> Iterator[tuple]:
    index = portion.value.index
    return ((key, leaks) for key, content in texts if (leaks := index.leaks(content)))


class _IndexEntry(NamedTuple):
    item_id: int | None
    fingerprint: int
    shingles: Counter
    weight: int


class ItemIndex:
    """Index of benchmark item fingerprints, keyed by item size and each of the eight fingerprint bytes."""

    def __init__(
        self, items: Iterable[BenchmarkItem], item_count: int, rules: LeakRules
    ):
        self._rules = rules
        self._unseen_weight = shingle_weight(1, item_count)
        # Pigeonhole principle: fingerprints within `radius` bits have at least one block within this ball's radius.
        self._ball = hamming_ball(64 // _NUM_BLOCKS, rules.radius // _NUM_BLOCKS)
        self._weights: dict[Shingle, int] = {}
        self._sizes: dict[Shingle, tuple[int, ...]] = {}
        self._entries: list[_IndexEntry] = []
        self._blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for item in items:
            if item_shingles := list(
                shingles(normalize_words(item.content), rules.shingle_words)
            ):
                frequencies = (
                    item.shared.get(hash_value, 1)
                    for hash_value in shingle_hashes(item_shingles).tolist()
                )
                self._weights.update(
                    zip(
                        item_shingles,
                        (shingle_weight(count, item_count) for count in frequencies),
                    )
                )
                self._file(item.item_id, item_shingles)

    def leaks(self, content: bytes) -> list[tuple[int | None, float, int, int]]:
        """Return `(item_id, similarity, first_word, n_words)` for the best-matching window of each leaked item."""
        words = normalize_words(content)
        shingle_words = self._rules.shingle_words
        if self._sizes.keys().isdisjoint(shingles(words, shingle_words)):
            return []
        best: dict[int, tuple] = {}
        for item_size, window_size, first_start, last_start in self._promising_windows(
            words
        ):
            span = list(
                shingles(
                    words[first_start : last_start + window_size + shingle_words - 1],
                    shingle_words,
                )
            )
            for offset, fingerprint in enumerate(self._fingerprints(span, window_size)):
                for entry_idx in self._within_radius(fingerprint, item_size):
                    entry = self._entries[entry_idx]
                    if entry_idx in best and best[entry_idx][1] == 1:
                        continue
                    similarity = self._similarity(
                        span[offset : offset + window_size], entry
                    )
                    if (
                        similarity >= self._rules.min_similarity
                        and similarity > best.get(entry_idx, (None, 0))[1]
                    ):
                        best[entry_idx] = (
                            entry.item_id,
                            similarity,
                            first_start + offset,
                            window_size + shingle_words - 1,
                        )
        return list(best.values())

    def _file(self, item_id: int | None, item_shingles: list[Shingle]) -> None:
        item_size = len(item_shingles)
        (fingerprint,) = self._fingerprints(item_shingles, item_size)
        for block, value in enumerate(fingerprint.to_bytes(_NUM_BLOCKS, "little")):
            self._blocks[item_size, block, value].append(len(self._entries))
        self._entries.append(
            _IndexEntry(
                item_id,
                fingerprint,
                Counter(item_shingles),
                int(self._weigh(item_shingles).sum()),
            )
        )
        for shingle in item_shingles:
            if item_size not in (item_sizes := self._sizes.get(shingle, ())):
                self._sizes[shingle] = (*item_sizes, item_size)

    def _promising_windows(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield `(item_size, window_size, first_start, last_start)` for each batch of consecutive candidate windows.

        Sizes are in shingles. A window's similarity is bounded by the fraction of its weight that comes from
        shingles found in items of that size, so no window pruned here could pass the exact check.
        """
        positions_by_size = defaultdict(list)
        for position, item_sizes in enumerate(
            map(self._sizes.get, shingles(words, self._rules.shingle_words))
        ):
            for item_size in item_sizes or ():
                positions_by_size[item_size].append(position)
        weights = self._weigh(shingles(words, self._rules.shingle_words))
        for item_size, matched_positions in positions_by_size.items():
            window_size = min(item_size, len(weights))
            matched_weights = np.zeros_like(weights)
            matched_weights[matched_positions] = weights[matched_positions]
            upper_bounds = _window_sums(matched_weights, window_size) / _window_sums(
                weights, window_size
            )
            starts = np.flatnonzero(upper_bounds >= self._rules.min_similarity)
            is_boundary = (np.diff(starts) > 1) | (starts[1:] % _WINDOW_BATCH_SIZE == 0)
            for batch_starts in (
                np.split(starts, np.flatnonzero(is_boundary) + 1) if len(starts) else ()
            ):
                yield item_size, window_size, int(batch_starts[0]), int(
                    batch_starts[-1]
                )

    def _weigh(self, text_shingles: Iterable[Shingle]) -> np.ndarray:
        return np.fromiter(
            (
                self._weights.get(shingle, self._unseen_weight)
                for shingle in text_shingles
            ),
            np.int64,
        )

    def _fingerprints(
        self, text_shingles: Sequence[Shingle], window_size: int
    ) -> list[int]:
        """Compute the unsigned weighted SimHash of each sliding window of `window_size` shingles."""
        votes = (
            2 * to_bits(shingle_hashes(text_shingles)).astype(np.int64) - 1
        ) * self._weigh(text_shingles)[:, None]
        return from_bits(_window_sums(votes, window_size) > 0).view("<u8").tolist()

    def _within_radius(self, fingerprint: int, item_size: int) -> list[int]:
        candidates = {
            idx
            for block, value in enumerate(fingerprint.to_bytes(_NUM_BLOCKS, "little"))
            for mask in self._ball
            for idx in self._blocks.get((item_size, block, value ^ mask), ())
        }
        distances = {
            idx: (self._entries[idx].fingerprint ^ fingerprint).bit_count()
            for idx in candidates
        }
        return [
            idx for idx, distance in distances.items() if distance <= self._rules.radius
        ]

    def _similarity(self, window: Sequence[Shingle], entry: _IndexEntry) -> float:
        overlap = sum(
            self._weights[shingle] * count
            for shingle, count in (Counter(window) & entry.shingles).items()
        )
        return overlap / (int(self._weigh(window).sum()) + entry.weight - overlap)


def _window_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    prefix_sums = np.cumsum(values, axis=0)
    sums = prefix_sums[window_size - 1 :].copy()
    sums[1:] -= prefix_sums[:-window_size]
    return sums
