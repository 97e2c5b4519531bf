"""Exact substring deduplication: find every byte covered by a long repeated substring, using run-length indexes.

A whole corpus is too large to index on one machine, so Spark first partitions its windows into shards such that
identical windows are always co-located:

1. Derive an anchor from each window's bytes. A window whose anchor occurs only once is unique.
2. Assign each repeated anchor a partition key (`home`) based on the first text that contains it. Near duplicates
   then reach the same shard as long segments, which is the input that a run-length index compresses best.
3. Index each shard and use its matching statistics to find the long matches.

An anchor with too many bytes for one shard is skewed (`is_crowded`), and its segments are spread across shards.
Each of those shards reports its own repeats and emits one copy of each distinct window for another pass with longer
anchors. The final pass uses whole windows as anchors. This bounds each task's share of a passage without missing
any matches.

Only a text with a repeated anchor or an exact duplicate can contain a repeat. A Bloom filter of these candidates,
which has no false negatives, keeps the other texts out of the shuffles and sorts.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.llm.anchors import MAX_WINDOW_BYTES, ANCHOR_RUN_DTYPE, find_anchor_runs
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.frames import (
    Workspace,
    wrap_rows,
    content_key,
    materialize,
    to_utf8_bytes,
)
from tillhouse.llm.run_index import RunIndex
from tillhouse.llm.tasks import map_batches, map_partitions
from tillhouse.operators.joins import salted_join, union_by_name

# The input to an index is less than three times this many bytes, plus one separator per segment.
MAX_SHARD_BYTES = 320 << 10

# An index processes its segments in lockstep, so its iteration count is the byte length of the longest segment.
_WINDOWS_PER_SEGMENT = 2048
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCH_SCHEMA = "key binary, start int, end int"


def find_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, repeated `spans` and the `kept` bytes for each row of `docs` (`doc_id`, `text`).

    A UTF-8 byte is repeated if it is covered by a `min_bytes`-byte substring that also occurs at another position,
    in the same row or any other. All occurrences count, including the first, so a long text that appears in two rows
    is fully repeated in both. Spans are the maximal runs of repeated bytes, from `start` to `end` (exclusive).
    A null text is treated as empty. `shard_bytes` affects only performance.
    """
    annotated = _with_spans(
        docs.select("doc_id", "text"),
        min_bytes,
        shard_bytes,
        _text_outside_spans(b"".join, "binary"),
    )
    content = to_utf8_bytes("row.text")
    retained_bytes = F.coalesce("rest", content)
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return annotated.select(
        "row.doc_id",
        *alias_columns(
            n_bytes=F.length(content).cast("long"), spans=spans, kept=retained_bytes
        ),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, and drop rows that are fully repeated.

    Partially covered characters are also removed so the text stays valid UTF-8. Rows without repeats are unchanged.
    """
    remaining_text = _text_outside_spans(
        lambda parts: "".join(part.decode(errors="ignore") for part in parts), "string"
    )
    annotated = _with_spans(docs, min_bytes, shard_bytes, remaining_text)
    first_span = F.get("spans", 0)
    retained_docs = annotated.filter(
        F.col("spans").isNull()
        | (first_span.end - first_span.start < F.octet_length("row.text"))
    )
    return retained_docs.select(
        F.col("row").withField("text", F.coalesce("rest", "row.text")).alias("row")
    ).select("row.*")


def _with_spans(
    docs: DataFrame, window: int, shard_bytes: int, remaining_text: Column
) -> DataFrame:
    """Return each `row` with its repeated `spans` and remaining text (`rest`). Both are null if it has no repeats."""
    if not (1 <= window <= MAX_WINDOW_BYTES and 1 <= shard_bytes <= MAX_SHARD_BYTES):
        raise ValueError(
            f"min_bytes must be from 1 to {MAX_WINDOW_BYTES}, and shard_bytes up to {MAX_SHARD_BYTES}"
        )
    key = content_key(to_utf8_bytes("text"))
    texts = docs.filter(F.octet_length("text") >= window).select(
        *alias_columns(key=key, origin=F.lit(0), content=to_utf8_bytes("text"))
    )
    with Workspace(docs.sparkSession) as workspace:
        repeats, candidate_filter = _find_repeated_texts(
            texts, window, shard_bytes, workspace
        )
        materialized_repeats = materialize(repeats)
    candidates, non_candidates = _split_candidates(
        wrap_rows(docs, key=key), candidate_filter
    )
    joined = salted_join(
        candidates,
        materialized_repeats,
        ["key"],
        materialized_repeats.select("key", "copies"),
        "row.doc_id",
    )
    return union_by_name(
        joined.select("row", "spans", remaining_text.alias("rest")),
        non_candidates.select("row"),
    )


def _split_candidates(
    df: DataFrame, candidate_filter: BlockedBloomFilter
) -> list[DataFrame]:
    """Split `df` into rows whose `key` may be in `candidate_filter` and all other rows."""
    probed = candidate_filter.probe(df, "key", "is_suspect")
    return [
        probed.filter(F.col("is_suspect") == flag).drop("is_suspect")
        for flag in (True, False)
    ]


def _text_outside_spans(concat_parts, return_type: str) -> Column:
    """Build a column that applies `concat_parts` to the parts of `row.text` outside `spans` (null if no spans)."""

    def remove_spans(content, starts, ends):
        if content is None:
            return None
        return concat_parts(
            content[start:end]
            for start, end in zip([0, *ends], [*starts, len(content)])
        )

    content = F.when(F.col("spans").isNotNull(), to_utf8_bytes("row.text"))
    return F.udf(remove_spans, return_type, useArrow=True)(
        content, "spans.start", "spans.end"
    )


def _find_repeated_texts(
    texts: DataFrame, window: int, shard_bytes: int, workspace: Workspace
) -> tuple[DataFrame, BlockedBloomFilter]:
    """Return `key`, `copies` and `spans` for each distinct text with a repeat, and a Bloom filter containing those keys.

    Each row of `texts` holds the `content` at byte offset `origin` of the text `key`, initially the whole text.
    """
    matches, exact_duplicates = [], None
    for anchor in sorted({max(window // 2, 1), window - window // 8, window}):
        sketches = workspace.stage(_build_sketches(texts, window, anchor))
        segment_plan = _plan_segments(sketches, shard_bytes, workspace)
        if exact_duplicates is None:
            exact_duplicates = sketches.filter(F.col("copies") > 1)
            matches.append(
                exact_duplicates.selectExpr("key", "origin AS start", "size AS end")
            )
            candidate_filter = BlockedBloomFilter.of(
                segment_plan.select("key").union(exact_duplicates.select("key")), "key"
            )
            texts, _ = _split_candidates(texts, candidate_filter)
        segments = workspace.stage(_build_segments(texts, segment_plan, window, anchor))
        non_skewed, skewed = (
            segments.filter(F.col("is_crowded") == flag).drop("is_crowded")
            for flag in (False, True)
        )
        shards = non_skewed.repartition("home").sortWithinPartitions("home")
        matches.append(
            workspace.stage(
                map_partitions(
                    shards, partial(_match_segments, window, shard_bytes), _MATCH_SCHEMA
                )
            )
        )
        if skewed.isEmpty():
            break
        if anchor == window:
            matches.append(_match_single_windows(skewed, window, workspace))
            break
        repartitioned = skewed.repartitionByRange(
            "home", "key", "origin"
        ).sortWithinPartitions("home", "content")
        deduplicated = workspace.stage(
            map_partitions(
                repartitioned,
                partial(_deduplicate_within_shards, window, shard_bytes),
                f"{_MATCH_SCHEMA}, content binary",
            )
        )
        matches.append(deduplicated.filter(F.col("content").isNull()).drop("content"))
        texts = deduplicated.filter(F.col("content").isNotNull()).selectExpr(
            "key", "start AS origin", "content"
        )
    spans = _merged(reduce(DataFrame.union, matches))
    return (
        spans.join(exact_duplicates.select("key", "copies"), "key", "left").fillna(
            {"copies": 1}
        ),
        candidate_filter,
    )


def _build_sketches(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Compute each distinct text's anchor runs (`stretches`) and an id (`number`) that is stable only once staged."""

    def sketch_batch(keys, offsets, contents):
        contents = contents.to_pylist()
        runs_per_text = [
            find_anchor_runs(content, window, anchor) for content in contents
        ]
        flat_runs = np.concatenate(runs_per_text)
        run_structs = pa.StructArray.from_arrays(
            [flat_runs[name] for name in ANCHOR_RUN_DTYPE.names], ANCHOR_RUN_DTYPE.names
        )
        anchor_runs = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, runs_per_text)], dtype=np.int32), run_structs
        )
        return keys, offsets, [len(content) for content in contents], anchor_runs

    anchor_runs_type = "array<struct<anchor: long, start: int, end: int, hits: int>>"
    sketches = map_batches(
        texts,
        sketch_batch,
        f"key binary, origin int, size int, stretches {anchor_runs_type}",
    )
    aggregates = alias_columns(
        copies=F.count("*"), size=F.first("size"), stretches=F.first("stretches")
    )
    return (
        sketches.groupBy("key", "origin")
        .agg(*aggregates)
        .withColumn("number", F.monotonically_increasing_id())
    )


def _plan_segments(
    sketches: DataFrame, shard_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return each text's `cuts`: repeated-anchor ranges with a partition key (`home`) and skew flag (`is_crowded`)."""
    anchor_runs = sketches.select("number", F.inline("stretches"))
    total_bytes = F.sum(F.col("end") - F.col("start"))
    aggregates = alias_columns(
        hit_ct=F.sum("hits"),
        row_ct=F.count("*"),
        load=total_bytes,
        leader=F.min("number"),
        place=F.min("start"),
    )
    repeated_anchors = (
        anchor_runs.groupBy("anchor").agg(*aggregates).filter(F.col("hit_ct") > 1)
    )
    is_skewed = F.col("load") > shard_bytes
    # Anchors with the same `leader` all occur in one text, which bounds the size of each window partition.
    leader_window = (
        Window.partitionBy("leader")
        .orderBy("place", "anchor")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size_bucket = (
        F.sum(F.when(~is_skewed, F.col("load"))).over(leader_window) / shard_bytes
    )
    bucket = F.floor(
        F.when(is_skewed, F.col("place") / _WINDOWS_PER_SEGMENT).otherwise(size_bucket)
    )
    partition_cols = alias_columns(
        home=F.xxhash64("leader", is_skewed, bucket), is_crowded=is_skewed
    )
    anchor_partitions = workspace.stage(
        repeated_anchors.select("anchor", "row_ct", *partition_cols)
    )
    assigned_runs = salted_join(
        anchor_runs,
        anchor_partitions,
        ["anchor"],
        anchor_partitions.select("anchor", "row_ct"),
        "number",
        "inner",
    )
    ranges = F.sort_array(
        F.collect_list(F.struct("start", "end", "home", "is_crowded"))
    ).alias("cuts")
    return workspace.stage(
        assigned_runs.groupBy("number")
        .agg(ranges)
        .join(sketches.select("number", "key", "origin"), "number")
    )


def _build_segments(
    texts: DataFrame, segment_plan: DataFrame, window: int, anchor: int
) -> DataFrame:
    # A single groupBy both deduplicates texts and attaches their ranges, so each task holds only one sort.
    first_values = (
        F.first(name, ignorenulls=True).alias(name) for name in ("content", "cuts")
    )
    texts_with_ranges = (
        union_by_name(texts, segment_plan)
        .groupBy("key", "origin")
        .agg(*first_values)
        .filter(F.col("cuts").isNotNull())
    )
    flattened = texts_with_ranges.select(
        "key",
        "origin",
        "content",
        "cuts.start",
        "cuts.end",
        "cuts.home",
        "cuts.is_crowded",
    )
    schema = "home long, key binary, origin int, content binary, is_crowded boolean"
    return map_partitions(flattened, partial(_slice_segments, window, anchor), schema)


def _slice_segments(
    window: int, anchor: int, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for key, offset, content, *range_fields in texts:
        for start, end, partition_key, is_skewed in _merge_adjacent_ranges(
            zip(*range_fields), window
        ):
            step = 1 if is_skewed and anchor == window else _WINDOWS_PER_SEGMENT
            for segment_start in range(start, end - window + 1, step):
                yield partition_key, key, offset + segment_start, content[
                    segment_start : min(segment_start + step + window - 1, end)
                ], is_skewed


def _merge_adjacent_ranges(ranges: Iterable[tuple], window: int) -> list[list]:
    """Merge each range into the previous one if it has the same partition key and starts at the next window."""
    merged = []
    for start, end, partition_key, is_skewed in ranges:
        if merged and merged[-1][1:] == [start + window - 1, partition_key, is_skewed]:
            merged[-1][1] = end
        else:
            merged.append([start, end, partition_key, is_skewed])
    return merged


def _pack_shards(
    groups: Iterable[Iterable[tuple]], shard_bytes: int
) -> Iterator[dict[bytes, list]]:
    """Pack segments into shards without splitting a group. Each shard maps distinct content to its source locations."""
    shard, size = defaultdict(list), 0
    for group in groups:
        for _, key, offset, content in group:
            size += 1 if content in shard else len(content)
            shard[content].append((key, offset))
        if size >= shard_bytes:
            yield shard
            shard, size = defaultdict(list), 0
    if shard:
        yield shard


def _match_segments(
    window: int, shard_bytes: int, segments: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the matches among segments that share a partition key."""
    for shard in _pack_shards(
        (group for _, group in groupby(segments, itemgetter(0))), shard_bytes
    ):
        yield from _resolve_match_offsets(shard, RunIndex(list(shard)), window)


def _deduplicate_within_shards(
    window: int, shard_bytes: int, segments: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each shard's matches (with null content), then one copy of each distinct window (with content)."""
    for shard in _pack_shards(([segment] for segment in segments), shard_bytes):
        contents = list(shard)
        index = RunIndex(contents)
        yield from (
            (*match, None) for match in _resolve_match_offsets(shard, index, window)
        )
        for segment_id, start, end in index.first_copies(window):
            key, offset = shard[contents[segment_id]][0]
            yield key, offset + start, offset + end, contents[segment_id][start:end]


def _resolve_match_offsets(
    shard: dict[bytes, list], index: RunIndex, window: int
) -> Iterator[tuple]:
    for content, locations in shard.items():
        if len(locations) > 1:
            yield from (
                (key, offset, offset + len(content)) for key, offset in locations
            )
    locations_by_segment = list(shard.values())
    for segment_id, start, end in index.long_matches(window):
        if len(locations_by_segment[segment_id]) == 1:
            [(key, offset)] = locations_by_segment[segment_id]
            yield key, offset + start, offset + end


def _match_single_windows(
    skewed: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Find matches among single-window segments by grouping on content, which needs no index."""
    duplicate_counts = workspace.stage(
        skewed.groupBy("content").count().filter(F.col("count") > 1)
    )
    duplicates = salted_join(
        skewed, duplicate_counts, ["content"], duplicate_counts, "key", "left_semi"
    )
    return duplicates.select(
        "key", *alias_columns(start=F.col("origin"), end=F.col("origin") + window)
    )


def _merged(matches: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent matches into maximal `spans`.

    Starts and ends are sorted independently, so there is a gap wherever an end precedes the next start.
    """
    bounds = matches.groupBy("key").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    )
    span_starts = F.filter(
        "start", lambda start, i: F.coalesce(F.get("end", i - 1) < start, F.lit(True))
    )
    span_ends = F.filter(
        "end", lambda end, i: F.coalesce(end < F.get("start", i + 1), F.lit(True))
    )
    spans = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(*alias_columns(start=start, end=end)),
    )
    return bounds.select("key", spans.alias("spans"))
