"""Partition pruning and predicate pushdown for key lookups, to avoid full scans of large tables.

IDs and timestamps increase over time, so tables are range-partitioned and sorted by key. A lookup
selects the relevant partitions and pushes its key ranges down to the Parquet scan.
"""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

MAX_PUSHED_RANGES = 256

# Sequence numbers only order messages. They can have arbitrary gaps, so the row count of a range is unknown.
_SEQ_COLUMN = "seq"

_IDS_PER_PARTITION = 1_000_000
_ID_PARTITIONS = 4096
_HASH_PARTITIONS = 4
_RANGES_PER_GROUP = 16
_TIME_DIGITS = 13
_TIME_PARTITION_DIGITS = 4

# Suffix lengths to drop when clustering keys by prefix. The smallest that yields few enough clusters is used.
_CLUSTERING_LEVELS = (0, 3, 6)


class KeyRanges(NamedTuple):
    """The `partitions` containing a set of keys, and a filter `condition` that all those keys satisfy.

    `is_coarse` is true when there are too many keys for narrow ranges.
    """

    partitions: list[str]
    condition: Column
    is_coarse: bool = False


def key_partition(key: str) -> Column:
    """Map a key to one of a bounded set of partitions: ten days of dates or times, a million IDs, or a hash bucket."""
    key_sql = f"CAST(`{key}` AS STRING)"
    bucket_sql = f"concat('h', pmod(hash({key_sql}), {_HASH_PARTITIONS}))"
    if key == _SEQ_COLUMN:
        return F.expr(bucket_sql)
    return F.expr(f"""CASE
            WHEN {key_sql} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]' THEN concat('d', left({key_sql}, 9))
            WHEN {key_sql} RLIKE r'^[0-9]{{1,12}}\\z'
                THEN concat('n', CAST({key_sql} AS BIGINT) DIV {_IDS_PER_PARTITION} % {_ID_PARTITIONS})
            WHEN {key_sql} RLIKE r'^[0-9]{{{_TIME_DIGITS}}}\\z' THEN concat('t', left({key_sql}, {_TIME_PARTITION_DIGITS}))
            ELSE {bucket_sql}
        END""")


def time_key(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as a fixed-width key for `time_range` lookups."""
    return F.lpad(epoch_ms.cast("string"), _TIME_DIGITS, "0")


def time_range(key: str, start_ms: int, end_ms: int) -> KeyRanges:
    """Return the ranges of a `time_key` column from `start_ms` to `end_ms` inclusive, without running a Spark job."""
    start_key, end_key = (
        str(max(epoch_ms, 0)).zfill(_TIME_DIGITS) for epoch_ms in (start_ms, end_ms)
    )
    prefixes = range(
        int(start_key[:_TIME_PARTITION_DIGITS]),
        int(end_key[:_TIME_PARTITION_DIGITS]) + 1,
    )
    return KeyRanges(
        [f"t{prefix:0{_TIME_PARTITION_DIGITS}}" for prefix in prefixes],
        F.col(key).between(start_key, end_key),
    )


def key_ranges(keys_df: DataFrame) -> KeyRanges:
    """Return ranges covering the first column of `keys_df`, or one per partition if too many would be needed."""
    key_field = keys_df.schema[0]
    key_str = F.col(key_field.name).cast("string")
    for suffix_length in _CLUSTERING_LEVELS:
        bounds = _get_cluster_bounds(
            keys_df, F.left(key_str, F.length(key_str) - suffix_length)
        ).take(MAX_PUSHED_RANGES + 1)
        if len(bounds) <= MAX_PUSHED_RANGES:
            is_coarse = suffix_length == _CLUSTERING_LEVELS[-1]
            return KeyRanges(
                sorted({row.partition for row in bounds}),
                F.expr(_build_range_predicate(key_field, bounds)),
                is_coarse,
            )
    return partition_ranges(keys_df)


def partition_ranges(keys_df: DataFrame) -> KeyRanges:
    """Return one min/max range per partition for the first column of `keys_df`."""
    key_field = keys_df.schema[0]
    bounds = _get_cluster_bounds(keys_df, F.isnull(key_field.name)).collect()
    condition = (
        F.expr(_build_range_predicate(key_field, bounds))
        if len(bounds) <= MAX_PUSHED_RANGES
        else F.lit(True)
    )
    return KeyRanges(
        sorted({row.partition for row in bounds}), condition, is_coarse=True
    )


def folder_overlap_condition(scan_df: DataFrame, key: str) -> Column:
    """Return a predicate matching at least every `key` that appears in more than one folder of `scan_df`."""
    bounds_by_folder = defaultdict(list)
    for path, low, high in (
        scan_df.groupBy("_metadata.file_path")
        .agg(F.min(key), F.max(key))
        .dropna()
        .collect()
    ):
        bounds_by_folder[path.rpartition("/")[0]] += low, high

    overlaps, max_high = [], None
    for low, high in sorted(
        (min(bounds), max(bounds)) for bounds in bounds_by_folder.values()
    ):
        if overlaps and low <= overlaps[-1].high:
            overlaps[-1] = Row(
                low=overlaps[-1].low, high=max(overlaps[-1].high, min(high, max_high))
            )
        elif max_high is not None and low <= max_high:
            overlaps.append(Row(low=low, high=min(high, max_high)))
        max_high = high if max_high is None else max(max_high, high)
    if len(overlaps) > MAX_PUSHED_RANGES:
        return F.lit(True)
    return F.isnull(key) | F.expr(_build_range_predicate(scan_df.schema[key], overlaps))


def split_by_condition(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows where the key `condition` is true and rows where it is false or null."""
    return df.filter(condition), df.filter(~F.coalesce(condition, F.lit(False)))


def _get_cluster_bounds(keys_df: DataFrame, cluster: Column) -> DataFrame:
    """Return the `low` and `high` bounds of the first column of `keys_df` per `partition` and cluster."""
    key = keys_df.columns[0]
    # Consecutive sequence numbers hash across all buckets, and older tables store some in range partitions.
    partition = F.lit("*") if key == _SEQ_COLUMN else key_partition(key)
    return keys_df.groupBy(partition.alias("partition"), cluster).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )


def _build_range_predicate(key_field: StructField, ranges: list[Row]) -> str:
    """Build a SQL predicate matching any of `ranges`, nested in groups to reduce comparisons per row."""

    def to_sql_literal(value: object) -> str:
        return f"CAST(CAST(X'{str(value).encode().hex()}' AS STRING) AS {key_field.dataType.simpleString()})"

    def to_range_sql(low: object, high: object) -> str:
        if low == high:
            return f"`{key_field.name}` = {to_sql_literal(low)}"
        return f"`{key_field.name}` >= {to_sql_literal(low)} AND `{key_field.name}` <= {to_sql_literal(high)}"

    intervals = sorted((row.low, row.high) for row in ranges if row.low is not None)
    predicates = [
        f"`{key_field.name}` IS NULL" if len(intervals) < len(ranges) else "false"
    ]
    for start in range(0, len(intervals), _RANGES_PER_GROUP):
        group = intervals[start : start + _RANGES_PER_GROUP]
        group_sql = " OR ".join(to_range_sql(*interval) for interval in group)
        predicates.append(
            f"{to_range_sql(group[0][0], max(high for _, high in group))} AND ({group_sql})"
        )
    return " OR ".join(predicates)
