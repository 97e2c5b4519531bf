"""Archive of raw log lines, stored as UTF-8 text partitioned by day.

day=D/commit=N          lines appended by one micro-batch
day=D/commit=N-merged   all lines up to commit N, compacted into a few large files
day=D/_superseded/      folders replaced by compaction, ignored by readers
"""

import uuid
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.measures import alias_columns, total
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.sinks.commits import commit_partitions, read_folders
from tillhouse.storage import Location, ScratchDir

ARCHIVE_FILE_BYTES = 128 * 1024 * 1024

_MERGED_SUFFIX = "-merged"
_STORED_LINE_SCHEMA = """day string, payload string,
    file_path string, file_size bigint, file_block_start bigint, file_block_length bigint"""

# Compaction packs chunks of the input files into output files. A chunk is split only if it exceeds
# `_MAX_UNSPLIT_CHUNK_RATIO` of the target file size.
_CHUNK_KEY = ("day", "file_path", "file_block_start", "piece")
_CHUNKS_PER_FILE = 16
_MAX_UNSPLIT_CHUNK_RATIO = 1 / 8


class _Commit(NamedTuple):
    number: int
    is_merged: bool
    path: str


def day_partitioned_sink(
    lines_df: DataFrame, path: str, commit_id: int, file_bytes: int = ARCHIVE_FILE_BYTES
) -> None:
    """Append `lines_df` (`seq`, `day`, `payload`) as UTF-8 text under `day=VALUE`, in files of about `file_bytes`.

    Spark limits files by record count, not by bytes. Each day's lines are therefore sorted by hash, so any long
    run has about that day's average line size, and the record limit is derived from the largest daily average.
    """
    line_sizes_df = lines_df.groupBy("day").agg(
        F.avg(F.octet_length("payload") + 1).alias("line_bytes")
    )
    max_avg_line_bytes = line_sizes_df.agg(F.max("line_bytes")).first()[0] or 1
    shuffled_df = (
        lines_df.hint("rebalance", "day")
        .sortWithinPartitions("day", F.xxhash64("seq"))
        .select("day", "payload")
    )
    writer = shuffled_df.write.format("text").option(
        "maxRecordsPerFile", max(1, int(file_bytes / max_avg_line_bytes))
    )
    commit_partitions(writer, ["day"], Location(lines_df.sparkSession, path), commit_id)


def read_day_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each archived line exactly once as `day` and `payload`, even after an interrupted compaction."""
    return _read_active_lines(Location(spark, path)).select("day", "payload")


def archive_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return the line count, byte count, sum of line CRC-32s, file count and largest file size for each day."""
    line_metrics = {
        "line_ct": F.lit(1),
        "byte_ct": F.octet_length("payload") + 1,
        "line_checksum": F.crc32("payload"),
    }
    file_aggs = (F.sum(expr).alias(name) for name, expr in line_metrics.items())
    file_stats_df = (
        _read_active_lines(Location(spark, path))
        .groupBy("day", "file_path", "file_size")
        .agg(*file_aggs)
    )
    day_aggs = (F.sum(name).alias(name) for name in line_metrics)
    return file_stats_df.groupBy("day").agg(
        *day_aggs,
        *alias_columns(file_ct=F.count("*"), max_file_bytes=F.max("file_size")),
    )


def merge_archive_days(
    spark: SparkSession,
    path: str,
    days: Sequence[str] = (),
    file_bytes: int = ARCHIVE_FILE_BYTES,
) -> None:
    """Compact the given days (default: all) into files of at most `file_bytes`. An oversized line gets its own file.

    Each day's compacted folder is published atomically and supersedes the commits it covers, which are then moved
    to `_superseded`. Later commits are untouched, so the archiving job can keep running, and an interrupted
    compaction can be retried.
    """
    archive = Location(spark, path)
    active_by_day = {
        day: _active_commits(commits)
        for day, commits in _commits(archive, days).items()
    }
    pending_by_day = {
        day: commits
        for day, commits in active_by_day.items()
        if not commits[-1].is_merged
    }
    if pending_by_day:
        with ScratchDir(spark, path) as scratch:
            staging_dir = scratch / "draft"
            lines_df = _assign_chunks(
                _read_commits(
                    archive, [c for commits in pending_by_day.values() for c in commits]
                ),
                file_bytes,
            )
            layout_df = scratch.stage(_layout(lines_df, file_bytes))
            _repartition_by_output_file(
                lines_df, layout_df, file_bytes
            ).write.partitionBy("day", "file").text(staging_dir.path)
            for staged_path in staging_dir.glob("day=*/file=*/*.txt"):
                day, file_partition, _ = staged_path.split("/")
                (staging_dir / staged_path).publish_as(
                    scratch / day / f"lines-{file_partition.removeprefix('file=')}.txt"
                )
            for day, commits in pending_by_day.items():
                (scratch / day).create().publish_as(
                    archive / f"{commits[-1].path}{_MERGED_SUFFIX}"
                )
    for day, commits in _commits(archive, days).items():
        for commit in commits[: -len(_active_commits(commits))]:
            (archive / commit.path).publish_as(
                archive / day / f"_superseded/{commit.number}-{uuid.uuid4().hex[:8]}"
            )


def _commits(archive: Location, days: Sequence[str] = ()) -> dict[str, list[_Commit]]:
    """List the commits in each day partition, oldest first."""
    commits_by_day = defaultdict(list)
    for path in archive.glob("day=*/commit=*"):
        day, _, name = path.partition("/commit=")
        if not days or day.removeprefix("day=") in days:
            commits_by_day[day].append(
                _Commit(
                    int(name.removesuffix(_MERGED_SUFFIX)),
                    name.endswith(_MERGED_SUFFIX),
                    path,
                )
            )
    return {day: sorted(commits) for day, commits in commits_by_day.items()}


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    return commits[
        max(
            (index for index, commit in enumerate(commits) if commit.is_merged),
            default=0,
        ) :
    ]


def _read_active_lines(archive: Location) -> DataFrame:
    return _read_commits(
        archive,
        [
            commit
            for commits in _commits(archive).values()
            for commit in _active_commits(commits)
        ],
    )


def _read_commits(archive: Location, commits: Sequence[_Commit]) -> DataFrame:
    if not commits:
        return read_folders(archive.spark, StructType.fromDDL(_STORED_LINE_SCHEMA), [])
    reader = archive.spark.read.schema(
        "payload string, day string, commit string"
    ).option("basePath", archive.path)
    lines_df = reader.text([(archive / commit.path).path for commit in commits])
    metadata_columns = (
        f"_metadata.file_{name}"
        for name in ("path", "size", "block_start", "block_length")
    )
    return lines_df.select("day", "payload", *metadata_columns)


def _assign_chunks(lines_df: DataFrame, file_bytes: int) -> DataFrame:
    """Add each line's byte `size` and chunk ID (`piece`).

    A small input split forms one chunk; a large one is hash-partitioned into several.
    """
    chunk_count = F.ceil(F.col("file_block_length") * _CHUNKS_PER_FILE / file_bytes)
    return lines_df.withColumns(
        {
            "size": F.octet_length("payload") + 1,
            "piece": F.pmod(F.xxhash64("payload"), chunk_count),
        }
    )


def _packable_line_size(file_bytes: int) -> Column:
    """Return the line size, or null if the line exceeds half of `file_bytes` and gets its own file."""
    return F.when(2 * F.col("size") <= file_bytes, F.col("size"))


def _layout(lines_df: DataFrame, file_bytes: int) -> DataFrame:
    """Compute the output file layout, with one row per chunk.

    `start` is the chunk's byte offset within its day, `moves_whole` marks unsplit chunks, and `room` is the
    usable capacity of each of the day's files. A file receives everything that starts within its capacity,
    so the capacity leaves headroom for the largest unsplit chunk or packable line.
    """
    packable_size = _packable_line_size(file_bytes)
    is_unsplit = F.sum("size") <= file_bytes * _MAX_UNSPLIT_CHUNK_RATIO
    max_unit_bytes = F.when(is_unsplit, F.sum("size")).otherwise(F.max(packable_size))
    chunks_df = lines_df.groupBy(*_CHUNK_KEY).agg(
        *alias_columns(
            byte_ct=total(packable_size), moves_whole=is_unsplit, longest=max_unit_bytes
        )
    )
    day_window = Window.partitionBy("day")
    start_offset = F.sum("byte_ct").over(day_window.orderBy(*_CHUNK_KEY)) - F.col(
        "byte_ct"
    )
    return chunks_df.select(
        *_CHUNK_KEY,
        "moves_whole",
        *alias_columns(
            start=start_offset, room=file_bytes - F.max("longest").over(day_window)
        ),
    )


def _repartition_by_output_file(
    lines_df: DataFrame, layout_df: DataFrame, file_bytes: int
) -> DataFrame:
    """Assign each line an output `file` and repartition by it, with about one task per file.

    This is the only shuffle for unsplit chunks. A chunk that is oversized because of duplicate or long lines is
    sorted first and split at line boundaries. No task sorts an entire day.
    """

    def get_file_id(offset: Column) -> Column:
        return F.floor(offset / F.col("room")).cast("string")

    start_offset = F.col("start")
    packable_size = _packable_line_size(file_bytes)
    file_count, split_chunk_count = layout_df.agg(
        F.count_distinct("day", get_file_id(start_offset)),
        F.count_if(~F.col("moves_whole")),
    ).first()
    joined_df = lookup(lines_df, layout_df, _CHUNK_KEY)
    if split_chunk_count:
        chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("payload")
        offset_in_chunk = F.coalesce(
            F.sum(packable_size).over(
                chunk_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        )
        dedicated_file_id = F.concat(
            F.lit("long-"),
            F.hex(F.xxhash64(*_CHUNK_KEY, F.row_number().over(chunk_window))),
        )
        file_id = F.when(packable_size.isNull(), dedicated_file_id).otherwise(
            get_file_id(start_offset + offset_in_chunk)
        )
        is_split = F.col("moves_whole").eqNullSafe(False)
        split_df = joined_df.filter(is_split)
        unsplit_df = joined_df.filter(~is_split)
        assigned_df = union_by_name(
            split_df.withColumn("file", file_id),
            unsplit_df.withColumn("file", get_file_id(start_offset)),
        )
    else:
        assigned_df = joined_df.withColumn("file", get_file_id(start_offset))
    return assigned_df.select("day", "payload", "file").repartition(
        max(file_count + split_chunk_count, 1), "day", "file"
    )
