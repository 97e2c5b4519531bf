"""Split a backlog of topic files into slices that preserve arrival order.

Spark batches files by modification time, but the files within a commit have interleaved `seq` ranges.
A job that requires in-order processing can only split the backlog between files whose ranges do not overlap.
"""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TopicFile(NamedTuple):
    first_seq: int
    last_seq: int
    size: int
    path: str


def file_positions(messages: DataFrame) -> DataFrame:
    """Select the `seq`, source file size and source file path of each message in a file-based topic."""
    return messages.select("seq", "_metadata.file_size", "_metadata.file_path")


def topic_files(positions: DataFrame) -> list[TopicFile]:
    """Collect each file's `seq` range from the output of `file_positions`, sorted by first `seq`.

    The collected list is no larger than Spark's own file listing.
    """
    seq_ranges = (
        positions.groupBy("file_size", "file_path")
        .agg(F.min("seq"), F.max("seq"))
        .collect()
    )
    return sorted(
        TopicFile(first, last, size, unquote(path))
        for size, path, first, last in seq_ranges
    )


def slice_starts(files: Sequence[TopicFile], max_bytes: int) -> list[int]:
    """Return the starting `seq` of every slice after the first.

    Once a slice reaches `max_bytes`, it ends at the next file boundary where `seq` ranges do not overlap.
    """
    starts, slice_bytes, max_seq = [], 0, None
    for file in files:
        if slice_bytes >= max_bytes and file.first_seq > max_seq:
            starts.append(file.first_seq)
            slice_bytes = 0
        slice_bytes = slice_bytes + file.size
        max_seq = file.last_seq if max_seq is None else max(max_seq, file.last_seq)
    return starts
