"""Jobs that compact the small files written by micro-batches. They can run concurrently with the streaming jobs."""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sinks.appends import AppendTable
from tillhouse.sinks.archive import (
    ARCHIVE_FILE_BYTES,
    archive_inventory,
    merge_archive_days,
)
from tillhouse.storage import Location

logger = logging.getLogger(__name__)

# These directories hold commits or Spark's internal files and never contain a table.
_NON_TABLE_DIRS = (
    "answers",
    "commit=",
    "day=",
    "done",
    "ds=",
    "inbox",
    "slices",
    "stream",
    "topic=",
)


def merge_partitions_job(
    spark: SparkSession,
    folder: str,
    partitions: Sequence[str] = ("*",),
    min_commits: int = 8,
) -> dict[str, list[str]]:
    """Compact partitions with at least `min_commits` new commits into sorted files, for every table under `folder`.

    Run on a schedule against a warehouse, a checkpoint or a single table, and once after the initial load.
    Returns the compacted partitions, keyed by table path.
    """
    compacted = {
        table.folder.path: table.merge(partitions, min_commits)
        for table in _find_tables(Location(spark, folder))
    }
    logger.info(
        "rewrote %d partitions in %d tables",
        sum(map(len, compacted.values())),
        len(compacted),
    )
    return compacted


def log_archive_compaction_job(
    spark: SparkSession,
    archive: str,
    days: Sequence[str] = (),
    file_bytes: int = ARCHIVE_FILE_BYTES,
) -> DataFrame:
    """Compact the log archive for the given days (yyyyMMdd; all by default) and return the resulting inventory."""
    merge_archive_days(spark, archive, days, file_bytes)
    return archive_inventory(spark, archive)


def _find_tables(folder: Location) -> Iterator[AppendTable]:
    if table := AppendTable.open(folder):
        yield table
        return
    for name in folder.names():
        if (
            "".join(name.partition("=")[:2]) not in _NON_TABLE_DIRS
            and not (folder / name).is_file()
        ):
            yield from _find_tables(folder / name)
