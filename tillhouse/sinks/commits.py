"""Numbered commits, the unit of file publication for all sinks.

A commit is written to a hidden staging directory and then renamed to `commit=N`. Commits are atomic for readers
and idempotent for writers: a retry after a failure skips a commit that already exists. Like Spark's streaming
checkpoints, this requires a single writer per directory and a file system with atomic renames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from tillhouse.storage import WITHOUT_SUCCESS_FILE, Location, ScratchDir

# Commit ID for data written before the first micro-batch, which is commit 1.
INITIAL_LOAD = 0

_PREFIX = "commit="


def commit_folder(folder: Location, commit_id: int) -> Location:
    """Return the location of a published commit."""
    return folder / f"{_PREFIX}{commit_id}"


def commit_ids(folder: Location) -> list[int]:
    """Return the commit IDs in `folder` in ascending order."""
    return sorted(
        int(name.removeprefix(_PREFIX))
        for name in folder.names()
        if name.startswith(_PREFIX)
    )


def commit(writer: DataFrameWriter, folder: Location, commit_id: int) -> Location:
    """Publish the output of `writer` as a commit in `folder`, unless that commit already exists."""
    target = commit_folder(folder, commit_id)
    if not target.exists():
        with ScratchDir(folder.spark, folder.path) as scratch:
            staging_dir = scratch / "draft"
            writer.options(**WITHOUT_SUCCESS_FILE).save(staging_dir.path)
            staging_dir.publish_as(target)
    return target


def commit_partitions(
    writer: DataFrameWriter, columns: Sequence[str], folder: Location, commit_id: int
) -> list[str]:
    """Publish one commit per partition (`column=VALUE/...`) in a single Spark job and return the partition paths.

    A retry after a failure publishes only the missing commits.
    """
    with ScratchDir(folder.spark, folder.path) as scratch:
        staging_dir = scratch / "draft"
        writer.options(**WITHOUT_SUCCESS_FILE).partitionBy(*columns).save(
            staging_dir.path
        )
        partitions = staging_dir.glob("/".join(f"{column}=*" for column in columns))
        for partition in partitions:
            target = commit_folder(folder / partition, commit_id)
            if not target.exists():
                (staging_dir / partition).publish_as(target)
    return partitions


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return df.selectExpr(*(_cast(f"`{column.name}`", column) for column in schema))


def _cast(expr: str, column: StructField) -> str:
    return f"CAST({expr} AS {column.dataType.simpleString()}) AS `{column.name}`"


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read the Parquet files in `paths`, or return an empty DataFrame if there are no paths."""
    if not paths:
        return spark.range(0).selectExpr(*(_cast("NULL", column) for column in schema))
    return spark.read.schema(schema).parquet(*paths)
