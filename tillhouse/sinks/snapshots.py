"""Snapshot tables, overwritten in full or by daily partition. Readers see the latest commit."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import run_concurrently
from tillhouse.sinks.catalog import partition_values
from tillhouse.sinks.commits import (
    commit,
    commit_partitions,
    commit_folder,
    commit_ids,
    conform_to_schema,
    read_folders,
)
from tillhouse.storage import Location


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the stored snapshot.

    The overwrite is atomic, so a failed run leaves the previous snapshot in place.
    """
    folder = Location(rows.sparkSession, path)
    commit_id = max(commit_ids(folder), default=0) + 1
    snapshot_dir = commit(
        rows.write.format("parquet").partitionBy(*partition_by), folder, commit_id
    )
    return read_folders(folder.spark, rows.schema, [snapshot_dir.path]).select(
        *rows.columns
    )


def replace_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_path: str
) -> dict[str, DataFrame]:
    """Run `replace_table` concurrently for each table, writing to a subdirectory named after it."""
    writes = [
        partial(replace_table, df, f"{base_path}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def read_replaced_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the latest snapshot written to `path` by `replace_table`."""
    folder = Location(spark, path)
    commits = commit_ids(folder)
    if not commits:
        raise FileNotFoundError(f"no table has been stored at {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(commit_folder(folder, commits[-1]).path)


class DayTable:
    """A table partitioned by day, where each write overwrites only the affected partitions.

    Additional `partition_by` columns define subpartitions that are overwritten independently. In methods that
    accept or return days, a subpartition is identified by its slash-separated partition values.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema_ddl: str, *partition_by: str
    ):
        self.folder = Location(spark, path)
        self.schema = StructType.fromDDL(schema_ddl)
        self.partition_by = partition_by

    def _day_folder(self, day: str) -> Location:
        return self.folder / "/".join(
            map("=".join, zip(self.partition_by, day.split("/"), strict=True))
        )

    def _days(self) -> list[str]:
        paths = self.folder.glob(
            "/".join(f"{column}=*" for column in self.partition_by)
        )
        return [partition_values(path) for path in paths]

    def next_commit_id(self) -> int:
        """Return the commit ID for the next batch write."""
        return (
            max(
                (n for day in self._days() for n in commit_ids(self._day_folder(day))),
                default=0,
            )
            + 1
        )

    def locations(
        self, days: Iterable[str] | None = None, before: int | None = None
    ) -> dict[str, str]:
        """Map each stored day to the path of its latest commit, optionally prior to commit `before`."""
        paths_by_day = {}
        for day in self._days() if days is None else days:
            commits = [
                n
                for n in commit_ids(self._day_folder(day))
                if before is None or n < before
            ]
            if commits:
                paths_by_day[day] = commit_folder(
                    self._day_folder(day), commits[-1]
                ).path
        return paths_by_day

    def read(
        self, days: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all partitions or only `days`, optionally as they were prior to commit `before`."""
        paths = self.locations(days, before).values()
        if not paths:
            return read_folders(self.folder.spark, self.schema, [])
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def replace_days(
        self, rows: DataFrame, commit_id: int, days: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any other partitions listed in `days`."""
        # Rebalancing produces one file for a small partition and splits a large one across multiple tasks.
        writer = (
            conform_to_schema(rows, self.schema)
            .hint("rebalance", *self.partition_by)
            .write.format("parquet")
        )
        commit_partitions(writer, self.partition_by, self.folder, commit_id)
        for day in self.locations(days):
            commit_folder(self._day_folder(day), commit_id).create()
