"""Append-only partitioned Parquet tables with one commit per micro-batch.

part=P/commit=N           rows appended to partition P by commit N
part=P/_merged/commit=N   partition P up to commit N, compacted by the `merge-partitions` job
_commits/N                manifest with the table metadata, written last to mark commit N complete
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from tillhouse.operators.joins import semi_join
from tillhouse.operators.key_ranges import key_partition, key_ranges, partition_ranges
from tillhouse.operators.keyed import latest
from tillhouse.operators.windows import WINDOW
from tillhouse.sinks.commits import (
    commit,
    commit_partitions,
    commit_folder,
    read_folders,
)
from tillhouse.storage import Location

PARTITION = "part"

_MERGED_SUFFIX = "_merged"

# Lookups read whole Parquet pages, so each point lookup costs about one page. Small pages are slower to write,
# so summary tables, whose windows are looked up in contiguous ranges, use larger ones.
_PAGE_ROWS = 256
_WINDOW_PAGE_ROWS = 4096


def sorted_writer(df: DataFrame, sort_by: Sequence[str]) -> DataFrameWriter:
    """Return a sorted Parquet writer optimized for data skipping in lookups on `sort_by`."""
    page_rows = (
        _WINDOW_PAGE_ROWS
        if next(name for name in sort_by if name != PARTITION) in WINDOW
        else _PAGE_ROWS
    )
    return (
        df.sortWithinPartitions(*sort_by)
        .write.format("parquet")
        .option("parquet.page.row.count.limit", page_rows)
    )


class AppendTable:
    """An append-only table in `folder`, sorted by `sort_by` and range-partitioned on the first sort column.

    Compaction deduplicates on the `unique_key` columns, if any, keeping the latest row by `precedence`.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        sort_by: Sequence[str],
        unique_key: Sequence[str] = (),
        precedence: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = schema
        self._sort_by = sort_by
        self._unique = unique_key
        self._precedence = precedence
        self._commits = folder / "_commits"

    @classmethod
    def open(cls, folder: Location) -> AppendTable | None:
        """Open the table from its latest commit manifest, or return None if there are no commits."""
        commit_ids = (folder / "_commits").names()
        if not commit_ids:
            return None
        manifest = json.loads(
            (folder / "_commits" / max(commit_ids, key=int)).read_text()
        )
        return cls(folder, StructType.fromJson(manifest["schema"]), *manifest["order"])

    def append(self, df: DataFrame, commit_id: int) -> None:
        """Append `df` as a single commit. Idempotent for a given `commit_id`."""
        if not (self._commits / str(commit_id)).exists():
            partitioned_df = df.select(
                *self.schema.names, key_partition(self._sort_by[0]).alias(PARTITION)
            )
            writer = sorted_writer(partitioned_df, [PARTITION, *self._sort_by])
            self.complete(
                commit_id,
                commit_partitions(writer, [PARTITION], self.folder, commit_id),
            )

    def complete(self, commit_id: int, partitions: Sequence[str]) -> None:
        """Write the manifest that makes a commit visible to readers. Call after all its `partitions` are published."""
        order_spec = [self._sort_by, self._unique, self._precedence]
        if not (manifest_file := self._commits / str(commit_id)).exists():
            manifest_file.write_text(
                json.dumps(
                    {
                        "partitions": partitions,
                        "schema": self.schema.jsonValue(),
                        "order": order_spec,
                    }
                )
            )

    def has_commits(self, before: int) -> bool:
        """Return whether any commit has an ID below `before`."""
        return (self._commits / str(before - 1)).exists() or any(
            int(name) < before for name in self._commits.names()
        )

    def folders(
        self, partitions: Sequence[str] = ("*",), before: int | None = None
    ) -> dict[str, list[str]]:
        """Map each non-empty partition in `partitions` to the fewest folders covering its commits below `before`."""
        before = self._next_commit_id() if before is None else before
        pattern = f"{PARTITION}={{{','.join(partitions)}}}/{{commit=*,{_MERGED_SUFFIX}/commit=*}}"
        commits_by_partition = defaultdict(list)
        for path in self.folder.glob(pattern) if partitions else ():
            if (commit_id := int(path.rpartition("=")[2])) < before:
                commits_by_partition[path.partition("/")[0]].append(
                    (commit_id, _MERGED_SUFFIX in path, (self.folder / path).path)
                )
        return {
            partition: _folders_since_last_merge(sorted(commits))
            for partition, commits in commits_by_partition.items()
        }

    def read(
        self, keys_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally semi-joined to `keys_df`, whose first column must be the leading sort column.

        If `before` is set, read only earlier commits.
        """
        if keys_df is None:
            return self.scan(self.folders(before=before))
        if keys_df.columns[0] != self._sort_by[0]:
            raise ValueError(
                f"{self.folder.path} is looked up by {self._sort_by[0]}, not by {keys_df.columns[0]}"
            )
        ranges = key_ranges(keys_df)
        candidates_df = self.scan(self.folders(ranges.partitions, before)).filter(
            ranges.condition
        )
        if ranges.is_coarse:
            # Most keys in a backlog fall outside the stored ranges and cannot match, so drop them before the shuffle.
            keys_df = keys_df.filter(
                partition_ranges(candidates_df.select(keys_df.columns[0])).condition
            )
        return semi_join(candidates_df, keys_df)

    def scan(self, folders: dict[str, list[str]]) -> DataFrame:
        """Read the rows in the given commit folders."""
        return read_folders(
            self.folder.spark,
            self.schema,
            [path for paths in folders.values() for path in paths],
        )

    def read_commit(self, commit_id: int) -> DataFrame:
        """Read the rows appended by a single commit."""
        manifest_file = self._commits / str(commit_id)
        partitions = (
            json.loads(manifest_file.read_text())["partitions"]
            if manifest_file.exists()
            else []
        )
        return self.scan(
            {
                name: [commit_folder(self.folder / name, commit_id).path]
                for name in partitions
            }
        )

    def merge(
        self, partitions: Sequence[str] = ("*",), min_commits: int = 1
    ) -> list[str]:
        """Compact the `partitions` with at least `min_commits` commits since their last compaction; return their names.

        Compaction only adds folders, so it can run concurrently with the job that writes the table.
        """
        before = self._next_commit_id()
        compacted_partitions = []
        for partition, paths in self.folders(partitions, before).items():
            if sum(
                f"/{partition}/{_MERGED_SUFFIX}/" not in path for path in paths
            ) >= max(min_commits, 1):
                df = self.scan({partition: paths})
                df = latest(df, self._unique, self._precedence) if self._unique else df
                writer = sorted_writer(
                    df.repartitionByRange(*self._sort_by), self._sort_by
                )
                commit(writer, self.folder / partition / _MERGED_SUFFIX, before - 1)
                compacted_partitions.append(partition)
        return compacted_partitions

    def _next_commit_id(self) -> int:
        return max(map(int, self._commits.names()), default=-1) + 1


def _folders_since_last_merge(folders: list[tuple[int, bool, str]]) -> list[str]:
    start_index = max(
        (index for index, (_, is_merged, _) in enumerate(folders) if is_merged),
        default=0,
    )
    return [path for _, _, path in folders[start_index:]]
