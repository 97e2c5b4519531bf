"""Merge-on-read keyed tables on plain Parquet, which does not support MERGE.

Each micro-batch appends only its changed rows, and readers select the latest row for each key.
Write cost therefore scales with batch size rather than table size, and the table also serves as a
changelog that downstream jobs can stream.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.key_ranges import split_by_condition, folder_overlap_condition
from tillhouse.operators.keyed import latest
from tillhouse.sinks.appends import AppendTable
from tillhouse.sinks.commits import conform_to_schema
from tillhouse.storage import Location

_METADATA_COLUMNS = "commit_id bigint, is_tombstone boolean"
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class TableSpec:
    """Schema and merge settings for a keyed table.

    columns: the schema as a DDL string.
    key: primary key columns, compared null-safely. The table is range-partitioned on the first one.
    version: columns that order rows with the same key, regardless of write order. If empty, the last write wins.
    keeps_versions: whether to retain superseded versions in the changelog, for readers that need the full history.
    served: a SQL predicate. Rows that fail it are stored but excluded from `read`.
    helpers: internal columns needed for merging, which `read` drops.
    """

    columns: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()
    keeps_versions: bool = False
    served: str = "true"
    helpers: tuple[str, ...] = ()

    @property
    def changelog_columns(self) -> str:
        return f"{self.columns}, {_METADATA_COLUMNS}"


def drop_tombstones(entries: DataFrame) -> DataFrame:
    """Filter out tombstones and expose `commit_id` as `revision`, which is higher for later writes."""
    upserts = entries.filter(~F.col("is_tombstone"))
    return upserts.withColumn("revision", F.col("commit_id")).drop(
        "commit_id", "is_tombstone"
    )


class UpsertTable:
    """A merge-on-read keyed table stored at `path`."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.path = path
        self.layout = spec
        self.schema = StructType.fromDDL(spec.columns)
        entry_schema = StructType.fromDDL(spec.changelog_columns)
        self._precedence = (*spec.version, "commit_id")
        unique_key = (*spec.key, *spec.version) if spec.keeps_versions else spec.key
        self._entries = AppendTable(
            Location(spark, path), entry_schema, spec.key, unique_key, self._precedence
        )
        self._layout_file = Location(spark, path) / _LAYOUT_FILE

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> UpsertTable:
        """Open an existing table using its stored spec."""
        spec_file = Location(spark, path) / _LAYOUT_FILE
        if not spec_file.exists():
            raise FileNotFoundError(f"no keyed table has been written at {path}")
        raw_spec = json.loads(spec_file.read_text())
        fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in raw_spec.items()
        }
        return cls(spark, path, TableSpec(**fields))

    def upsert(self, df: DataFrame, commit_id: int) -> None:
        """Upsert `df`, treating rows flagged `is_tombstone` as deletes. Replaying a commit is a no-op.

        For unversioned tables, keys must be unique in `df`. Versioned tables reject deletes because
        tombstones have no version; soft-delete their rows and filter them with `served` instead.
        """
        if "is_tombstone" not in df.columns:
            df = df.withColumn("is_tombstone", F.lit(False))
        elif self.layout.version:
            raise ValueError(f"{self.path} is versioned, so its rows cannot be deleted")
        if not self._layout_file.exists():
            self._layout_file.write_text(json.dumps(asdict(self.layout)))
        entries = conform_to_schema(
            df.withColumn("commit_id", F.lit(commit_id)), self._entries.schema
        )
        if self.layout.version and not self.layout.keeps_versions:
            entries = latest(entries, self.layout.key, self.layout.version)
        self._entries.append(entries, commit_id)

    def has_commits(self, before: int) -> bool:
        """Return whether the table has any commits prior to `before`."""
        return self._entries.has_commits(before)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows that satisfy `served`, without helper columns, optionally filtered by `keys`."""
        return self.rows(keys).filter(self.layout.served).drop(*self.layout.helpers)

    def rows(
        self, keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row for each non-deleted key, including helper columns.

        `keys` restricts the result to matching rows and must contain at least the first key column.
        `before` reads the table as it was prior to that commit.
        """
        if keys is None and not self.layout.keeps_versions:
            entries = self._last_entries(before)
        else:
            entries = latest(
                self._entries.read(keys, before), self.layout.key, self._precedence
            )
        return entries.filter(~F.col("is_tombstone")).select(*self.schema.names)

    def changelog(
        self, keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the changelog underlying `rows`, including superseded rows. See `drop_tombstones`."""
        return drop_tombstones(self._entries.read(keys, before))

    def committed(self, commit_id: int) -> DataFrame:
        """Read the rows written by a single commit. See `drop_tombstones`."""
        return drop_tombstones(self._entries.read_commit(commit_id))

    def _last_entries(self, before: int | None) -> DataFrame:
        """Return the latest changelog entry for each key.

        Keys are unique within a directory, so only key ranges that overlap across directories are shuffled.
        """
        folders = self._entries.folders(before=before)
        entries = self._entries.scan(folders)
        if all(len(paths) == 1 for paths in folders.values()):
            return entries
        overlapping, disjoint = split_by_condition(
            entries, folder_overlap_condition(entries, self.layout.key[0])
        )
        return union_by_name(
            latest(overlapping, self.layout.key, self._precedence), disjoint
        )
