"""Dimension tables that are created and dropped according to routing rules.

To support source schema evolution, a dimension is stored as cells: one row per row key and column,
versioned by the change event that wrote it. Writes are append-only, and reads select the latest version.
Cells are partitioned and sorted by row key, so a lookup reads only the requested rows.
"""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.values import map_with_lookup
from tillhouse.operators.key_ranges import key_partition
from tillhouse.operators.keyed import EVENT_ORDER, latest
from tillhouse.sinks.appends import PARTITION, AppendTable, sorted_writer
from tillhouse.sinks.catalog import Database, catalog_name
from tillhouse.sinks.commits import commit_partitions, conform_to_schema, read_folders
from tillhouse.storage import Location

CELL_SCHEMA = "sink_table string, row_key string, column_name string, cell_value string, ts_ms bigint, seq bigint"
CELL_KEY = ("sink_table", "row_key", "column_name")

# A cell with a null column name is a tombstone that masks all older cells of its row. Written in SQL so that catalog
# views and `dim_upsert` share one definition. Cells are unique within a commit, so one shuffle by row key is enough.
_CURRENT_CELLS = """
    SELECT sink_table, row_key, column_name, cell.cell_value
    FROM (
        SELECT *, max(IF(column_name IS NULL, cell, NULL)) OVER (PARTITION BY sink_table, row_key) AS deletion
        FROM (
            SELECT sink_table, row_key, column_name, max(struct(ts_ms, seq, cell_value)) AS cell
            FROM (SELECT * FROM {cells} DISTRIBUTE BY sink_table, row_key)
            GROUP BY sink_table, row_key, column_name
        )
    )
    WHERE column_name IS NOT NULL AND (deletion IS NULL OR cell > deletion)
"""

_CURRENT_ROWS = f"""
    SELECT row_key, map_from_entries(collect_list(struct(column_name, cell_value))) AS cells
    FROM ({_CURRENT_CELLS})
    GROUP BY row_key
"""


def dim_upsert(cells: DataFrame) -> DataFrame:
    """Return the latest value of each non-deleted cell, regardless of arrival order."""
    return cells.sparkSession.sql(_CURRENT_CELLS, cells=cells)


class Sink(NamedTuple):
    """A dimension table's routing rules and the commit ID of its last full rebuild."""

    rules: list[str]
    built_at: int


class DimensionStore:
    """A directory with one keyed table per sink, plus manifests of the sinks that existed at each commit.

    A sink is rebuilt in a new directory when its rules change. A dropped sink's files are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)
        self.schema = StructType.fromDDL(CELL_SCHEMA)
        self._records = self.folder / "_sinks"

    def sinks(self, before: int | None = None) -> dict[str, Sink]:
        """Return the current sinks, or those that existed prior to commit `before`."""
        manifest_ids = [
            int(name)
            for name in self._records.names()
            if before is None or int(name) < before
        ]
        manifest = (
            json.loads((self._records / str(max(manifest_ids))).read_text())
            if manifest_ids
            else {}
        )
        return {name: Sink(*fields) for name, fields in manifest.items()}

    def sync_dim_tables(
        self, rules_by_sink: Mapping[str, list[str]], commit_id: int
    ) -> dict[str, Sink]:
        """Replace the set of active sinks as of `commit_id`. A retried commit keeps its original manifest."""
        current = self.sinks(before=commit_id + 1)
        desired = {
            name: (
                current[name]
                if name in current and current[name].rules == rules
                else Sink(rules, commit_id)
            )
            for name, rules in rules_by_sink.items()
        }
        manifest_file = self._records / str(commit_id)
        if desired == current or manifest_file.exists():
            return current
        manifest_file.write_text(json.dumps(desired))
        return desired

    def write(self, cells: DataFrame, commit_id: int) -> None:
        """Append each cell to the table named by its `sink_table`, in a single Spark job."""
        sinks = self.sinks(before=commit_id + 1)
        folders = {name: _folder_name(name, sink) for name, sink in sinks.items()}
        routed = latest(cells, CELL_KEY).withColumn(
            "table", map_with_lookup(F.col("sink_table"), folders)
        )
        routed = routed.dropna(subset=["table"]).withColumn(
            PARTITION, key_partition("row_key")
        )
        part_cols = ["table", PARTITION]
        written = commit_partitions(
            sorted_writer(routed, [*part_cols, "row_key"]),
            part_cols,
            self.folder,
            commit_id,
        )
        for name, sink in sinks.items():
            prefix = f"table={folders[name]}/"
            if partitions := [
                path.removeprefix(prefix) for path in written if path.startswith(prefix)
            ]:
                self._stored(name, sink).complete(commit_id, partitions)

    def written_cells(
        self, name: str, row_keys: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read a table's versioned cells.

        Optionally restrict them to the single-column `row_keys` and to commits prior to `before`.
        """
        keys = None if row_keys is None else row_keys.toDF("row_key")
        return self._stored(name, self.sinks(before)[name]).read(keys, before)

    def committed_cells(self, name: str, commit_id: int) -> DataFrame:
        """Read the cells written to a table by a single commit."""
        return self._stored(name, self.sinks(commit_id + 1)[name]).read_commit(
            commit_id
        )

    def cells(self) -> DataFrame:
        """Return the current cells of all tables."""
        partitions = (
            paths
            for table in self.sinks().items()
            for paths in self._stored(*table).folders().values()
        )
        folders = [path for paths in partitions for path in paths]
        return dim_upsert(read_folders(self.folder.spark, self.schema, folders))

    def table(
        self, name: str, schema: StructType, row_keys: DataFrame | None = None
    ) -> DataFrame:
        """Pivot a table's cells into rows, optionally filtered by `row_keys`.

        The first field of `schema` is the row key. Missing cells become null.
        """
        key, *value_cols = schema.names
        aggs = (
            F.max(F.when(F.col("column_name") == col, F.col("cell_value"))).alias(col)
            for col in value_cols
        )
        grouped = dim_upsert(self.written_cells(name, row_keys)).groupBy(
            "sink_table", F.col("row_key").alias(key)
        )
        return conform_to_schema(grouped.agg(*aggs), schema)

    def register(self, database: Database, since: int | None = None) -> None:
        """Register each table as a view of `row_key` and a `cells` map, or refresh it if already registered.

        For tables dropped or rebuilt at or after commit `since`, the views are dropped or replaced.
        """
        sinks = self.sinks()
        previous_sinks = self.sinks(before=since)
        registered_tables = database.tables()
        for name in previous_sinks.keys() - sinks.keys():
            database.drop_view(name)
            database.drop_table(f"{name}_cells")
        for name, sink in sinks.items():
            if (
                sink != previous_sinks.get(name)
                or catalog_name(name) not in registered_tables
            ):
                database.replace_table(
                    f"{name}_cells",
                    self.schema,
                    self._stored(name, sink).folder.create().path,
                )
                database.replace_view(
                    name,
                    _CURRENT_ROWS.format(cells=database.full_name(f"{name}_cells")),
                )
            else:
                database.refresh(f"{name}_cells")

    def _stored(self, name: str, sink: Sink) -> AppendTable:
        folder = self.folder / f"table={_folder_name(name, sink)}"
        return AppendTable(folder, self.schema, ["row_key"], CELL_KEY, EVENT_ORDER)


def _folder_name(name: str, sink: Sink) -> str:
    return f"{catalog_name(name)}-{sink.built_at}"
