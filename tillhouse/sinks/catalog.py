"""Warehouse databases in the Spark catalog. All tables are external, so dropping one does not delete its files."""

import hashlib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.storage import Location

_PLAIN_NAME = re.compile("[a-z][a-z0-9_]{0,99}")
_RECURSIVE_LOOKUP_OPTION = "OPTIONS (recursiveFileLookup true)"


def catalog_name(name: str) -> str:
    """Sanitize a name for use as a table or folder name. Plain lowercase names are returned unchanged.

    Sink names come from routing rules, so they can be arbitrary strings. Sanitized names get a hash suffix to
    avoid collisions between names that differ only in case or in the replaced characters.
    """
    if _PLAIN_NAME.fullmatch(name):
        return name
    return f"t_{re.sub('[^a-z0-9]+', '_', name.lower())[:64]}_{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def partition_values(path: str) -> str:
    """Extract the values from a partition path, e.g. `a/b` from `x=a/y=b`."""
    return "/".join(segment.partition("=")[2] for segment in path.split("/"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Database:
    """A catalog database, created if it does not exist. `location` defaults to Spark's warehouse directory."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location_clause = f"LOCATION {self._location(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
        )

    def _location(self, path: str) -> str:
        return _quote_literal(Location(self.spark, path).qualified())

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return (
            f"{_quote_identifier(self.name)}.{_quote_identifier(catalog_name(table))}"
        )

    def tables(self) -> list[str]:
        """List the names of the database's tables and views."""
        rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.full_name(table))

    def refresh(self, table: str) -> None:
        """Refresh the table's cached metadata so that new files are visible to this session."""
        self.spark.catalog.refreshTable(self.full_name(table))

    def create_table(
        self,
        table: str,
        schema: StructType,
        path: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register the Parquet files under `path` with a declared schema, unless the table exists."""
        layout_clause = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
            if partition_by
            else _RECURSIVE_LOOKUP_OPTION
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} ({schema.toDDL()}) "
            f"USING parquet {layout_clause} LOCATION {self._location(path)}"
        )

    def drop_table(self, table: str) -> None:
        """Drop an external table if it exists. Raise ValueError for a managed table, as its files would be deleted."""
        qualified_name = self.full_name(table)
        if not self.spark.catalog.tableExists(qualified_name):
            return
        if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is not an external table, so dropping it would lose data"
            )
        self.spark.sql(f"DROP TABLE {qualified_name}")

    def replace_table(self, table: str, schema: StructType, path: str) -> None:
        """Register an external table, replacing any existing one with the same name."""
        self.drop_table(table)
        self.create_table(table, schema, path)

    def replace_view(self, view: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def drop_view(self, view: str) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.full_name(view)}")

    def point_partitions(
        self, table: str, columns: Sequence[str], locations: Mapping[str, str]
    ) -> None:
        """Set each partition's location, adding any missing partitions. `locations` is keyed by `partition_values`."""
        qualified_name = self.full_name(table)
        existing_partitions = {
            partition_values(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
        }
        add_clauses = []
        for partition, path in locations.items():
            assignments = (
                f"{_quote_identifier(column)} = {_quote_literal(value)}"
                for column, value in zip(columns, partition.split("/"))
            )
            partition_spec = f"PARTITION ({', '.join(assignments)})"
            if partition in existing_partitions:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} {partition_spec} SET LOCATION {self._location(path)}"
                )
            else:
                add_clauses.append(f"{partition_spec} LOCATION {self._location(path)}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(add_clauses)}")
        self.refresh(table)
