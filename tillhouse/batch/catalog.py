"""Jobs that manage the catalog tables of a warehouse database."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import union_by_name
from tillhouse.plans.rules import dim_table_lifecycle
from tillhouse.sinks.catalog import Database, catalog_name
from tillhouse.sinks.dimensions import CELL_SCHEMA
from tillhouse.sinks.snapshots import replace_table
from tillhouse.sources.changes import read_changes
from tillhouse.sources.tables import read_rules, read_table
from tillhouse.sources.topics import read_topic
from tillhouse.storage import Location

logger = logging.getLogger(__name__)


def register_tables_job(
    spark: SparkSession, database: str, tables: Mapping[str, str]
) -> Database:
    """Register Parquet tables in a database from a name-to-path mapping, replacing existing registrations."""
    catalog = Database(spark, database)
    logger.info("tables in %s before: %s", database, catalog.tables())
    for name, path in tables.items():
        catalog.replace_table(name, read_table(spark, path, name).schema, path)
    logger.info("tables in %s after: %s", database, catalog.tables())
    return catalog


def column_inventory(database: Database) -> DataFrame:
    """Return the position, data type and non-null count of each column of every table in a database."""
    return union_by_name(
        *(_profile_columns(database.table(name), name) for name in database.tables())
    )


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    def profile_column(position: int, name: str, data_type: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count(df[name]).alias("filled_ct"),
        )

    profiles = F.array(
        *(
            profile_column(position, *column)
            for position, column in enumerate(df.dtypes, start=1)
        )
    )
    return df.agg(profiles.alias("columns")).select(
        F.lit(table_name).alias("table_name"), F.inline("columns")
    )


def dim_table_lifecycle_job(
    spark: SparkSession,
    routing_rules: str,
    rule_changes: str,
    database: str,
    output: str,
) -> DataFrame:
    """Create, drop and recreate dimension tables according to the rule changes, and return a per-table report.

    Each table creation gets its own directory under `output`, so a recreated table starts empty
    while rerunning the job preserves existing rows.
    """
    catalog = Database(spark, database)
    schema = StructType.fromDDL(CELL_SCHEMA)
    lifecycle_df = dim_table_lifecycle(
        read_rules(spark, routing_rules), read_changes(read_topic(spark, rule_changes))
    )
    report_df = replace_table(lifecycle_df, f"{output}/lifecycle")
    # The report has one row per table, so it is small enough to iterate on the driver.
    for row in report_df.toLocalIterator():
        if row.drop_ct:
            catalog.drop_table(row.sink_table)
        if row.is_present:
            table_dir = (
                Location(spark, output)
                / f"table={catalog_name(row.sink_table)}-{row.create_ct}"
            )
            catalog.create_table(row.sink_table, schema, table_dir.create().path)
    return report_df
