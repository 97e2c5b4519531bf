"""Queries for routing rules and the dimension tables and simple facts that they configure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.batch.catalog import (
    column_inventory,
    dim_table_lifecycle_job,
    register_tables_job,
)
from tillhouse.batch.tables import sku_history_job
from tillhouse.functions.payloads import format_fields
from tillhouse.plans import catalogue
from tillhouse.plans.carts import CART_TABLE
from tillhouse.queries.workspace import Workspace
from tillhouse.sources import tables
from tillhouse.sources.changes import field
from tillhouse.sources.messages import parse_trusted_payloads
from tillhouse.sources.topics import read_topic
from tillhouse.streaming import routing
from tillhouse.streaming.dimensions import dim_sync_hashed_job


def _get_rule_input_paths(workspace: Workspace) -> list[str]:
    return [workspace.path("routing_rules"), workspace.path("rule_changes")]


def _write_routed_facts(workspace: Workspace) -> str:
    topics = workspace.new_output()
    routing.fact_routing_job(workspace.new_run(), *workspace.routing_inputs(), topics)
    return topics


def current_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active routing rules after applying all rule changes."""
    workspace = Workspace(spark, folder)
    return routing.current_rules_job(
        workspace.new_run(), *_get_rule_input_paths(workspace), workspace.new_output()
    ).read()


def dim_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Merge CDC events into the stored dimension tables and return all their cells."""
    return Workspace(spark, folder).synced_dimensions().cells()


def dim_sync_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cells of the dimension replicas that use hashed row keys and never delete rows."""
    workspace = Workspace(spark, folder)
    store = dim_sync_hashed_job(
        workspace.new_run(),
        *workspace.routing_inputs(),
        workspace.new_output(),
        copy=workspace.new_output()
    )
    return store.cells()


def dim_table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Report which dimension tables exist after the rule changes, with their create and drop counts."""
    workspace = Workspace(spark, folder)
    return dim_table_lifecycle_job(
        spark,
        *_get_rule_input_paths(workspace),
        workspace.new_database().name,
        workspace.new_output()
    )


def fact_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return every simple fact routed to a sink, with the fields selected by its rule."""
    facts = parse_trusted_payloads(
        read_topic(spark, _write_routed_facts(Workspace(spark, folder))),
        routing.ROUTED_FACT_SCHEMA,
    )
    return facts.withColumn("fields", format_fields(F.col("data"))).drop("data")


def routed_fact_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count routed messages and distinct facts per sink and 10-second window."""
    workspace = Workspace(spark, folder)
    return routing.routed_fact_window_job(
        workspace.new_run(), _write_routed_facts(workspace), workspace.new_output()
    ).read()


def catalog_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Register the dimensions in a new database, drop and re-register one, and list the database's columns."""
    workspace = Workspace(spark, folder)
    paths = {name: workspace.path(name) for name in tables.DIMENSIONS}
    database = register_tables_job(spark, workspace.new_database().name, paths)
    database.drop_table("dim_base_dic")
    return column_inventory(
        register_tables_job(
            spark, database.name, {"dim_base_dic": workspace.path("dim_base_dic")}
        )
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each stored dimension table."""
    workspace = Workspace(spark, folder)
    return tables.table_row_counts(
        {name: workspace.table(name) for name in tables.DIMENSIONS}
    )


def dim_key_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the dimension row of every SKU that has appeared in a cart."""
    workspace = Workspace(spark, folder)
    keys = workspace.changes(CART_TABLE, fields=["sku_id"]).select(
        field("sku_id").alias("id")
    )
    return tables.dim_scan(workspace.table("dim_sku_info"), keys)


def dim_first_rows(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Preview the first `count` rows of the SKU dimension in key order."""
    return tables.preview_rows(
        Workspace(spark, folder).table("dim_sku_info"), "id", count
    )


def sku_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU with its product, brand and three category levels."""
    return catalogue.sku_hierarchy(
        *map(Workspace(spark, folder).table, catalogue.HIERARCHY_TABLES)
    )


def sku_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each SKU with its validity interval (SCD Type 2)."""
    workspace = Workspace(spark, folder)
    return sku_history_job(
        spark,
        workspace.path("db_changes"),
        workspace.path("dim_sku_info"),
        workspace.new_output(),
    )
