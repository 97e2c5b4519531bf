"""Data quality checks on the input streams."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import quality
from tillhouse.queries.workspace import Workspace
from tillhouse.storage import stage


def change_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CDC events that are inconsistent with the previous event for the same row."""
    return quality.change_gap_audit(Workspace(spark, folder).changes())


def source_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source table's fields, reporting their completeness and when they appeared."""
    return quality.source_field_profile(Workspace(spark, folder).changes())


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily status transitions of orders, payments, refund requests and refund payments."""
    return quality.status_transitions(
        Workspace(spark, folder).writes(*quality.STATUS_FIELDS)
    )


def dimension_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ids and codes in the CDC stream that are missing from the stored dimension tables."""
    workspace = Workspace(spark, folder)
    source_tables, _, dim_tables = zip(*quality.LOOKUP_FIELDS)
    writes = workspace.writes(*dict.fromkeys(source_tables))
    return quality.dimension_miss_report(
        writes, {name: workspace.table(name) for name in dim_tables}
    )


def event_time_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log line's event time, timestamp source and arrival delay."""
    return quality.event_time_assignment(Workspace(spark, folder).table("app_log"))


def late_row_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the page views that each 10-second window would keep and drop under watermark delays of 0 and 3 seconds."""
    return quality.late_row_windows(
        stage(Workspace(spark, folder).views().select("seq", "ts"))
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which device, SKU and user keys are frequent enough to cause data skew."""
    workspace = Workspace(spark, folder)
    order_changes = workspace.changes(
        "order_detail", "order_info", fields=["sku_id", "user_id"]
    )
    return quality.approx_hot_keys(
        quality.extract_shuffle_keys(workspace.records(), order_changes)
    )
