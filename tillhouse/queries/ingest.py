"""Queries that ingest, replay, archive and compact the raw streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.batch.layers import change_validation_job
from tillhouse.batch.tables import bucket_layout_job, listing_extract_job
from tillhouse.functions.payloads import FIELD_MAP_TYPE, format_fields
from tillhouse.operators.joins import union_by_name
from tillhouse.queries.workspace import Workspace
from tillhouse.sinks.archive import read_day_archive
from tillhouse.sources.changes import (
    cdc_row_image,
    read_changes,
    read_envelopes,
    row_key,
)
from tillhouse.sources.topics import position_at, read_topic
from tillhouse.streaming import changelog, ingest

# The stored dimensions were exported at 2025-02-20 00:00:00 UTC, just before the first change.
SNAPSHOT_MS = 1_740_009_600_000

# Placeholder id that apps report when they cannot read the real device id.
DEFAULT_DEVICE = "mid_00000000"


def cdc_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changelog built from an initial snapshot of SKUs and products followed by all live CDC events."""
    workspace = Workspace(spark, folder)
    output_topic = workspace.new_output()
    table_paths = {
        name: workspace.path(f"dim_{name}") for name in ("sku_info", "spu_info")
    }
    ingest.cdc_ingest_job(
        workspace.new_run(),
        workspace.path("db_changes"),
        output_topic,
        table_paths,
        SNAPSHOT_MS,
    )
    image_cols = (
        format_fields(F.col(image)).alias(f"{image}_fields")
        for image in ("before", "after")
    )
    changes = read_changes(read_topic(spark, output_topic))
    return changes.select(
        "source_table", row_key().alias("row_key"), "seq", "op", "ts_ms", *image_cols
    )


def topic_replay(
    spark: SparkSession, folder: str, since: str = "2025-03-03 00:00:00"
) -> DataFrame:
    """Replay CDC messages from the first offset that arrived at or after `since`, excluding tombstones."""
    workspace = Workspace(spark, folder)
    messages = workspace.table("db_changes")
    output_topic = workspace.new_output()
    start_offset = position_at(messages, since)
    if start_offset is None:
        return messages.select("seq", "payload").filter(F.lit(False))
    ingest.topic_replay_job(
        workspace.new_run(), workspace.path("db_changes"), output_topic, start_offset
    )
    return read_topic(spark, output_topic).select("seq", "payload")


def redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered CDC events, keeping the offset of the first delivery."""
    workspace = Workspace(spark, folder)
    output_topic = workspace.new_output()
    ingest.redelivery_dedup_job(
        workspace.new_run(), workspace.path("db_changes"), output_topic
    )
    changes = read_envelopes(read_topic(spark, output_topic))
    return changes.select(
        "seq", "source_table", "op", row_key().alias("row_key"), "ts_ms"
    )


def change_money_decoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return every monetary field of each CDC event, with its wire format and decoded amount."""
    workspace = Workspace(spark, folder)
    output_topic = workspace.new_output()
    ingest.change_money_decoding_job(
        workspace.new_run(), workspace.path("db_changes"), output_topic
    )
    fields = read_topic(spark, output_topic).selectExpr(
        "seq", "subject AS source_table", "inline(money)"
    )
    return fields.select(
        "seq", "side", "field_name", "source_table", "wire_form", "amount"
    )


def change_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result of every CDC message, read from the clean and quarantine tables."""
    workspace = Workspace(spark, folder)
    clean, quarantine = change_validation_job(
        spark, workspace.path("db_changes"), workspace.new_output()
    )
    accepted = clean.withColumn("image", cdc_row_image()).select(
        "seq",
        F.lit("ok").alias("verdict"),
        "source_table",
        "op",
        "ts_ms",
        row_key().alias("row_key"),
    )
    return union_by_name(accepted, quarantine.select("seq", "verdict"))


def change_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit table: one row per source row and event time, with before and after images as JSON."""
    workspace = Workspace(spark, folder)
    return changelog.change_audit_log_job(
        workspace.new_run(), workspace.path("db_changes"), workspace.new_output()
    ).read()


def changelog_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the changelog and return the current rows of every source table."""
    workspace = Workspace(spark, folder)
    output_path = workspace.new_output()
    output_topic = workspace.new_output()
    current_rows = changelog.changelog_compaction_job(
        workspace.new_run(), workspace.path("db_changes"), output_path, output_topic
    ).read()
    return current_rows.withColumn(
        "fields", format_fields(F.from_json("image", FIELD_MAP_TYPE))
    ).drop("image")


def log_day_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return every archived log line with its partition date."""
    workspace = Workspace(spark, folder)
    archive_path = workspace.new_output()
    ingest.log_day_archive_job(
        workspace.new_run(), workspace.path("app_log"), archive_path
    )
    return read_day_archive(spark, archive_path)


def hot_key_bucket_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw log row's bucket: one of 128 by device, or a dedicated bucket for the default device id."""
    workspace = Workspace(spark, folder)
    bucketed = bucket_layout_job(
        spark,
        workspace.path("app_log"),
        workspace.new_output(),
        hot_keys=[DEFAULT_DEVICE],
    )
    return bucketed.select("seq", "device_key", "bucket")


def listing_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one cleaned record per complete item block in the stored listing pages."""
    workspace = Workspace(spark, folder)
    return listing_extract_job(
        spark, workspace.path("listing_pages"), workspace.new_output()
    )
