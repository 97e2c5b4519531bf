"""Queries for comments, ratings and moderation."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.batch.tables import user_blacklist_job
from tillhouse.models import comment_rating
from tillhouse.plans import comments
from tillhouse.queries.workspace import TRAINING_CUTOFF_MS, Workspace
from tillhouse.session import run_concurrently
from tillhouse.sources.messages import parse_trusted_payloads
from tillhouse.sources.topics import read_topic
from tillhouse.streaming import comments as jobs
from tillhouse.streaming.watermarked import prompt_comment_orders_job


def _write_wide_comments(workspace: Workspace) -> str:
    topic = workspace.new_output()
    jobs.comment_order_wide_job(
        workspace.new_run(), workspace.path("db_changes"), workspace.folder, topic
    )
    return topic


def _build_comment_fact(workspace: Workspace) -> DataFrame:
    return comments.comment_fact(
        workspace.writes(comments.COMMENT_TABLE), workspace.table("dim_base_dic")
    )


def comment_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment with its rating name."""
    workspace = Workspace(spark, folder)
    return jobs.comment_fact_job(
        workspace.new_run(),
        workspace.path("db_changes"),
        folder,
        workspace.new_output(),
    ).read()


def comment_order_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Join each comment to every change event for its order within one minute."""
    return parse_trusted_payloads(
        read_topic(spark, _write_wide_comments(Workspace(spark, folder))),
        jobs.WIDE_COMMENT_SCHEMA,
    )


def prompt_comment_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute `comment_order_wide` with a watermarked stream-stream join that keeps only recent changes in state."""
    workspace = Workspace(spark, folder)
    topic = workspace.new_output()
    prompt_comment_orders_job(
        workspace.new_run(), workspace.path("db_changes"), folder, topic
    )
    return parse_trusted_payloads(read_topic(spark, topic), jobs.WIDE_COMMENT_SCHEMA)


def comment_moderation(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the enriched comments and classify each as banned, suspect or clean."""
    workspace = Workspace(spark, folder)
    wide_topic, lexicon = run_concurrently(
        spark, [lambda: _write_wide_comments(workspace), workspace.lexicon]
    )
    return jobs.comment_moderation_job(
        workspace.new_run(), wide_topic, lexicon, workspace.new_output()
    ).read()


def approx_event_dedup(
    spark: SparkSession,
    folder: str,
    expected_events: int = 1_000_000,
    error_rate: float = 0.01,
) -> DataFrame:
    """Return the first row per enriched comment event, using approximate deduplication that stores only fingerprints."""
    workspace = Workspace(spark, folder)
    paths = _write_wide_comments(workspace), workspace.new_output()
    return jobs.approx_event_dedup_job(
        workspace.new_run(), *paths, expected_events, error_rate
    ).read()


def user_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users with banned or suspect comments."""
    workspace = Workspace(spark, folder)
    return user_blacklist_job(
        spark, workspace.path("db_changes"), workspace.lexicon(), workspace.new_output()
    )


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count good, neutral and bad comments for each product."""
    workspace = Workspace(spark, folder)
    return comments.product_rating_summary(
        _build_comment_fact(workspace),
        workspace.table("dim_sku_info"),
        workspace.table("dim_spu_info"),
    )


def comment_rating_model(
    spark: SparkSession, folder: str, cutoff_ms: int = TRAINING_CUTOFF_MS
) -> DataFrame:
    """Predict a rating from the text of each comment at or after `cutoff_ms`, flagging mismatches with its actual rating."""
    return comment_rating.comment_rating_model(
        _build_comment_fact(Workspace(spark, folder)), cutoff_ms
    )
