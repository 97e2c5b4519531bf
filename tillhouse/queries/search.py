"""Queries for lexicon loading and search keyword analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.batch.tables import lexicon_load_job
from tillhouse.plans import orders, search
from tillhouse.plans.lexicon import build_lexicon
from tillhouse.plans.segmentation import count_segmented_keywords
from tillhouse.queries.workspace import Workspace
from tillhouse.session import run_concurrently
from tillhouse.storage import stage
from tillhouse.streaming.search import keyword_window_job, trending_keywords_job


def _load_searches(workspace: Workspace) -> DataFrame:
    return search.filter_searches(workspace.views(mentioning="keyword"))


def _load_dictionary(workspace: Workspace) -> DataFrame:
    return search.build_han_dictionary(build_lexicon(workspace.table("word_files")))


def lexicon_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the word files and return the stored word lists."""
    workspace = Workspace(spark, folder)
    return lexicon_load_job(
        spark, workspace.path("word_files"), workspace.new_output()
    ).words


def search_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each search phrase into keywords, returning one row per token."""
    workspace = Workspace(spark, folder)
    return search.explode_keywords(
        _load_searches(workspace), _load_dictionary(workspace)
    ).select("seq", "pos", "keyword", "ts")


def keyword_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count search keywords per 2-second window."""
    workspace = Workspace(spark, folder)
    page_topic_path, lexicon_path = run_concurrently(
        spark, [workspace.page_topic, workspace.lexicon]
    )
    return keyword_window_job(
        workspace.new_run(), page_topic_path, lexicon_path, workspace.new_output()
    ).read()


def smart_keyword_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Count search keywords per 2-second window, resolving overlapping words and merging numbers with their units."""
    workspace = Workspace(spark, folder)
    return count_segmented_keywords(
        _load_searches(workspace), stage(_load_dictionary(workspace))
    )


def trending_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten search keywords per one-hour window, sliding every 15 minutes."""
    workspace = Workspace(spark, folder)
    return trending_keywords_job(
        workspace.new_run(),
        workspace.path("app_log"),
        workspace.lexicon(),
        workspace.new_output(),
    ).read()


def banned_search_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each keyword phrase, flagged if the entire phrase is in the banned list."""
    workspace = Workspace(spark, folder)
    return search.banned_search_flags(
        workspace.views(mentioning="keyword"),
        build_lexicon(workspace.table("word_files")),
    )


def search_order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders and revenue per search phrase, attributing each order to the buyer's last search."""
    workspace = Workspace(spark, folder)
    order_lines_df = orders.get_current_lines(
        workspace.staged_writes(*orders.LINE_TABLES), "user_id", "split_total_amount"
    )
    return search.search_order_attribution(
        stage(_load_searches(workspace)), order_lines_df
    )
