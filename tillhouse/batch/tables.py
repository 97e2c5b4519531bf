"""Batch jobs that each rebuild a single table."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import catalogue, comments, search
from tillhouse.plans.lexicon import (
    LEXICON_SCHEMA,
    build_lexicon,
    filter_word_list_files,
)
from tillhouse.plans.listings import extract_html_records
from tillhouse.plans.segmentation import compute_word_frequencies
from tillhouse.sinks.files import write_bucketed
from tillhouse.sinks.snapshots import read_replaced_table, replace_table, replace_tables
from tillhouse.sources.changes import read_changes
from tillhouse.sources.files import read_word_files
from tillhouse.sources.jdbc import jdbc_scan
from tillhouse.sources.logs import page_views
from tillhouse.sources.messages import prefilter_by_text
from tillhouse.sources.tables import read_table, table_row_counts
from tillhouse.sources.topics import read_topic
from tillhouse.storage import ScratchDir

logger = logging.getLogger(__name__)


class LexiconLoadResult(NamedTuple):
    """The lexicon table after a load, with the number of files and words loaded."""

    words: DataFrame
    file_ct: int
    word_ct: int


def lexicon_load_job(
    spark: SparkSession, word_files: str, lexicon: str
) -> LexiconLoadResult:
    """Overwrite the lexicon with the word lists in a directory of text files, or a `.parquet` table of such files."""
    is_parquet = word_files.rstrip("/").endswith(".parquet")
    files = (
        read_table(spark, word_files, "word_files")
        if is_parquet
        else read_word_files(spark, word_files)
    )
    words = replace_table(build_lexicon(files), lexicon)
    counts = table_row_counts(
        {"file_ct": filter_word_list_files(files), "word_ct": words}
    )
    result = LexiconLoadResult(words, **dict(counts.collect()))
    logger.info(
        "loaded %d words from %d files into %s", result.word_ct, result.file_ct, lexicon
    )
    return result


def word_frequencies_job(
    spark: SparkSession, log: str, lexicon: str, output: str
) -> DataFrame:
    """Write the frequency of each candidate word in logged searches, used to break ties in smart keyword counts."""
    searches = search.filter_searches(
        page_views(prefilter_by_text(read_topic(spark, log), ["keyword"]))
    )
    dictionary = search.build_han_dictionary(
        read_replaced_table(spark, lexicon, LEXICON_SCHEMA)
    )
    return replace_table(compute_word_frequencies(searches, dictionary), output)


def listing_extract_job(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Parse stored listing pages into the `records` table and return it. Incomplete records go to `rejected`."""
    with ScratchDir(spark) as scratch:
        records = scratch.stage(
            extract_html_records(read_table(spark, pages, "listing_pages"))
        )
        is_complete = F.size("missing") == 0
        tables = {
            "records": records.filter(is_complete).drop("missing"),
            "rejected": records.filter(~is_complete),
        }
        return replace_tables(spark, tables, output)["records"]


def sku_history_job(
    spark: SparkSession, changes: str, sku_info: str, output: str
) -> DataFrame:
    """Rebuild the versioned history of the SKU dimension. `sku_info` is its snapshot from before the first change."""
    sku_changes = read_changes(read_topic(spark, changes), ["sku_info"])
    return replace_table(
        catalogue.sku_history(read_table(spark, sku_info, "dim_sku_info"), sku_changes),
        output,
    )


def user_blacklist_job(
    spark: SparkSession, changes: str, lexicon: str, output: str
) -> DataFrame:
    """Rebuild the list of users with banned or suspect comments, moderating all comments with the current lexicon."""
    words = read_replaced_table(spark, lexicon, LEXICON_SCHEMA)
    source_changes = read_changes(read_topic(spark, changes), comments.WIDE_TABLES)
    with ScratchDir(spark) as scratch:
        staged_changes = scratch.stage(
            source_changes.drop("payload", "before", "after")
        )
        moderated = comments.comment_moderation(
            comments.join_distinct_comments_to_orders(staged_changes), words
        )
        return replace_table(comments.user_blacklist(moderated), output)


def database_scan_job(
    spark: SparkSession,
    url: str,
    query: str,
    output: str,
    split_by: str | None = None,
    splits: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the result of a JDBC query to a table. Set `split_by` to read ranges of that column in parallel."""
    return replace_table(
        jdbc_scan(spark, url, query, split_by, splits, properties), output
    )


def bucket_layout_job(
    spark: SparkSession,
    table: str,
    output: str,
    key: str = "device_key",
    buckets: int = 128,
    hot_keys: Sequence[str] = (),
) -> DataFrame:
    """Rewrite a Parquet table hash-bucketed by `key`, with a dedicated bucket for each of the lowercase `hot_keys`."""
    return write_bucketed(spark.read.parquet(table), output, key, buckets, hot_keys)
