"""Streaming keyword counts. Each micro-batch tokenizes its search phrases with the latest stored dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.plans import search
from tillhouse.plans.lexicon import LEXICON_SCHEMA
from tillhouse.plans.segmentation import WORD_FREQUENCY_SCHEMA, count_segmented_keywords
from tillhouse.sinks.commits import read_folders
from tillhouse.sinks.snapshots import read_replaced_table
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.logs import page_views, read_page_topic
from tillhouse.sources.messages import prefilter_by_text
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import Revision, StateTable, accumulate, merge

KEYWORD_WINDOW = TableSpec(
    "stt string, cur_date string, keyword string, keyword_count bigint",
    key=("stt", "cur_date", "keyword"),
)

TRENDING_KEYWORDS = TableSpec(
    "stt string, edt string, position int, keyword string, keyword_count bigint",
    key=("stt", "position"),
)

_SLIDING_COUNTS = StateTable("counts", ("stt", "edt", "keyword"))


def keyword_window_job(
    run: StreamRun,
    pages: str,
    lexicon: str,
    output: str,
    size: str = "2 seconds",
    smart: bool = False,
    word_frequencies: str | None = None,
) -> UpsertTable:
    """Count the search keywords in the page topic per window.

    Phrases are tokenized by longest dictionary match, or by full word segmentation if `smart` is set. Ties between
    segmentations are broken using the table written by the `word-frequencies` job or, without that table, in favour
    of the shorter first word. In both modes, the counts are independent of micro-batch boundaries.
    """
    run.pin(size=size)
    table = UpsertTable(run.spark, output, KEYWORD_WINDOW)

    def process_batch(batch: MicroBatch) -> None:
        dictionary = _read_dictionary(run, lexicon)
        if smart:
            frequencies = _read_word_frequencies(run, word_frequencies)
            counts = count_segmented_keywords(
                batch.rows, dictionary, size, frequencies, batch.stage
            )
        else:
            counts = search.count_keywords(
                search.explode_keywords(batch.rows, dictionary), size
            )
        accumulate(batch, table, Revision.adding(counts))

    run.consume(
        search.filter_searches(read_page_topic(run.messages(pages))).select(
            "seq", "ts", "phrase"
        ),
        output,
        process_batch,
    )
    return table


def trending_keywords_job(
    run: StreamRun,
    log: str,
    lexicon: str,
    output: str,
    size: str = "1 hour",
    slide: str = "15 minutes",
    count: int = 10,
) -> UpsertTable:
    """Maintain the most searched keywords per sliding window, reading from the raw log or the page topic."""
    run.pin(size=size, slide=slide)
    table = UpsertTable(run.spark, output, TRENDING_KEYWORDS)

    def rerank(candidates: DataFrame) -> DataFrame:
        latest_counts = candidates.groupBy(*_SLIDING_COUNTS.key).agg(
            F.max("keyword_count").alias("keyword_count")
        )
        return search.top_keywords(latest_counts, count)

    def process_batch(batch: MicroBatch) -> None:
        keywords = search.explode_keywords(batch.rows, _read_dictionary(run, lexicon))
        batch_counts = search.sliding_keyword_counts(keywords, size, slide)
        updated_counts = accumulate(
            batch, _SLIDING_COUNTS, Revision.adding(batch_counts)
        ).after
        # Counts never decrease, so only a window's previous top keywords and those just updated need reranking.
        merge(
            batch, table, search.top_keywords(updated_counts, count), rerank, by=["stt"]
        )

    views = page_views(prefilter_by_text(run.messages(log), ["keyword"]))
    run.consume(search.filter_searches(views), output, process_batch)
    return table


def _read_dictionary(run: StreamRun, lexicon: str) -> DataFrame:
    return search.build_han_dictionary(
        read_replaced_table(run.spark, lexicon, LEXICON_SCHEMA)
    )


def _read_word_frequencies(run: StreamRun, path: str | None) -> DataFrame:
    if path:
        return read_replaced_table(run.spark, path, WORD_FREQUENCY_SCHEMA)
    return read_folders(run.spark, StructType.fromDDL(WORD_FREQUENCY_SCHEMA), [])
