"""Search phrase tokenization, trending keywords and search-to-order attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.text import HAN, OTHER_LETTER_OR_DIGIT
from tillhouse.functions.times import MINUTE_MS
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.matching import with_lexicon_flag, with_matches
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.temporal import as_of_join
from tillhouse.operators.windows import aggregate_by_window
from tillhouse.plans.lexicon import get_word_list
from tillhouse.plans.logs import filter_page_events


def filter_searches(views: DataFrame) -> DataFrame:
    """Return views of keyword search result pages, with the lower-cased `phrase`."""
    return filter_page_events(views, "search").select(
        "seq", "ts", "uid", F.lower("item").alias("phrase")
    )


def build_han_dictionary(lexicon: DataFrame) -> DataFrame:
    """Return the Chinese words in the search word list. Other scripts have explicit word boundaries."""
    return get_word_list(lexicon, "search").filter(F.col("word").rlike(rf"\A{HAN}+\z"))


def explode_keywords(phrases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tokenize each `phrase` into one row per `keyword`, with its 1-based position in `pos`.

    Chinese text is split by longest dictionary match, falling back to single characters. A run
    of other letters and digits is one keyword, and all remaining characters are delimiters.
    """
    tokenized = with_matches(
        phrases,
        F.col("phrase"),
        dictionary,
        "keywords",
        otherwise=f"{HAN}|{OTHER_LETTER_OR_DIGIT}++",
    )
    tokens = tokenized.select(
        *phrases.columns, F.posexplode("keywords").alias("pos", "keyword")
    )
    return tokens.withColumn("pos", F.col("pos") + 1)


def count_keywords(tokens: DataFrame, window_size: str = "2 seconds") -> DataFrame:
    """Count occurrences of each keyword per tumbling window."""
    return aggregate_by_window(
        tokens, "ts", window_size, ["keyword"], keyword_count=F.count("*")
    ).drop("edt")


def sliding_keyword_counts(
    tokens: DataFrame, window_size: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Count occurrences of each keyword per sliding window."""
    return aggregate_by_window(
        tokens, "ts", window_size, ["keyword"], slide=slide, keyword_count=F.count("*")
    ).drop("cur_date")


def top_keywords(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most searched keywords in each window, breaking ties by ascending keyword."""
    return top_per_group(counts, ["stt"], [F.desc("keyword_count"), "keyword"], top_n)


def banned_search_flags(views: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each keyword view with `is_banned`, true if the whole phrase as typed is on the banned list."""
    phrases = views.filter(F.col("item_type") == "keyword").select(
        "seq", "mid", F.col("item").alias("phrase")
    )
    return with_lexicon_flag(
        phrases, F.col("phrase"), get_word_list(lexicon, "banned"), "is_banned"
    )


def search_order_attribution(
    phrases: DataFrame, lines: DataFrame, look_back_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Aggregate searches, orders and revenue per phrase, attributing each order line to the buyer's last search."""
    purchases = lines.select(
        F.col("user_id").alias("uid"), "order_id", "ts_ms", "split_total_amount"
    )
    attributed = as_of_join(
        purchases,
        phrases,
        ["uid"],
        F.col("ts_ms"),
        ["ts", "seq"],
        "search",
        look_back_ms,
    )
    events = union_by_name(
        phrases.select("phrase", F.lit(True).alias("is_search")),
        attributed.select("search.phrase", "order_id", "split_total_amount").dropna(
            subset=["phrase"]
        ),
    )
    return events.groupBy("phrase").agg(
        F.count("is_search").alias("search_ct"),
        F.count_distinct("order_id").alias("order_ct"),
        total("split_total_amount").alias("order_amount"),
    )
