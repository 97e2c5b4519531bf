"""Match lexicon terms in text columns.

A small lexicon is compiled into a single regex and matched without a shuffle. A larger one is
joined to the substrings of each text. Both strategies give the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import all_matches, longest_term_pattern
from tillhouse.functions.values import digest
from tillhouse.operators.joins import lookup

MAX_PATTERN_TERMS = 50_000
MAX_PATTERN_TERM_LENGTH = 64


def with_lexicon_flag(
    df: DataFrame, term: Column, lexicon: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` for whether `term` exactly matches a `lexicon.word`. Words must be distinct."""
    lexicon_terms = lexicon.select(
        F.col("word").alias("listed_term"), F.lit(True).alias(output_col)
    )
    flagged_df = lookup(
        df.withColumn("listed_term", term),
        lexicon_terms,
        ["listed_term"],
        default={output_col: False},
    )
    return flagged_df.drop("listed_term")


def with_matches(
    df: DataFrame,
    text: Column,
    lexicon: DataFrame,
    output_col: str,
    otherwise: str = "(?!)",
    max_pattern_terms: int = MAX_PATTERN_TERMS,
) -> DataFrame:
    """Add an array `output_col` of the `lexicon` words found in `text` by forward maximum matching.

    Scans left to right, taking the longest word at each position and resuming after it. If no word
    matches, falls back to the regex `otherwise`. That regex may match multiple characters only if
    none of them appears in any lexicon word.
    """
    word = F.col("word")
    short_words = lexicon.select(
        F.when(F.length(word) <= MAX_PATTERN_TERM_LENGTH, word)
    )
    terms = [row[0] for row in short_words.limit(max_pattern_terms + 1).collect()]
    text = F.coalesce(text, F.lit(""))
    if len(terms) <= max_pattern_terms and None not in terms:
        return df.withColumn(
            output_col, all_matches(text, f"{longest_term_pattern(terms)}|{otherwise}")
        )
    return _matches_by_join(df, text, lexicon, output_col, otherwise)


def _matches_by_join(
    df: DataFrame, text: Column, lexicon: DataFrame, output_col: str, otherwise: str
) -> DataFrame:
    distinct_texts = df.select(text.alias("text")).distinct()
    texts = distinct_texts.select(
        digest("text").alias("text_id"),
        all_matches("text", f"(?s){otherwise}|.").alias("units"),
    )
    fallbacks = explode_units(texts).filter(
        F.col("word").rlike(rf"\A(?:{otherwise})\z")
    )
    candidates = find_word_occurrences(texts, lexicon).unionByName(fallbacks)
    sort_key = F.struct("start", (-F.col("length")).alias("rank"), "length", "word")
    matches = candidates.groupBy("text_id").agg(
        scan(F.sort_array(F.collect_list(sort_key))).alias(output_col)
    )
    joined_df = lookup(
        df.withColumn("text_id", digest(text)),
        matches,
        ["text_id"],
        default={output_col: F.array()},
    )
    return joined_df.drop("text_id")


def explode_units(texts: DataFrame) -> DataFrame:
    """Explode `units` into one row per token, with its `word`, zero-based `start` and a `length` of 1."""
    return texts.select(
        "*", F.posexplode("units").alias("start", "word"), F.lit(1).alias("length")
    ).drop("units")


def find_word_occurrences(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return every n-gram of `units` that matches a `lexicon` word, with the same columns as `explode_units`.

    N-grams are generated only for the word lengths present in the lexicon.
    """
    lengths = lexicon.agg(F.collect_set(F.length("word"))).scalar()
    positions = texts.withColumn("lengths", lengths).select(
        "*", F.posexplode("units").alias("start", "word")
    )
    return (
        stretches(positions, F.col("lengths"))
        .drop("lengths")
        .join(lexicon.select("word"), "word", "left_semi")
    )


def stretches(positions: DataFrame, lengths: Column) -> DataFrame:
    """Generate the n-gram of `units` at `start` as `word`, for each n in `lengths` that fits within the text."""
    return (
        positions.withColumn("length", F.explode(lengths))
        .filter(F.col("start") + F.col("length") <= F.size("units"))
        .withColumn(
            "word",
            F.array_join(F.slice("units", F.col("start") + 1, F.col("length")), ""),
        )
        .drop("units")
    )


def scan(candidates: Column) -> Column:
    """Greedily select non-overlapping words from an array of (start, length, word) structs sorted by start."""

    def build_state(position: Column, words: Column) -> Column:
        return F.struct(position.alias("position"), words.alias("words"))

    def merge_candidate(acc: Column, candidate: Column) -> Column:
        next_state = build_state(
            candidate["start"] + candidate["length"],
            F.array_append(acc["words"], candidate["word"]),
        )
        return F.when(candidate["start"] >= acc["position"], next_state).otherwise(acc)

    return F.aggregate(
        candidates,
        build_state(F.lit(0), F.array().cast("array<string>")),
        merge_candidate,
    )["words"]
