"""Search keyword extraction using minimum-cost word segmentation.

Greedy longest matching fails when words overlap: it splits 研究生命 into 研究生 and an
unmatched 命. This module considers every segmentation of a phrase, ranking them by fewest words, then
fewest unmatched characters, then highest word search frequency. A number and its unit of measure,
such as 3.5米 or 500毫升, count as one word.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.measures import alias_columns
from tillhouse.functions.text import (
    HAN,
    OTHER_LETTER_OR_DIGIT,
    all_matches,
    longest_term_pattern,
)
from tillhouse.functions.values import digest
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.matching import explode_units, stretches, find_word_occurrences
from tillhouse.operators.windows import aggregate_by_window
from tillhouse.storage import Stage

# Measure words that follow a number in product searches: size, weight, volume, power, time, money, count.
MEASURE_WORDS = """
    毫米 厘米 米 寸 英寸 码 号 克 千克 公斤 斤 毫升 升 瓦 伏 毫安 匹 度 年 月 天 岁 小时 元 块
    款 代 个 件 只 双 套 台 支 条 张 片 包 袋 盒 瓶 箱 层 人
""".split()

WORD_FREQUENCY_SCHEMA = "word string, search_ct bigint"

_QUANTITY_LENGTHS = sorted({1 + len(word) for word in MEASURE_WORDS})
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_QUANTITY_PATTERN = rf"\A{_NUMBER_PATTERN}{longest_term_pattern(MEASURE_WORDS)}\z"

# A unit is an indivisible token: a Chinese character, or a code such as x20, 3.5 or type-c.
_CONNECTOR_PATTERN = r"(?:(?<=[0-9])\.(?=[0-9])|-)"
_UNIT_PATTERN = rf"{HAN}|{OTHER_LETTER_OR_DIGIT}++(?:{_CONNECTOR_PATTERN}{OTHER_LETTER_OR_DIGIT}++)*+"

_FULL_WIDTH_OFFSET = 0xFEE0
_ASCII = "".join(map(chr, range(ord("!"), ord("~") + 1)))


def _to_half_width(text: Column) -> Column:
    return F.translate(
        text,
        "".join(chr(ord(character) + _FULL_WIDTH_OFFSET) for character in _ASCII),
        _ASCII,
    )


def compute_word_frequencies(phrases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each candidate `word` in the phrases with its occurrence count in `search_ct`."""
    phrase_counts = phrases.groupBy(
        _to_half_width(F.col("phrase")).alias("phrase")
    ).agg(F.count("*").alias("search_ct"))
    return _sum_frequencies(
        _find_candidate_words(_split_into_units(phrase_counts), dictionary)
    )


def segment_keywords(
    phrases: DataFrame,
    dictionary: DataFrame,
    frequencies: DataFrame | None = None,
    stage: Stage = storage.stage,
) -> DataFrame:
    """Segment each lower-cased `phrase` into one row per `keyword`. Each distinct phrase is segmented only once.

    `frequencies` breaks ties between segmentations and defaults to `compute_word_frequencies` of the input phrases.
    Duplicate rows are first collapsed into one, with their count in `search_ct`, to keep the join input small.
    """
    normalised = phrases.withColumn("phrase", _to_half_width(F.col("phrase")))
    searches = stage(
        normalised.groupBy(*phrases.columns).agg(F.count("*").alias("search_ct"))
    )
    phrase_counts = searches.groupBy("phrase").agg(
        F.sum("search_ct").alias("search_ct")
    )
    candidates = stage(
        _find_candidate_words(_split_into_units(phrase_counts), dictionary)
    )
    frequencies = _sum_frequencies(candidates) if frequencies is None else frequencies
    rarity_scores = frequencies.select("word", (-F.log1p("search_ct")).alias("rarity"))
    segmentations = _find_best_segmentations(
        lookup(candidates, rarity_scores, ["word"]).fillna({"rarity": 0.0})
    )
    segmented = lookup(
        searches.withColumn("text_id", digest("phrase")),
        segmentations,
        ["text_id"],
        "inner",
    )
    tokens = segmented.select(
        *searches.columns, F.posexplode("keywords").alias("pos", "keyword")
    )
    return tokens.withColumn("pos", F.col("pos") + 1)


def count_segmented_keywords(
    phrases: DataFrame,
    dictionary: DataFrame,
    window_size: str = "2 seconds",
    frequencies: DataFrame | None = None,
    stage: Stage = storage.stage,
) -> DataFrame:
    """Count occurrences of each keyword from `segment_keywords` per tumbling window."""
    keywords = segment_keywords(
        phrases.select("ts", "phrase"), dictionary, frequencies, stage
    )
    return aggregate_by_window(
        keywords, "ts", window_size, ["keyword"], keyword_count=F.sum("search_ct")
    ).drop("edt")


def _split_into_units(phrase_counts: DataFrame) -> DataFrame:
    units = all_matches("phrase", f"(?s){_UNIT_PATTERN}|.")
    return phrase_counts.select(
        digest("phrase").alias("text_id"), units.alias("units"), "search_ct"
    )


def _find_candidate_words(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return every candidate word span in each phrase: a single unit, a dictionary word or a quantity."""
    positions = texts.select("*", F.posexplode("units").alias("start", "word"))
    numbers = positions.filter(F.col("word").rlike(rf"\A{_NUMBER_PATTERN}\z"))
    quantities = stretches(numbers, F.lit(_QUANTITY_LENGTHS)).filter(
        F.col("word").rlike(_QUANTITY_PATTERN)
    )
    matched_words = union_by_name(find_word_occurrences(texts, dictionary), quantities)
    units = explode_units(texts).withColumn("is_stray", F.col("word").rlike(HAN))
    return union_by_name(matched_words.withColumn("is_stray", F.lit(False)), units)


def _sum_frequencies(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.sum("search_ct").alias("search_ct"))


def _find_best_segmentations(candidates: DataFrame) -> DataFrame:
    """Return the minimum-cost segmentation of each phrase as the array `keywords`.

    Each phrase is split into pieces at boundaries that no candidate spans, and each piece is solved independently.
    """
    keyword = (
        F.when(F.col("word").rlike(_UNIT_PATTERN), F.col("word"))
        .otherwise("")
        .alias("word")
    )
    candidate = F.struct(
        "length", keyword, F.col("is_stray").cast("int").alias("strays"), "rarity"
    )
    positions = candidates.groupBy("text_id", "start").agg(
        *alias_columns(options=F.collect_list(candidate), reach=F.max("length"))
    )
    window = Window.partitionBy("text_id").orderBy("start")
    prev_max_end = F.max(F.col("start") + F.col("reach")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = positions.withColumn(
        "opens", F.coalesce(prev_max_end, F.lit(0)) <= F.col("start")
    )
    pieces = with_boundaries.withColumn(
        "piece", F.count_if("opens").over(window)
    ).groupBy("text_id", "piece")
    candidates_desc = F.sort_array(
        F.collect_list(F.struct("start", "options")), asc=False
    )["options"]
    segmented = pieces.agg(
        candidates_desc.alias("backwards"), F.max("reach").alias("reach")
    ).withColumn("reading", _min_cost_segmentation())
    sorted_pieces = F.sort_array(F.collect_list(F.struct("piece", "reading")))[
        "reading"
    ]
    return segmented.groupBy("text_id").agg(
        F.array_remove(F.split(F.array_join(sorted_pieces, ""), " "), "").alias(
            "keywords"
        )
    )


def _min_cost_segmentation() -> Column:
    """Return a piece's minimum-cost segmentation as a string, with a space after each word.

    Uses right-to-left dynamic programming, keeping only the best results for the next `reach` positions.
    """
    segmentation_type = (
        "struct<word_ct int, strays int, rarity double, length int, words string>"
    )

    def prepend_best_suffix(suffixes: Column, candidates: Column) -> Column:
        def extend_suffix(word: Column) -> Column:
            suffix = suffixes[word["length"] - 1]
            cost = (
                suffix["word_ct"] + 1,
                suffix["strays"] + word["strays"],
                suffix["rarity"] + word["rarity"],
            )
            return F.struct(
                *cost,
                word["length"],
                F.concat(word["word"], F.lit(" "), suffix["words"]),
            ).cast(segmentation_type)

        return F.slice(
            F.array_prepend(
                suffixes, F.array_min(F.transform(candidates, extend_suffix))
            ),
            1,
            F.col("reach"),
        )

    initial_state = F.array(
        F.struct(*map(F.lit, (0, 0, 0.0, 0, ""))).cast(segmentation_type)
    )
    return F.aggregate("backwards", initial_state, prepend_best_suffix)[0]["words"]
