"""Product comments: ratings, order enrichment and moderation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns, safe_divide
from tillhouse.functions.payloads import with_prefixed_fields
from tillhouse.functions.times import MINUTE_MS, partition_day
from tillhouse.functions.values import epoch_millis, money, whole_number
from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import earliest, latest
from tillhouse.operators.matching import with_lexicon_flag, with_matches
from tillhouse.operators.temporal import interval_join
from tillhouse.plans import codes
from tillhouse.plans.catalogue import skus, with_code_name, with_product_name
from tillhouse.plans.lexicon import get_word_list
from tillhouse.sources.changes import ALL_OPS, WRITES, cdc_select, field

COMMENT_TABLE = "comment_info"
WIDE_TABLES = (COMMENT_TABLE, "order_info")

# Deduplication key for a comment event, and the sort order that selects its first joined order change.
EVENT_KEY = ("ts_ms", "order_id")
PAIR_ORDER = ("seq", "info_seq")

BANNED_GRADE = "P0"
SUSPECT_GRADE = "P1"

# Order fields that become typed columns in the wide table, mapped to their parsers.
_ORDER_FIELDS = {
    "id": whole_number,
    "user_id": whole_number,
    "province_id": whole_number,
    "consignee": lambda text: text,
    "total_amount": money,
    "order_status": lambda text: text,
    "create_time": epoch_millis,
    "operate_time": epoch_millis,
}


def get_comment_versions(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return every comment version that has a known rating code, with the rating name added."""
    versions = cdc_select(
        changes,
        COMMENT_TABLE,
        WRITES,
        "id",
        "user_id",
        "sku_id",
        "appraise",
        "comment_txt",
    )
    return with_code_name(
        versions.dropna(subset=["id"]), dictionary, "appraise", "appraise_name"
    )


def comment_fact(changes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the latest version of each comment from `get_comment_versions`."""
    return latest(get_comment_versions(changes, dictionary), ["id"]).drop("seq")


def product_rating_summary(
    comments: DataFrame, sku_info: DataFrame, spu_info: DataFrame
) -> DataFrame:
    """Count each product's comments by rating and compute the share of good ratings."""
    rating = F.col("appraise")
    measures = {
        "comment_ct": F.count("*"),
        "user_ct": F.count_distinct("user_id"),
        "good_ct": F.count_if(rating == codes.RATING_GOOD),
        "neutral_ct": F.count_if(rating == codes.RATING_NEUTRAL),
        "bad_ct": F.count_if(rating == codes.RATING_BAD),
    }
    product_comments = lookup(
        comments, skus(sku_info).select("sku_id", "spu_id"), ["sku_id"]
    )
    summary = product_comments.groupBy("spu_id").agg(*alias_columns(**measures))
    good_rate = safe_divide("good_ct", "comment_ct").alias("good_rate")
    return with_product_name(summary, spu_info).select(
        "spu_id", "spu_name", *measures, good_rate
    )


def comment_events(changes: DataFrame) -> DataFrame:
    """Return comment changes with typed fields. The join key `order_key` is the order ID, compared as a string."""
    comments = cdc_select(
        changes,
        COMMENT_TABLE,
        WRITES,
        "nick_name",
        "appraise",
        "comment_txt",
        order_key=field("order_id"),
        op=F.col("op"),
        source_table=F.col("source_table"),
        create_time=epoch_millis(field("create_time")),
        **{name: F.col("source")[name] for name in ("db", "server_id")},
        **{
            name: whole_number(field(name))
            for name in ("id", "order_id", "user_id", "sku_id", "spu_id")
        },
    )
    return comments.dropna(subset=["order_key"])


def order_events(changes: DataFrame) -> DataFrame:
    """Return order changes for all CDC operations, with the full row image."""
    orders = cdc_select(
        changes,
        "order_info",
        ALL_OPS,
        order_key=field("id"),
        op=F.col("op"),
        image=F.col("image"),
    )
    return orders.dropna(subset=["order_key"])


def join_comments_to_orders(
    comments: DataFrame,
    orders: DataFrame,
    tolerance_ms: int = MINUTE_MS,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Join each comment to every change of its order within `tolerance_ms`.

    Order columns are prefixed with `info_`. Fields without a dedicated column go in the `other_order_fields` map.
    See `interval_join` for how the watermark delay is applied.
    """
    reserved_names = (*_ORDER_FIELDS, "seq", "op", "tm_ms")
    prefixed = orders.select(
        "order_key",
        F.col("seq").alias("info_seq"),
        F.col("op").alias("info_op"),
        F.col("ts_ms").alias("info_tm_ms"),
        *(
            parse(field(name)).alias(f"info_{name}")
            for name, parse in _ORDER_FIELDS.items()
        ),
        F.map_filter("image", lambda name, _: ~name.isin(*reserved_names)).alias(
            "other_order_fields"
        ),
    )
    joined = interval_join(
        comments,
        prefixed,
        ["order_key"],
        "ts_ms",
        "info_tm_ms",
        tolerance_ms,
        watermark_delay,
    )
    return joined.withColumn("ds", partition_day("ts_ms")).drop("order_key")


def build_wide_messages(wide: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Serialise wide comment rows as JSON messages, including the rating name and all order fields."""
    enriched = with_code_name(wide, dictionary, "appraise", "dic_name", "left").fillna(
        {"dic_name": "N/A"}
    )
    base_json = F.to_json(F.struct(*enriched.drop("other_order_fields").columns))
    return enriched.select(
        "seq",
        with_prefixed_fields(base_json, F.col("other_order_fields"), "info_").alias(
            "payload"
        ),
    )


def join_distinct_comments_to_orders(changes: DataFrame) -> DataFrame:
    """Join comments to orders, deduplicating both sides first to limit fan-out.

    The result includes every row that `dedup_events` would keep from a join of the raw events.
    """
    deduplicated = (
        earliest(get_events(changes), ["order_key", "ts_ms"])
        for get_events in (comment_events, order_events)
    )
    return join_comments_to_orders(*deduplicated)


def dedup_events(wide: DataFrame) -> DataFrame:
    """Keep the first row per comment event, removing duplicates caused by redelivery or multiple order changes."""
    return earliest(wide, EVENT_KEY, PAIR_ORDER)


def flag_banned_words(messages: DataFrame, banned_words: DataFrame) -> DataFrame:
    """Flag `msg` as a violation when its last comma-separated token exactly matches a banned word."""
    last_token = F.substring_index(F.expr("trim(TRAILING ',' FROM msg)"), ",", -1)
    is_banned = F.col("is_banned")
    violation_columns = {
        "is_violation": is_banned.cast("int"),
        "violation_grade": F.when(is_banned, BANNED_GRADE).otherwise(""),
        "violation_msg": F.when(is_banned, last_token).otherwise(""),
    }
    return (
        with_lexicon_flag(messages, last_token, banned_words, "is_banned")
        .withColumns(violation_columns)
        .drop("is_banned")
    )


def flag_suspect_terms(messages: DataFrame, suspect_terms: DataFrame) -> DataFrame:
    """Flag messages that passed `flag_banned_words` but contain suspect terms (case-insensitive).

    Suspect messages need manual review, so `is_violation` stays 0.
    """
    unflagged_text = F.when(F.col("is_violation") == 0, F.lower("msg"))
    scanned = with_matches(
        messages,
        unflagged_text,
        suspect_terms.select(F.lower("word").alias("word")),
        "hits",
    )
    has_matches = F.size("hits") > 0
    matched_terms = F.array_join(F.array_distinct("hits"), ", ")
    violation_columns = {
        "violation_grade": F.when(has_matches, SUSPECT_GRADE).otherwise(
            F.col("violation_grade")
        ),
        "violation_msg": F.when(has_matches, matched_terms).otherwise(
            F.col("violation_msg")
        ),
    }
    return scanned.withColumns(violation_columns).drop("hits")


def comment_moderation(wide: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicate comment events and classify each as banned, suspect or clean."""
    text_columns = alias_columns(
        consignee=F.col("info_consignee"), msg=F.col("comment_txt")
    )
    events = dedup_events(
        wide.select(*EVENT_KEY, *PAIR_ORDER, "user_id", "ds", *text_columns)
    )
    return flag_suspect_terms(
        flag_banned_words(events, get_word_list(lexicon, "banned")),
        get_word_list(lexicon, "suspect"),
    )


def user_blacklist(moderated: DataFrame) -> DataFrame:
    """Return users with banned or suspect comments. Only users with a banned comment are blacklisted."""
    grade = F.col("violation_grade")
    flagged_at = F.when(grade != "", F.col("ts_ms"))
    users = moderated.groupBy("user_id").agg(
        F.count("*").alias("comment_ct"),
        F.count_if(grade == BANNED_GRADE).alias("p0_ct"),
        F.count_if(grade == SUSPECT_GRADE).alias("p1_ct"),
        F.min(flagged_at).alias("first_flag_ms"),
        F.max(flagged_at).alias("last_flag_ms"),
    )
    return users.dropna(subset=["user_id", "first_flag_ms"]).withColumn(
        "is_blacklisted", F.col("p0_ct") > 0
    )
