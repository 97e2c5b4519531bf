"""Behaviour log processing: page view classification, new-visitor flag correction and archiving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import single_line
from tillhouse.functions.times import SECOND_MS, millis_to_date, partition_day
from tillhouse.functions.values import is_blank, whole_number
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.keyed import earliest
from tillhouse.sources.logs import parse_log_lines
from tillhouse.sources.messages import parse_json_payloads

HOME_PAGE = "home"
PRODUCT_PAGE = "good_detail"

ERROR_PARTITION = "error_bucket"

# Matches `is_new` = 1 in raw JSON, unless the line uses Unicode escapes for ASCII characters.
_IS_NEW_PATTERN = r'"is_new"\s*+:\s*+"?1'

# The archive reads timestamps below the first limit as seconds, and others below the second as milliseconds.
_SECONDS_LIMIT = 10**10
_MILLIS_LIMIT = 10**13


def starts_session() -> Column:
    """Return whether a page view starts a session, i.e. has no previous page."""
    return is_blank("last_page_id")


def is_event(event_type: str) -> Column:
    """Return the page view predicate for 'search', 'landing', 'login', 'session_start' or 'product_view'."""
    previous_page = F.col("last_page_id")
    conditions = {
        "search": (previous_page == "search")
        & (F.col("item_type") == "keyword")
        & F.col("item").isNotNull(),
        "landing": F.col("page_id").isin(HOME_PAGE, PRODUCT_PAGE),
        "login": F.col("uid").isNotNull()
        & (starts_session() | (previous_page == "login")),
        "session_start": starts_session(),
        "product_view": F.col("page_id") == PRODUCT_PAGE,
    }
    return conditions[event_type]


def filter_page_events(views: DataFrame, event_type: str) -> DataFrame:
    """Filter page views by event type. See `is_event`."""
    return views.filter(is_event(event_type))


def drop_parsed_payloads(lines: DataFrame) -> DataFrame:
    """Set `payload` to null for valid records, since only quarantined lines need the raw text."""
    return lines.withColumn("payload", F.when(~F.col("is_record"), F.col("payload")))


def get_device_first_days(records: DataFrame) -> DataFrame:
    """Return each device's first-visit date, based on its earliest record.

    If that record is not flagged as new, the device predates the log and the previous day is used as a placeholder.
    """
    first_day = F.when(F.col("is_new") == "1", millis_to_date("ts")).otherwise(
        F.date_sub(millis_to_date("ts"), 1)
    )
    return earliest(records.select("mid", "seq", first_day.alias("first_day")), ["mid"])


def validate_is_new(records: DataFrame, first_days: DataFrame) -> DataFrame:
    """Add the device's `first_day` and reset `is_new` if set on any other day. `claimed` keeps the original value.

    Apps set the flag again whenever their storage is cleared, which would inflate new-visitor counts.
    """
    joined = lookup(records, first_days.select("mid", "first_day"), ["mid"])
    reported_flag = F.col("is_new")
    is_invalid = (reported_flag == "1") & (millis_to_date("ts") != F.col("first_day"))
    return joined.withColumns(
        {
            "claimed": reported_flag,
            "is_new": F.when(is_invalid, "0").otherwise(reported_flag),
        }
    )


def repair_is_new(lines: DataFrame, first_days: DataFrame) -> DataFrame:
    """Correct `is_new` in log lines. Only lines flagged as new are joined; the rest pass through unchanged."""
    is_flagged_new = F.col("is_new").eqNullSafe("1")
    validated = validate_is_new(lines.filter(is_flagged_new), first_days).select(
        *lines.columns
    )
    return union_by_name(validated, lines.filter(~is_flagged_new))


def find_invalid_is_new(records: DataFrame, first_days: DataFrame) -> DataFrame:
    """Return the `seq` of each record incorrectly flagged as new."""
    return (
        validate_is_new(records.filter(F.col("is_new") == "1"), first_days)
        .filter("is_new = '0'")
        .select("seq")
    )


def parse_and_repair_lines(
    messages: DataFrame, invalid_seqs: DataFrame, schema: str
) -> DataFrame:
    """Parse raw messages with `parse_log_lines` and reset `is_new` on those identified by `find_invalid_is_new`.

    Only messages that may be flagged as new are joined. The join key `seq` is unique, so a high-volume device
    does not cause skew.
    """
    payload = F.col("payload")
    is_candidate = payload.isNotNull() & (
        payload.rlike(_IS_NEW_PATTERN) | payload.contains("\\u00")
    )
    joined = messages.filter(is_candidate).join(
        invalid_seqs.withColumn("is_overruled", F.lit(True)), "seq", "left"
    )
    lines = parse_log_lines(
        union_by_name(joined, messages.filter(~is_candidate)), schema, "is_overruled"
    )
    return lines.withColumn("is_new", F.expr("IF(is_overruled, '0', is_new)"))


def build_archive_lines(messages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Format each payload as a single line with its `day` partition, keeping `passthrough_columns`.

    `day` comes from the payload's event time, or is `ERROR_PARTITION` if that is missing or invalid.
    """
    ts = whole_number(F.col("body.ts"))
    ts_ms = (
        F.when(ts < 0, None)
        .when(ts < _SECONDS_LIMIT, ts * SECOND_MS)
        .when(ts < _MILLIS_LIMIT, ts)
    )
    return parse_json_payloads(
        messages.filter(F.col("payload").isNotNull()), "ts string"
    ).select(
        "seq",
        F.coalesce(partition_day(ts_ms), F.lit(ERROR_PARTITION)).alias("day"),
        single_line("payload").alias("payload"),
        *passthrough_columns,
    )
