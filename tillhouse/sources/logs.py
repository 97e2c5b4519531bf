"""Parsers for the app behaviour log.

A valid log record is a message whose payload is a single JSON object with a device id and an event
time. It is an app start if it has a `start` section, and a page view otherwise. The readers accept
both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.payloads import FIELD_MAP_TYPE
from tillhouse.functions.values import (
    blank_to_null,
    epoch_millis,
    is_blank,
    whole_number,
)
from tillhouse.sources.messages import parse_json_payloads, parse_trusted_payloads

# Only the fields that the warehouse uses; the parser skips everything else.
PAGE_VIEW_SCHEMA = """
    common struct<mid string, uid string, is_new string, vc string, ch string, ar string>,
    page struct<page_id string, last_page_id string, item string, item_type string, during_time string>,
    ts string"""
KNOWN_FIELDS_SCHEMA = (
    f"{PAGE_VIEW_SCHEMA}, start struct<entry string>, err struct<error_code string>"
)

# All fields of the page view sections.
FULL_VIEW_SCHEMA = (
    f"common {FIELD_MAP_TYPE}, page {FIELD_MAP_TYPE}, start {FIELD_MAP_TYPE}, ts string"
)

# All fields of all sections. Array elements stay JSON strings, so a malformed one does not affect the others.
FULL_RECORD_SCHEMA = f"{FULL_VIEW_SCHEMA}, err {FIELD_MAP_TYPE}, displays array<string>, actions array<string>"

# The typed page view fields that the page topic stores alongside the JSON payload.
TYPED_VIEW_SCHEMA = """view struct<
    ts bigint, uid string, during_time bigint, mid string, is_new string, vc string, ch string, ar string,
    page_id string, last_page_id string, item string, item_type string
>"""


def typed_fields() -> dict[str, Column]:
    """Return column expressions for the known fields. A blank `uid` becomes null, as both mean an anonymous user."""
    return {
        "uid": blank_to_null("common.uid"),
        "during_time": whole_number(F.col("page.during_time")),
        **{
            name: F.expr(f"common.{name}")
            for name in ("mid", "is_new", "vc", "ch", "ar")
        },
        **{
            name: F.expr(f"page.{name}")
            for name in ("page_id", "last_page_id", "item", "item_type")
        },
    }


def _with_typed_fields(sections_df: DataFrame) -> DataFrame:
    return sections_df.withColumns({"ts": epoch_millis(F.col("ts")), **typed_fields()})


def parse_log_lines(
    messages: DataFrame, schema: str = KNOWN_FIELDS_SCHEMA, *keep_cols: str
) -> DataFrame:
    """Parse each raw message into its sections, typed columns for the known fields, and an `is_record` flag.

    Of the input columns, only `seq`, `payload` and `keep_cols` are retained.
    """
    sections_df = parse_json_payloads(
        messages.select("seq", "payload", *keep_cols), schema
    ).select("seq", "payload", *keep_cols, "body.*")
    return _with_typed_fields(sections_df).withColumn("is_record", _is_record())


def log_records(
    messages: DataFrame, schema: str = KNOWN_FIELDS_SCHEMA, *keep_cols: str
) -> DataFrame:
    """Return the valid records from `parse_log_lines`."""
    return (
        parse_log_lines(messages, schema, *keep_cols)
        .filter("is_record")
        .drop("is_record")
    )


def visitor_claims(messages: DataFrame) -> DataFrame:
    """Return `seq`, `mid`, `ts` and the client-reported `is_new` of valid records, without parsing other fields."""
    parsed_df = parse_json_payloads(
        messages.select("seq", "payload"),
        "common struct<mid string, is_new string>, ts string",
    )
    return parsed_df.select(
        "seq", "body.common.*", epoch_millis(F.col("body.ts")).alias("ts")
    ).filter(_is_record())


def _is_record() -> Column:
    return ~is_blank("mid") & F.col("ts").isNotNull()


def is_page_view() -> Column:
    """Return a predicate that is true for page views and false for app starts."""
    return F.col("start").isNull()


def page_views(
    messages: DataFrame, schema: str = KNOWN_FIELDS_SCHEMA, *keep_cols: str
) -> DataFrame:
    """Return the page views from `log_records`."""
    return log_records(messages, schema, *keep_cols).filter(is_page_view())


def read_pruned_page_views(
    messages: DataFrame, page_fields: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Read page views with a pruned schema, extracting only `mid`, `ts` and the `page_fields` (as strings)."""
    page_ddl = ", ".join(f"{name} string" for name in page_fields)
    schema = f"common struct<mid string>, page struct<{page_ddl}>, ts string, start struct<entry string>"
    message_cols = ["seq", "payload", *keep_cols]
    parsed_df = parse_json_payloads(messages.select(*message_cols), schema).withColumn(
        "ts", epoch_millis(F.col("body.ts"))
    )
    flattened_df = parsed_df.select(
        *message_cols, "ts", "body.common.*", "body.page.*", "body.start"
    )
    return flattened_df.filter(_is_record() & is_page_view()).drop("start")


def read_page_topic(messages: DataFrame) -> DataFrame:
    """Read page views from the page topic. The log split has already validated them and corrected `is_new`.

    File-based topics support predicate pushdown and column pruning. Kafka topics require parsing the JSON.
    """
    if "view" in messages.columns:
        return messages.select("seq", "view.*")
    return _with_typed_fields(
        parse_trusted_payloads(messages, PAGE_VIEW_SCHEMA, "seq")
    ).drop("common", "page")
