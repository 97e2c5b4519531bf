"""Readers for change data capture (CDC) events from the shop database.

Each event has `seq`, `op` (r snapshot, c insert, u update, d delete), `source_table`, the event time
`ts_ms`, and the `before` and `after` row images. `image` is `before` for deletes and `after` otherwise.
The readers support both streaming and batch DataFrames.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.functions.payloads import FIELD_MAP_TYPE
from tillhouse.functions.values import epoch_millis
from tillhouse.sources.messages import parse_json_payloads, prefilter_by_subject

ALL_OPS = ("r", "c", "u", "d")
WRITES = ("r", "c", "u")
INSERTS = ("c",)
UPDATES = ("u",)

# A row's primary key is the first of these fields that is not null.
KEY_FIELDS = ("id", "dic_code")

# Fields used to build facts, by source table, followed by the fields whose previous value is also needed.
FACT_FIELDS = {
    "cart_info": "id user_id sku_id sku_name sku_num is_ordered create_time operate_time",
    "order_info": "id user_id province_id total_amount order_status operate_time",
    "order_detail": """id order_id sku_id sku_name order_price sku_num create_time
        split_total_amount split_activity_amount split_coupon_amount""",
    "order_detail_activity": "id order_id order_detail_id activity_id activity_rule_id",
    "order_detail_coupon": "id order_id order_detail_id coupon_id",
    "payment_info": "id order_id user_id payment_type total_amount payment_status callback_time",
    "order_refund_info": """id user_id order_id sku_id refund_type refund_num refund_amount
        refund_reason_type refund_reason_txt refund_status create_time""",
    "refund_payment": "id order_id sku_id payment_type total_amount refund_status callback_time",
    "comment_info": "id user_id sku_id appraise comment_txt",
}
WATCHED_FIELDS = ("order_status", "payment_status", "refund_status", "sku_num")

_SOURCE = "struct<db string, table string, server_id string>"


def _envelope_schema(before: str, after: str, source: str = _SOURCE) -> str:
    return f"op string, before {before}, after {after}, source {source}, ts_ms string"


def _text_struct(names: Iterable[str]) -> str:
    return (
        "struct<" + ", ".join(f"{name} string" for name in dict.fromkeys(names)) + ">"
    )


FULL_ENVELOPE_SCHEMA = _envelope_schema(
    before=FIELD_MAP_TYPE, after=FIELD_MAP_TYPE, source=FIELD_MAP_TYPE
)

_VERDICT_SQL = """
    CASE
        WHEN payload IS NULL THEN 'tombstone'
        WHEN body IS NULL THEN 'not_object'
        WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
        WHEN source_table IS NULL THEN 'no_table'
        WHEN ts_ms IS NULL THEN 'bad_time'
        WHEN IF(op = 'd', before IS NULL, after IS NULL) THEN 'no_image'
        ELSE 'ok'
    END"""


def cdc_row_image() -> Column:
    """Return the row image: `before` for deletes and `after` otherwise."""
    return F.expr("IF(op = 'd', before, after)")


def field(name: str) -> Column:
    """Return a field of the row image as a string column."""
    return F.expr(f"image.`{name}`")


def row_key() -> Column:
    """Return the row's primary key: `id`, or `dic_code` for the code dictionary table."""
    return F.coalesce(*map(field, KEY_FIELDS))


def validate_changes(
    messages: DataFrame, schema: str = FULL_ENVELOPE_SCHEMA, strict: bool = False
) -> DataFrame:
    """Parse each message's CDC envelope and add a `verdict` column: 'ok' or the first validation failure."""
    parsed = (
        parse_json_payloads(messages, schema, strict)
        .selectExpr(
            "*",
            "body.op",
            "body.before",
            "body.after",
            "body.source",
            "body.source.table AS source_table",
        )
        .withColumn("ts_ms", epoch_millis(F.col("body.ts_ms")))
    )
    return parsed.withColumn("verdict", F.expr(_VERDICT_SQL)).drop("body")


def _valid_changes(
    messages: DataFrame,
    tables: Sequence[str] | None,
    schema: str,
    strict: bool,
    kept: Sequence[str] = (),
) -> DataFrame:
    if tables is not None and not strict:
        messages = prefilter_by_subject(messages, tables)
    validated = validate_changes(
        messages.select("seq", "payload", *kept), schema, strict
    )
    changes = validated.filter("verdict = 'ok'").drop("verdict")
    return (
        changes
        if tables is None
        else changes.filter(F.col("source_table").isin(*tables))
    )


def read_changes(
    messages: DataFrame,
    tables: Sequence[str] | None = None,
    fields: Sequence[str] | None = None,
    strict: bool = False,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return valid CDC events, optionally filtered to `tables`, passing through `payload` and the `kept` columns.

    Row images are string maps by default, which preserves undeclared fields. If `fields` is given, they are
    structs of only those fields and `KEY_FIELDS`, which are much cheaper to parse. In `strict` mode, a message
    that is not a JSON object fails the job instead of being skipped.
    """
    row_type = (
        FIELD_MAP_TYPE if fields is None else _text_struct([*KEY_FIELDS, *fields])
    )
    return _valid_changes(
        messages, tables, _envelope_schema(row_type, row_type), strict, kept
    ).withColumn("image", cdc_row_image())


def read_envelopes(messages: DataFrame) -> DataFrame:
    """Read CDC events with only the key fields in their row images, for jobs that forward payloads unchanged."""
    return read_changes(messages, fields=(), kept=["key"])


def read_writes(messages: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Read the non-delete CDC events of `tables`, which are used to build facts.

    `image` contains the tables' `FACT_FIELDS`, and `before` contains the `WATCHED_FIELDS`.
    """
    after = _text_struct(
        name for table in tables for name in FACT_FIELDS[table].split()
    )
    changes = _valid_changes(
        messages,
        tables,
        _envelope_schema(_text_struct(WATCHED_FIELDS), after),
        strict=False,
    )
    return changes.filter("op != 'd'").selectExpr(
        "seq", "op", "source_table", "ts_ms", "before", "after AS image"
    )


def cdc_select(
    changes: DataFrame, table: str, ops: Sequence[str], *fields: str, **columns: Column
) -> DataFrame:
    """Filter events by `table` and `ops`, then select `seq`, `ts_ms`, the string `fields` and the derived `columns`."""
    filtered = changes.filter((F.col("source_table") == table) & F.col("op").isin(*ops))
    return filtered.select(
        "seq",
        "ts_ms",
        *(field(name).alias(name) for name in fields),
        *alias_columns(**columns),
    )


def filter_status_transitions(
    changes: DataFrame, status_field: str, end: str, start: str | None = None
) -> DataFrame:
    """Return updates where `status_field` is now `end` and was `start` (by default, any non-null value)."""
    previous_status = F.col("before")[status_field]
    matches_start = (
        previous_status.isNotNull() if start is None else previous_status == start
    )
    return changes.filter(
        (F.col("op") == "u") & matches_start & (field(status_field) == end)
    )
