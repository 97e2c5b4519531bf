"""Split the behaviour log into one stream per event type.

dirty: the raw `payload` of each invalid line.
err: all sections of a record that reports an error. The record is also routed to its other streams, without `err`.
start: an app start event, which is not split any further.
page: the `common`, `page` and `ts` sections of a page view.
display: the page sections, plus one `display` from the view and its 1-based `pos`.
action: the same for one `action`, but without `ts`, since an action has its own timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.functions.payloads import FIELD_MAP_TYPE
from tillhouse.sources.logs import is_page_view, typed_fields

QUARANTINE_STREAM = "dirty"
STREAMS = (QUARANTINE_STREAM, "err", "start", "page", "display", "action")

# Message sections, in JSON serialisation order.
_SHARED_SECTIONS = ("common", "page", "start")
_STREAM_SECTIONS = ("err", "displays", "actions", "ts", "pos", "display", "action")
SECTIONS = (*_SHARED_SECTIONS, *_STREAM_SECTIONS)

_ARRAY_SECTIONS = ("displays", "actions")
_STREAM_STRUCT_SCHEMA = f"""struct<
    stream string, err {FIELD_MAP_TYPE}, lists struct<displays array<string>, actions array<string>>, pos int, element string
>"""
_REPAIRED_COMMON_SQL = """
    IF(is_new <=> common.is_new, common, transform_values(common, (name, text) -> IF(name = 'is_new', is_new, text)))"""


def split_log(lines: DataFrame, streams: Sequence[str] = STREAMS) -> DataFrame:
    """Split repaired log lines into one row per message for the selected `streams`, in a single pass.

    Each row has `seq`, `stream`, `payload` and the `SECTIONS`. Columns that do not apply to its stream are null.
    `shared_json` holds the sections common to all messages from a line, serialised once per line.
    """
    is_record = F.col("is_record")
    array_sections = F.struct(*_ARRAY_SECTIONS)
    is_view = is_record & is_page_view()
    structs_by_stream = {
        QUARANTINE_STREAM: F.when(
            ~is_record, F.array(_build_stream_struct(QUARANTINE_STREAM))
        ),
        "err": F.when(
            is_record & F.col("err").isNotNull(),
            F.array(
                _build_stream_struct("err", err=F.col("err"), lists=array_sections)
            ),
        ),
        "start": F.when(
            is_record & ~is_page_view(),
            F.array(_build_stream_struct("start", lists=array_sections)),
        ),
        "page": F.when(is_view, F.array(_build_stream_struct("page"))),
        "display": F.when(is_view, _build_element_structs("display", "displays")),
        "action": F.when(is_view, _build_element_structs("action", "actions")),
    }
    selected_structs = F.concat(
        *(F.coalesce(structs_by_stream[stream], F.array()) for stream in streams)
    )
    projected = lines.withColumn("parts", selected_structs).selectExpr(
        "seq",
        "parts",
        "IF(is_record, NULL, payload) AS payload",
        f"IF(is_record, {_REPAIRED_COMMON_SQL}, NULL) AS common",
        *(f"IF(is_record, {name}, NULL) AS {name}" for name in ("page", "start", "ts")),
    )
    stream_exprs = {
        "ts": "IF(stream = 'action', NULL, ts)",
        **{
            name: f"transform(lists.{name}, text -> from_json(text, '{FIELD_MAP_TYPE}'))"
            for name in _ARRAY_SECTIONS
        },
        **{
            name: f"IF(stream = '{name}', from_json(element, '{FIELD_MAP_TYPE}'), NULL)"
            for name in ("display", "action")
        },
    }
    # Use `inline_outer`: with `inline`, Spark evaluates `parts` a second time just to check that it is non-empty.
    exploded = (
        with_shared_json(projected)
        .select("*", F.inline_outer("parts"))
        .filter(F.col("stream").isNotNull())
    )
    messages = exploded.withColumns(
        {name: F.expr(sql) for name, sql in stream_exprs.items()}
    )
    return messages.select("seq", "stream", "payload", *SECTIONS, "shared_json")


def with_shared_json(df: DataFrame) -> DataFrame:
    """Add `shared_json`, a JSON object prefix to which stream-specific sections can be appended."""
    # All other values are strings, so a numeric sentinel marks the end unambiguously.
    json_with_sentinel = F.to_json(F.struct(*_SHARED_SECTIONS, F.lit(0).alias("-")))
    return df.withColumn(
        "shared_json", F.substring_index(json_with_sentinel, '"-":0}', 1)
    )


def to_topic_messages(messages: DataFrame) -> DataFrame:
    """Serialise `split_log` output as JSON, using the stream name as `topic`. Page messages also get a typed `view`."""
    stream = F.col("stream")
    stream_json = F.substr(F.to_json(F.struct(*_STREAM_SECTIONS)), F.lit(2))
    payload = F.when(stream == QUARANTINE_STREAM, F.col("payload")).otherwise(
        F.concat("shared_json", stream_json)
    )
    view = F.when(stream == "page", F.struct("ts", *alias_columns(**typed_fields())))
    return messages.select(
        "seq", *alias_columns(topic=stream, payload=payload, view=view)
    )


def _build_stream_struct(stream: str, **fields: Column) -> Column:
    """Build a struct of message-specific fields, so large arrays and stack traces are not copied to every message."""
    values = (
        fields.get(name, F.lit(None)) for name in ("err", "lists", "pos", "element")
    )
    return F.struct(F.lit(stream), *values).cast(_STREAM_STRUCT_SCHEMA)


def _build_element_structs(stream: str, section: str) -> Column:
    return F.transform(
        section,
        lambda element, index: _build_stream_struct(
            stream, pos=index + 1, element=element
        ),
    )
