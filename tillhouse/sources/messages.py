"""Parse JSON message payloads into typed columns."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from tillhouse.functions.payloads import (
    parse_wrapped_json,
    deduplicate_map_keys,
    extract_single_object,
)
from tillhouse.operators.keyed import latest

# Above this many terms, searching a payload costs about as much as parsing it.
_MAX_PREFILTER_TERMS = 16


def prefilter_by_text(messages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Drop messages that cannot contain any of `terms` as a JSON string, to avoid parsing them.

    A matching payload contains either the quoted term or an escape sequence.
    """
    if len(terms) > _MAX_PREFILTER_TERMS:
        return messages
    substrings = [*(f'"{term}"' for term in terms), "\\"]
    return messages.filter(
        reduce(or_, (F.col("payload").contains(substring) for substring in substrings))
    )


def prefilter_by_subject(messages: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Drop messages that are known not to match any of `subjects`.

    The `subject` filter is pushed down to the Parquet scan, which skips the data pages of other subjects.
    """
    if "subject" in messages.columns:
        messages = messages.filter(
            F.col("subject").isNull() | F.col("subject").isin(*subjects)
        )
    return prefilter_by_text(messages, subjects)


def parse_json_payloads(
    messages: DataFrame, schema: str, strict: bool = False
) -> DataFrame:
    """Parse each payload with `schema` into a `body` column, which is null unless it is exactly one JSON object.

    Fields are read as strings, numbers keep their original formatting, and a section of the wrong type is null.
    Duplicate keys keep the last value. If `strict`, a payload that is not a JSON object fails the job;
    tombstones never do.
    """
    payload = F.col("payload")
    # Filters cannot be pushed down through a generator, so each payload is parsed once regardless of
    # how many filters and columns reference it.
    wrapped_df = messages.select(
        "*", F.explode(F.array(parse_wrapped_json(payload, schema))).alias("frame")
    )
    body = extract_single_object(F.col("frame"), payload)
    if strict:
        error_message = F.format_string("message %s is not a JSON object", "seq")
        body = F.when(
            body.isNull() & payload.isNotNull(), F.raise_error(error_message)
        ).otherwise(body)
    parsed_df = wrapped_df.select(
        *messages.columns, F.explode(F.array(body)).alias("body")
    )
    map_fields = [
        field.name
        for field in StructType.fromDDL(schema)
        if isinstance(field.dataType, MapType)
    ]
    if not map_fields:
        return parsed_df
    deduped_body = reduce(
        lambda acc, name: acc.withField(name, deduplicate_map_keys(f"body.{name}")),
        map_fields,
        F.col("body"),
    )
    return parsed_df.withColumn("body", deduped_body).withColumn(
        "body", F.explode(F.array("body"))
    )


def parse_or_quarantine(
    messages: DataFrame, schema: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split messages into valid ones (a single JSON object, parsed into `body`) and quarantined ones (unchanged)."""
    parsed_df = parse_json_payloads(messages, schema, strict)
    return parsed_df.filter(F.col("body").isNotNull()), parsed_df.filter(
        F.col("body").isNull()
    ).drop("body")


def parse_trusted_payloads(
    messages: DataFrame, schema: str, *keep_cols: str
) -> DataFrame:
    """Parse payloads written by the warehouse's own jobs, returning `keep_cols` followed by the typed columns.

    These do not need the validation in `parse_json_payloads`. A payload that does not match `schema` fails the job.
    """
    non_null_df = messages.filter(F.col("payload").isNotNull())
    return non_null_df.select(
        *keep_cols,
        F.inline(F.array(F.from_json("payload", schema, {"mode": "FAILFAST"}))),
    )


def latest_values(messages: DataFrame, schema: str) -> DataFrame:
    """Compact a keyed JSON changelog to the latest value per key, dropping keys whose latest value is a tombstone."""
    return parse_trusted_payloads(
        latest(messages.select("key", "seq", "payload"), ["key"], ["seq"]), schema
    )
