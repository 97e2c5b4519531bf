"""Decode monetary values from CDC wire formats: decimal strings, scientific notation or base64-encoded bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.functions.payloads import FIELD_MAP_TYPE
from tillhouse.functions.text import all_matches
from tillhouse.functions.values import MONEY_TYPE

MONEY_FIELDS_SCHEMA = f"money array<struct<side string, field_name string, wire_form string, amount {MONEY_TYPE}>>"

_MONEY_NAME_PATTERN = r"(?:\Aprice|_price|_amount)\z"
_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]++={0,2}\z"

# A JSON token is a key with a string or numeric value, a key that opens an object, or any other text.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_KEY_PATTERN = rf"{_JSON_STRING_PATTERN}\s*+:\s*+"
_JSON_TOKEN_PATTERN = rf'(?s){_JSON_KEY_PATTERN}(?:{_JSON_STRING_PATTERN}|[-+.0-9eE]++|\{{)|{_JSON_STRING_PATTERN}|[^"{{}}\[\]]++|.'


def wire_form(text: Column) -> Column:
    """Detect the wire format: the first full match among 'plain', 'exponent' and 'bytes', otherwise 'unreadable'."""
    return (
        F.when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), "plain")
        .when(text.rlike(rf"\A{_DECIMAL_PATTERN}[eE][-+]?[0-9]++\z"), "exponent")
        .when(text.rlike(_BASE64_PATTERN) & (F.length(text) % 4 == 0), "bytes")
        .otherwise("unreadable")
    )


def parse_wire_amount(text: Column) -> Column:
    """Parse an amount as an exact decimal, rounded half away from zero to cents.

    Return null for invalid input or overflow. Bytes encode cents as a big-endian two's complement integer.
    """
    # Check the magnitude as a double first, so that an extreme exponent is never expanded to a decimal.
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = F.when(magnitude < 0.001, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e15, text.try_cast(MONEY_TYPE)
    )
    hex_digits = F.hex(F.unbase64(text))
    sign_digit = F.when(F.left(hex_digits, F.lit(1)) >= "8", "F").otherwise("0")
    trimmed_hex = F.ltrim(hex_digits, sign_digit)
    cents = F.when(
        F.length(trimmed_hex) < 16,
        F.conv(F.lpad(trimmed_hex, 16, sign_digit), 16, -10).cast("decimal(20,0)"),
    )
    encoding = wire_form(text)
    return F.when(encoding == "bytes", (cents / 100).try_cast(MONEY_TYPE)).when(
        encoding != "unreadable", decimal_value
    )


def decode_money(changes: DataFrame) -> DataFrame:
    """Collect the monetary fields of both row images in `money` and rewrite them in `payload` as decimal strings.

    A field is monetary if it is named `price` or ends in `_price` or `_amount`. The rest of the payload,
    including any amount that cannot be parsed, is preserved verbatim.
    """
    extracted = changes.withColumn(
        "money",
        F.explode(F.array(F.concat(*map(_extract_money_fields, ("before", "after"))))),
    )
    has_amount = F.exists("money", lambda entry: entry["amount"].isNotNull())
    tokenised = extracted.withColumn(
        "tokens",
        F.explode(
            F.array(F.when(has_amount, all_matches("payload", _JSON_TOKEN_PATTERN)))
        ),
    )
    return tokenised.withColumn(
        "payload",
        F.coalesce(
            F.array_join(F.transform("tokens", _rewrite_money_token), ""), "payload"
        ),
    )


def _extract_money_fields(side: str) -> Column:
    def parse_entry(entry: Column) -> Column:
        text = entry["value"]
        fields = alias_columns(
            side=F.lit(side),
            field_name=entry["key"],
            wire_form=wire_form(text),
            amount=parse_wire_amount(text),
        )
        return F.struct(*fields)

    entries = F.filter(
        F.map_entries(side),
        lambda entry: entry["key"].rlike(_MONEY_NAME_PATTERN)
        & entry["value"].isNotNull(),
    )
    return F.coalesce(F.transform(entries, parse_entry), F.array())


def _rewrite_money_token(token: Column, index: Column) -> Column:
    """Replace the token's value with its decoded amount if it is a top-level monetary field of a row image."""
    key_prefix = F.regexp_extract(token, rf"\A{_JSON_KEY_PATTERN}", 0)
    value = F.substring(token, F.length(key_prefix) + 1, F.length(token))
    amount = parse_wire_amount(
        F.when(value.startswith('"'), _unquote(value)).otherwise(value)
    )
    in_row_image = F.aggregate(
        F.slice("tokens", 1, index),
        F.array().cast("array<string>"),
        _update_nesting_stack,
        _is_in_row_image,
    )
    is_money = _extract_json_key(token).rlike(_MONEY_NAME_PATTERN) & in_row_image
    return F.coalesce(
        F.when(is_money, F.concat(key_prefix, F.lit('"'), amount, F.lit('"'))), token
    )


def _update_nesting_stack(open_tokens: Column, token: Column) -> Column:
    popped_stack = F.slice(open_tokens, 1, F.size(open_tokens) - 1)
    is_opening = token.endswith("{") | (token == "[")
    return (
        F.when(is_opening, F.array_append(open_tokens, token))
        .when(token.isin("}", "]"), popped_stack)
        .otherwise(open_tokens)
    )


def _is_in_row_image(open_tokens: Column) -> Column:
    return (F.size(open_tokens) == 2) & _extract_json_key(F.get(open_tokens, 1)).isin(
        "before", "after"
    )


def _extract_json_key(token: Column) -> Column:
    """Return the token's unquoted JSON key, or an empty string if it has none."""
    return _unquote(F.regexp_extract(token, rf"\A({_JSON_STRING_PATTERN})\s*+:", 1))


def _unquote(json_string: Column) -> Column:
    unescaped = F.from_json(
        F.concat(F.lit('{"text":'), json_string, F.lit("}")), FIELD_MAP_TYPE
    )["text"]
    return F.when(json_string.contains("\\"), unescaped).otherwise(
        F.btrim(json_string, F.lit('"'))
    )
