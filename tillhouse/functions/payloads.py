"""Helpers for parsing JSON payloads and working with the resulting field maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_MAP_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Spark converts a JSON number to a string via a double, which turns 19.90 into 19.9 and
# 12345678.90 into 1.23456789E7. Quoting these numbers before parsing preserves their original text.
_HAS_FRACTION = r":\s*+(?:-0|-?\d++[.eE])"
_FRACTION_PREFIX = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
_FRACTION = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}\]])"

# A nested object or array is read as a JSON string, in which numbers must stay unquoted. If a message may contain
# one, its numbers are also tagged with a sentinel (two Unicode noncharacters) so the added quotes can be removed.
_HAS_NESTED_VALUE = r'(?<!\A)\{(?:[^"{}\[]++|"(?:[^"\\]++|\\.)*+")*+[\[{]'
_NUMBER_SENTINEL = "\ufdd0\ufdd1"
_MARKED_NUMBER = rf'\\"{_NUMBER_SENTINEL}([^\\]*+)\\"|{_NUMBER_SENTINEL}'

_DEDUPLICATE_KEYS_SQL = """
    IF(size(array_distinct(map_keys({0}))) < size({0}), map_from_entries(aggregate(
        array(0),
        sort_array(transform(map_entries({0}), (entry, n) -> named_struct('key', entry.key, 'n', n, 'entry', entry))),
        (sorted, unused) -> sorted,
        sorted -> filter(sorted, (each, n) -> NOT each.key <=> get(sorted, n + 1).key).entry
    )), {0})"""


def parse_wrapped_json(text: Column, schema: str) -> Column:
    """Parse `text` inside a wrapper so that `extract_single_object` can check it is exactly one JSON object.

    On its own, `from_json` ignores trailing content after the first value. With the wrapper, the text must be
    exactly the first element of a two-element array, and the parser must reach the field after that array.
    """

    def parse(wrapped: Column) -> Column:
        return F.from_json(
            wrapped,
            f"items array<struct<{schema}>>, closed boolean, flawed string",
            _STRICT_JSON_OPTIONS,
        )

    def wrap(content: Column) -> Column:
        return F.concat(F.lit('{"items":['), content, F.lit(',null],"closed":true}'))

    def quote_and_wrap(sentinel: str) -> Column:
        return wrap(
            F.regexp_replace(text, _FRACTION_PREFIX + _FRACTION, f'$1"{sentinel}$2"')
        )

    is_nested = text.rlike(_HAS_NESTED_VALUE) & F.json_object_keys(text).isNotNull()
    flattened = F.regexp_replace(
        F.to_json(parse(quote_and_wrap(_NUMBER_SENTINEL))), _MARKED_NUMBER, "$1"
    )
    return parse(
        F.when(~text.rlike(_HAS_FRACTION), wrap(text))
        .when(is_nested, flattened)
        .otherwise(quote_and_wrap(""))
    )


def deduplicate_map_keys(map_column: str) -> Column:
    """Deduplicate the keys of a parsed field map, keeping the last value to match struct parsing."""
    return F.expr(_DEDUPLICATE_KEYS_SQL.format(map_column))


def extract_single_object(wrapper: Column, text: Column) -> Column:
    """Return the object from a `parse_wrapped_json` result, or null if `text` is not one well-formed JSON object.

    Spark reports both syntax errors and type mismatches as corrupt records. Only syntax errors make the
    text invalid, so the few corrupt records are parsed again to tell the two apart.
    """
    items = wrapper["items"]
    is_single_value = (
        wrapper["closed"] & (F.size(items) == 2) & F.get(items, 1).isNull()
    )
    is_well_formed = wrapper["flawed"].isNull() | F.json_object_keys(text).isNotNull()
    return F.when(is_single_value & is_well_formed, F.get(items, 0))


def drop_null_fields(fields: Column) -> Column:
    """Remove entries with null values from a field map."""
    return F.map_filter(fields, lambda _, value: value.isNotNull())


def select_fields(fields: Column, names: Column) -> Column:
    """Select the fields listed in the `names` array, or all fields if it is null."""
    return F.map_filter(
        fields, lambda name, _: names.isNull() | F.array_contains(names, name)
    )


def sorted_fields(fields: Column) -> Column:
    """Return the non-null fields as (key, value) entries sorted by key, so that two maps can be compared."""
    return F.sort_array(F.map_entries(drop_null_fields(fields)))


def format_fields(fields: Column) -> Column:
    """Format the non-null fields as `a=1|b=2`, sorted by key. Returns null for a null map."""
    pairs = F.transform(
        sorted_fields(fields),
        lambda entry: F.concat(entry["key"], F.lit("="), entry["value"]),
    )
    return F.array_join(pairs, "|")


def with_prefixed_fields(json_object: Column, fields: Column, prefix: str) -> Column:
    """Append the non-null entries of a field map to a non-empty JSON object string, prefixing their keys."""

    def serialize_entry(entry: Column) -> Column:
        entry_json = F.to_json(
            F.create_map(F.concat(F.lit(prefix), entry["key"]), entry["value"])
        )
        return F.substring(entry_json, 2, F.length(entry_json) - 2)

    unclosed_json = F.left(json_object, F.length(json_object) - 1)
    return F.concat(
        F.concat_ws(
            ",", unclosed_json, F.transform(sorted_fields(fields), serialize_entry)
        ),
        F.lit("}"),
    )
