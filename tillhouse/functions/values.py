"""Parse string message fields into typed values.

Producer input is untrusted: malformed or out-of-range values become null
instead of failing the job or being coerced.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(16,2)"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer: digits with an optional minus sign."""
    return _cast_if_matches(text, r"-?[0-9]+", data_type)


def money(text: Column) -> Column:
    """Parse a plain decimal number, rounding half up to two decimal places."""
    return _cast_if_matches(text, r"-?[0-9]+(?:\.[0-9]+)?", MONEY_TYPE)


def epoch_millis(text: Column) -> Column:
    """Parse a 13-digit string as epoch milliseconds."""
    return _cast_if_matches(text, "[0-9]{13}", "bigint")


def epoch_seconds(text: Column) -> Column:
    """Parse a 10-digit string as epoch seconds."""
    return _cast_if_matches(text, "[0-9]{10}", "bigint")


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null or empty. The result is never null."""
    return F.coalesce(text, F.lit("")) == ""


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def map_with_lookup(text: Column, lookup: Mapping[str, str]) -> Column:
    """Look up `text` in a small mapping, returning null if the key is missing."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in lookup.items() for item in pair)
    )
    return lookup_map.cast("map<string,string>")[text]


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of a long string to reduce shuffle and state size."""
    return F.unhex(F.sha2(text, 256))
