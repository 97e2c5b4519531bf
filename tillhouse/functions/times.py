"""Convert epoch milliseconds to dates and formatted strings in the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def millis_to_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a date."""
    return F.timestamp_millis(millis).cast("date")


def day_text(millis: Column | str) -> Column:
    """Format epoch milliseconds as yyyy-MM-dd."""
    return millis_to_date(millis).cast("string")


def partition_day(millis: Column | str) -> Column:
    """Format epoch milliseconds as yyyyMMdd, the format used for partition directories."""
    return F.date_format(F.timestamp_millis(millis), "yyyyMMdd")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm:ss")
