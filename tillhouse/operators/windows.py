"""Event-time and windowing helpers for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.functions.times import format_timestamp

WINDOW = ("stt", "edt", "cur_date")
WINDOW_COLUMNS = "stt string, edt string, cur_date string"


def with_event_time(
    df: DataFrame, epoch_ms: Column | str, watermark_delay: str | None = None
) -> DataFrame:
    """Add an `event_time` timestamp, and set a watermark on it if `watermark_delay` is given."""
    timestamped_df = df.withColumn("event_time", F.timestamp_millis(epoch_ms))
    return (
        timestamped_df
        if watermark_delay is None
        else timestamped_df.withWatermark("event_time", watermark_delay)
    )


def label_windows(windowed_df: DataFrame) -> DataFrame:
    """Replace the `window` struct with strings: `stt` (start), `edt` (exclusive end) and `cur_date` (start date)."""
    start = F.col("window.start")
    labels = alias_columns(
        stt=format_timestamp(start),
        edt=format_timestamp("window.end"),
        cur_date=start.cast("date").cast("string"),
    )
    return windowed_df.select(*labels, *windowed_df.drop("window").columns)


def aggregate_by_window(
    df: DataFrame,
    epoch_ms: str,
    window_size: str,
    keys: Sequence[str] = (),
    *,
    slide: str | None = None,
    **measures: Column
) -> DataFrame:
    """Aggregate `measures` by `keys` over labelled, epoch-aligned windows: sliding if `slide` is set, else tumbling."""
    grouped = with_event_time(df, epoch_ms).groupBy(
        F.window("event_time", window_size, slide), *keys
    )
    return label_windows(grouped.agg(*alias_columns(**measures)))
