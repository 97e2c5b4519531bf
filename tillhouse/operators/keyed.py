"""Deduplicate or merge records to one row per key.

These operators use aggregations rather than ranking window functions: partial aggregation reduces a
hot key to one row per task before the shuffle. They can also be applied incrementally. Running one
on previous results plus new rows gives the same output as running it on all rows at once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType

from tillhouse.functions.times import millis_to_date
from tillhouse.functions.values import digest

EVENT_ORDER = ("ts_ms", "seq")
ARRIVAL_ORDER = ("seq",)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_fields = [field for field in df.schema if field.name not in keys]
    if len(order) == 1 and all(
        isinstance(field.dataType, IntegralType | DateType | BooleanType)
        for field in value_fields
    ):
        # Fixed-width types allow hash aggregation, which avoids a sort.
        return df.groupBy(*keys).agg(
            *(
                agg_func(field.name, order[0]).alias(field.name)
                for field in value_fields
            )
        )
    selected_row = agg_func(
        F.struct(*(field.name for field in value_fields)), F.struct(*order)
    )
    return df.groupBy(*keys).agg(selected_row.alias("row")).select(*keys, "row.*")


def latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the latest row per key. Defaults to event-time order, with ties broken by arrival order."""
    return _select_row_per_key(df, keys, order, F.max_by)


def earliest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the earliest row per key. Defaults to arrival order."""
    return _select_row_per_key(df, keys, order, F.min_by)


def get_first_per_day(
    df: DataFrame, keys: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Return the first row to arrive for each key and event-time `day`."""
    return earliest(df.withColumn("day", millis_to_date(time_col)), [*keys, "day"])


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by `payload` and drop that column. Only the payload's hash is shuffled."""
    return earliest(df.withColumn("payload", digest("payload")), ["payload"]).drop(
        "payload"
    )


def with_field_timestamps(
    df: DataFrame, fields: Sequence[str], order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Add a `stamps` struct recording when each non-null field was written. See `partial_update`."""
    timestamps = (
        F.when(F.col(name).isNotNull(), F.struct(*order)).alias(name) for name in fields
    )
    return df.withColumn("stamps", F.struct(*timestamps))


def partial_update(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest non-null value per key of every field tracked in `stamps`.

    The result retains `stamps`, so a late-arriving change only updates fields that newer changes left null.
    """
    fields = df.schema["stamps"].dataType.names
    latest_values = (
        F.max_by(name, F.col("stamps")[name]).alias(name) for name in fields
    )
    latest_timestamps = F.struct(
        *(F.max(F.col("stamps")[name]).alias(name) for name in fields)
    )
    return df.groupBy(*keys).agg(*latest_values, latest_timestamps.alias("stamps"))
