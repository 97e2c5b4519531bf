"""Event-time joins that avoid a Cartesian product within each join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ordered import with_running_max
from tillhouse.operators.windows import with_event_time
from tillhouse.storage import Stage


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance_ms: int,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Join rows with equal keys whose timestamps differ by at most `tolerance_ms`. Non-key column names must differ.

    A time bucket is added to the join key, so a hot key is spread across tasks and each row is only
    compared with rows in nearby buckets. Stream-stream joins need a `watermark_delay` to bound late data.
    """

    def to_time_bucket(epoch_ms: Column) -> Column:
        return F.floor(epoch_ms / (2 * tolerance_ms + 1))

    left_ms = F.col(left_time_col)
    join_keys = [*keys, "time_slot"]
    candidate_buckets = F.explode(
        F.sequence(
            to_time_bucket(left_ms - tolerance_ms),
            to_time_bucket(left_ms + tolerance_ms),
        )
    )
    bucketed_left = with_event_time(left, left_time_col, watermark_delay).withColumn(
        "time_slot", candidate_buckets
    )
    bucketed_right = with_event_time(right, right_time_col, watermark_delay).withColumn(
        "time_slot", to_time_bucket(F.col(right_time_col))
    )
    right_aliases = {name: f"other_{name}" for name in (*join_keys, "event_time")}
    interval = f"INTERVAL {tolerance_ms} MILLISECONDS"
    in_interval = F.expr(
        f"other_event_time >= event_time - {interval} AND other_event_time <= event_time + {interval}"
    )
    conditions = [
        *(F.col(name) == F.col(right_aliases[name]) for name in join_keys),
        in_interval,
    ]
    joined_df = bucketed_left.join(
        bucketed_right.withColumnsRenamed(right_aliases), conditions
    )
    return joined_df.drop("time_slot", "event_time", *right_aliases.values())


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    as_of_time: Column,
    order: Sequence[str],
    output_col: str,
    tolerance_ms: int | None = None,
    stage: Stage = storage.stage,
) -> DataFrame:
    """Add a struct `output_col` with the key's latest event at or before `as_of_time`, or null if there is none.

    `order` lists the event time column followed by tie-breakers. Events more than `tolerance_ms` before
    `as_of_time` are ignored. Both inputs are unioned into one timeline, so the cost is linear.
    """
    value_cols = [column for column in events.columns if column not in (*keys, *order)]
    event_rows = events.dropna(subset=list(keys)).select(
        *keys,
        F.col(order[0]).alias("at"),
        F.lit(0).alias("side"),
        F.struct(*order, *value_cols).alias("event"),
    )
    probe_rows = df.select(
        *keys,
        as_of_time.alias("at"),
        F.lit(1).alias("side"),
        F.struct(*df.columns).alias("row"),
    )
    # The hash lets rows with the same key and timestamp fall into different range partitions.
    timeline_order = ["at", "side", F.xxhash64("row", "event")]
    timeline = with_running_max(
        union_by_name(event_rows, probe_rows),
        keys,
        timeline_order,
        F.col("event"),
        "found",
        stage,
    )
    matched_event = F.col("found")
    if tolerance_ms is not None:
        matched_event = F.when(
            matched_event[order[0]] >= F.col("at") - tolerance_ms, matched_event
        )
    return timeline.filter(F.col("side") == 1).select(
        "row.*", matched_event.alias(output_col)
    )
