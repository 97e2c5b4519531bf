"""Skew-resistant running max, lag and lead.

A window partitioned by key would sort all rows of a hot key, such as a shared default device ID, in
one task. These operators first range-partition the rows evenly by key and sort order, so a hot key
spans many ranges. Each range is processed independently, with one value carried across each boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.storage import Stage


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    output_col: str,
    stage: Stage = storage.stage,
) -> DataFrame:
    """Add `output_col` with the maximum non-null `value` over the key's preceding rows. Empty `keys` means one group.

    Range boundaries are sampled, so the ranges are materialised with `stage` to ensure both passes see the same ones.
    """
    partitioned_df = stage(
        df.repartitionByRange(*keys, *order).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    key = F.struct(F.lit(0).alias("everything"), *keys)
    carry_over_max = F.when(F.col("carry.key") == key, F.col("carry.value"))
    local_max = F.max(value).over(
        _preceding_rows_frame(Window.partitionBy("range_id", *keys).orderBy(*order))
    )
    # The broadcast has one row per shuffle partition, regardless of data size.
    joined_df = partitioned_df.join(
        F.broadcast(_compute_carry_over_max(partitioned_df, key, value)), "range_id"
    )
    return joined_df.select(
        *df.columns, F.greatest(local_max, carry_over_max).alias(output_col)
    )


def _preceding_rows_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _compute_carry_over_max(
    partitioned_df: DataFrame, key: Column, value: Column
) -> DataFrame:
    """Return the maximum over earlier ranges for each range's first key, the only key it can share with them."""
    last_key_max = F.max(
        F.when(value.isNotNull(), F.struct(key.alias("key"), value.alias("value")))
    )
    range_bounds = partitioned_df.groupBy("range_id").agg(
        F.min(key).alias("head"), last_key_max.alias("tail")
    )
    boundary_keys = range_bounds.select(
        "*", F.posexplode(F.array("head", "tail.key")).alias("is_tail", "key")
    )
    key_window = _preceding_rows_frame(
        Window.partitionBy("key").orderBy("range_id", "is_tail")
    )
    preceding_max = F.max(F.when(F.col("is_tail") == 1, F.col("tail.value"))).over(
        key_window
    )
    carry_over_df = boundary_keys.select(
        "range_id",
        "is_tail",
        F.struct("key", preceding_max.alias("value")).alias("carry"),
    )
    return carry_over_df.filter(F.col("is_tail") == 0).drop("is_tail")


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with the `order` and `columns` of the key's previous row. `order` must have no ties."""
    return with_running_max(df, keys, order, F.struct(*order, *columns), "previous")


def with_next(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `next` struct with the `columns` of the key's next row. `order` must be integer columns with no ties."""
    reverse_order = [F.bitwise_not(name) for name in order]
    lead_df = with_running_max(
        df,
        keys,
        reverse_order,
        F.struct(*reverse_order, F.struct(*columns).alias("row")),
        "next",
    )
    return lead_df.withColumn("next", F.col("next.row"))
