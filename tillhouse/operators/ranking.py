"""Top-N and ranking operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage import stage


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position`.

    Spark pushes the row-number filter down as a per-task limit before the shuffle, so a large
    group shuffles at most `limit` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number `rank` within groups of any size. Empty `keys` means one group.

    Rows are range-partitioned evenly and numbered within each range. When a group spans several
    ranges, its row count in earlier ranges is added as an offset.
    """
    partitioned_df = stage(
        df.repartitionByRange(*keys, *order).withColumn(
            "range_id", F.spark_partition_id()
        )
    )
    range_counts = partitioned_df.groupBy("range_id", *keys).count()
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("range_id")) - F.col(
        "count"
    )
    group_key = F.struct(F.lit(0).alias("everything"), *keys)
    # Only a range's first group can start in an earlier range, so the broadcast has at most one row per range.
    offsets = range_counts.select(
        "range_id", group_key.alias("continued"), offset.alias("offset")
    ).filter(F.col("offset") > 0)
    local_rank = F.row_number().over(
        Window.partitionBy("range_id", *keys).orderBy(*order)
    )
    rank = local_rank + F.when(
        F.col("continued") == group_key, F.col("offset")
    ).otherwise(0)
    return partitioned_df.join(F.broadcast(offsets), "range_id", "left").select(
        *df.columns, rank.alias("rank")
    )
