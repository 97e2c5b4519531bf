"""Parquet tables partitioned by hash bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.buckets import bucket_name
from tillhouse.sinks.snapshots import replace_table


def write_bucketed(
    df: DataFrame, path: str, key: str, buckets: int = 128, hot_keys: Sequence[str] = ()
) -> DataFrame:
    """Write `df` partitioned by the `bucket_name` of `key` and return the stored table.

    Rebalancing produces one file for a small bucket and splits a skewed bucket across multiple tasks.
    """
    bucketed = df.withColumn("bucket", bucket_name(F.col(key), buckets, hot_keys))
    return replace_table(
        bucketed.hint("rebalance", "bucket"), path, partition_by=["bucket"]
    )
