"""Deterministic bucket names for partitioning a table by key."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_HOT_BUCKET = 9001


def bucket_name(
    key: Column, bucket_ct: int = 128, hot_keys: Sequence[str] = ()
) -> Column:
    """Return a four-digit bucket name: the last three hex digits of the key's MD5, modulo `bucket_ct`.

    To limit skew, a key whose lowercase form is in `hot_keys` gets a dedicated bucket instead,
    numbered from 9001 in list order. Returns null for a null key.
    """
    if bucket_ct < 1:
        raise ValueError("the bucket count must be positive")
    hash_bucket = F.conv(F.substring(F.md5(key), -3, 3), 16, 10).cast("int") % bucket_ct
    hot_key_position = F.array_position(
        F.lit(list(hot_keys)).cast("array<string>"), F.lower(key)
    )
    hot_bucket = (hot_key_position + (FIRST_HOT_BUCKET - 1)).cast("string")
    return F.when(hot_key_position > 0, hot_bucket).otherwise(
        F.lpad(hash_bucket.cast("string"), 4, "0")
    )
