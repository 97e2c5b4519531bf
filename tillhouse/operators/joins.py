"""Equi-join helpers. None forces a broadcast of either input: Spark decides that based on size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the number of salted keys to bound their broadcast. Any key beyond the cap holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 32


def lookup(
    df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    default: Mapping[str, object] | None = None,
) -> DataFrame:
    """Join `df` to a dimension table that has at most one row per join key.

    An 'inner' join drops unmatched rows, while 'left' keeps them with nulls or the `default` values.
    """
    # Spark's skew join optimisation applies only when both sides come directly from a shuffle.
    # The no-op coalesce stops it from reusing the partitioning of a dimension already grouped by the join key.
    dimension_df = dimension_df.withColumns({key: F.coalesce(key, key) for key in keys})
    if not default:
        return df.join(dimension_df, list(keys), how)
    joined_df = df.join(
        dimension_df.withColumn("is_found", F.lit(True)), list(keys), how
    )
    filled_cols = {
        name: F.when(F.col("is_found"), F.col(name)).otherwise(value)
        for name, value in default.items()
    }
    return joined_df.withColumns(filled_cols).drop("is_found")


def salted_join(
    df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    salt_by: str,
    how: str = "left",
    strategy: str | None = None,
) -> DataFrame:
    """Join `df` to a dimension table with one row per key, salting hot keys to distribute them across tasks.

    `key_counts` has the key columns followed by each key's row count in `df`. It may omit rare keys and
    affects only load balancing. The salt is derived from a hash of the `salt_by` column. `strategy` is a
    join hint for `dimension_df`; without one, Spark chooses based on size.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = key_counts.toDF(*keys, "row_ct").filter(
        F.col("row_ct") >= 2 * _ROWS_PER_SALT
    )
    hot_keys = key_counts.orderBy(F.desc("row_ct"), *keys).limit(MAX_HOT_KEYS)
    hot_salt_ct = F.least(
        F.floor(F.col("row_ct") / _ROWS_PER_SALT), F.lit(4 * shuffle_partitions)
    )
    salt_counts = F.broadcast(hot_keys.select(*keys, hot_salt_ct.alias("salt_ct")))
    salt_ct = F.coalesce("salt_ct", F.lit(1))
    salted_df = df.join(salt_counts, list(keys), "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), salt_ct)
    )
    replicated_df = dimension_df.join(salt_counts, list(keys), "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_ct - 1))
    )
    replicated_df = replicated_df.hint(strategy) if strategy else replicated_df
    return (
        salted_df.drop("salt_ct")
        .join(replicated_df.drop("salt_ct"), [*keys, "salt"], how)
        .drop("salt")
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    distinct_keys = keys_df.distinct().toDF(
        *(f"wanted_{name}" for name in keys_df.columns)
    )
    join_condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(f"wanted_{name}")) for name in keys_df.columns),
    )
    return df.join(distinct_keys, join_condition, how)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on all its columns, using null-safe equality."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no null-safe match in `keys_df` (the complement of `semi_join`)."""
    return _filter_by_keys(df, keys_df, "left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
