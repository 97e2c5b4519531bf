"""Stream-stream joins where matching rows may arrive in either order and with unbounded delay.

Spark's built-in stream-stream joins can neither update an emitted row nor split a hot key. Instead, each job
stores its parsed rows indexed by their lookup keys, and each micro-batch recomputes the join only for rows
affected by its new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.functions.values import digest
from tillhouse.operators.joins import union_by_name, semi_join, anti_join
from tillhouse.sinks.appends import AppendTable
from tillhouse.streaming.micro_batch import MicroBatch, Plan


class History(NamedTuple):
    """This micro-batch's `new` rows, plus a `past` lookup of earlier rows by the first column of a key DataFrame."""

    new: DataFrame
    past: Plan

    def map(self, transform: Plan) -> History:
        """Apply a row-wise transform to both new and past rows, e.g. to extract one side of a join."""
        return History(
            transform(self.new), lambda keys_df: transform(self.past(keys_df))
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return all new and past rows that match a non-null key in `keys_df`."""
        keys_df = keys_df.dropna()
        return semi_join(union_by_name(self.new, self.past(keys_df)), keys_df)


def append_history(
    batch: MicroBatch,
    name: str,
    df: DataFrame,
    is_staged: bool = False,
    **index_keys: Column,
) -> History:
    """Append `df` to the history table `name`, writing one copy of each row per non-null index key.

    Each of `index_keys` is named after the column used for lookups. Rows whose index keys are all null are dropped.
    New rows are read back from the table unless `is_staged`, in which case `df` is reused and the write is async.
    """
    index_entries = F.array(
        *(
            F.struct(
                *alias_columns(filing=F.lit(key_name), filed_key=key.cast("string"))
            )
            for key_name, key in index_keys.items()
        )
    )
    exploded_entries = F.posexplode(
        F.filter(index_entries, lambda entry: entry["filed_key"].isNotNull())
    ).alias("copy", "place")
    indexed_df = df.select("*", exploded_entries).select(*df.columns, "copy", "place.*")
    table = AppendTable(batch.state_folder / name, indexed_df.schema, ["filed_key"])

    def lookup_history(keys_df: DataFrame) -> DataFrame:
        lookup_keys_df = keys_df.select(
            F.col(keys_df.columns[0]).cast("string").alias("filed_key")
        )
        return (
            table.read(lookup_keys_df, before=batch.id)
            .filter(F.col("filing") == keys_df.columns[0])
            .select(*df.columns)
        )

    if is_staged:
        batch.meanwhile(lambda: table.append(indexed_df, batch.id))
        return History(df, lookup_history)
    table.append(indexed_df, batch.id)
    return History(
        table.read_commit(batch.id).filter(F.col("copy") == 0).select(*df.columns),
        lookup_history,
    )


def find_rows_to_rejoin(
    batch: MicroBatch, left: History, *right_sides: tuple[History, Sequence[str]]
) -> list[DataFrame]:
    """Find the rows to rejoin: every version of each `id` that has a new version or a new right-side match.

    Each right side is a (history, join keys) pair. Returns the affected left rows, then each right side's matches.
    """
    if batch.is_first:
        return [left.new, *(right.new for right, _ in right_sides)]
    affected_dfs = (
        right.new if "id" in join_keys else left.matching(right.new.select(*join_keys))
        for right, join_keys in right_sides
    )
    affected_ids_df = batch.stage(
        union_by_name(*(df.select("id") for df in (left.new, *affected_dfs))).distinct()
    )
    left_df = batch.stage(left.matching(affected_ids_df))
    return [
        left_df,
        *(
            right.matching(left_df.select(*join_keys))
            for right, join_keys in right_sides
        ),
    ]


def deduplicate_across_batches(
    batch: MicroBatch, name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Drop rows whose key was in an earlier batch. `df` must be unique by key; state table `name` stores only keys."""
    df = batch.stage(df)
    keys_df = df.select(*key_columns)
    seen_keys = AppendTable(batch.state_folder / name, keys_df.schema, key_columns)
    seen_keys.append(keys_df, batch.id)
    return (
        df
        if batch.is_first
        else anti_join(df, seen_keys.read(keys_df, before=batch.id))
    )


def drop_producer_retries(batch: MicroBatch) -> DataFrame:
    """Return the batch's rows without the duplicates caused by producer retries.

    A retry has the same `seq` and content. A message redelivered by its source has a new `seq` and is kept.
    """
    key_columns = ["seq", "content_digest"]
    content_digest = digest(F.to_json(F.struct(*batch.rows.drop("arrived_at").columns)))
    deduplicated_df = batch.rows.withColumn(
        "content_digest", content_digest
    ).dropDuplicates(key_columns)
    return deduplicate_across_batches(
        batch, "received", deduplicated_df, key_columns
    ).select(*batch.rows.columns)
