"""Incremental maintenance of keyed tables from micro-batches.

Each step reads only the rows affected by the batch, writes only those that changed, and returns
their before and after images. The next step adds the new contribution of those rows and retracts
the old one, so a chain of steps produces the same result as running the same plans in batch mode.

For example, when a late page view precedes the one already counted as a device's first of the day:

    first_views = keep_earliest(batch, state, get_first_daily_views(views))  # before: old first, after: new first
    accumulate(batch, table, first_views.map(count_by_window))               # -1 in the old window, +1 in the new
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.key_ranges import (
    split_by_condition,
    partition_ranges,
    time_key,
    time_range,
)
from tillhouse.operators.keyed import earliest
from tillhouse.sinks.appends import AppendTable
from tillhouse.sinks.commits import conform_to_schema
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.streaming.micro_batch import MicroBatch, Plan


class StateTable(NamedTuple):
    """A keyed table private to a job. It is stored with the checkpoint and infers its schema from its rows."""

    name: str
    key: tuple[str, ...]

    def table(self, batch: MicroBatch, rows: DataFrame) -> UpsertTable:
        folder = batch.state_folder / self.name
        return UpsertTable(
            folder.spark,
            folder.path,
            TableSpec(rows.schema.toNullable().toDDL(), self.key),
        )


class HighWaterMark:
    """A running maximum, such as the latest event time seen. `before` holds its value as of the previous batch."""

    def __init__(self, batch: MicroBatch, name: str):
        folder = batch.state_folder / name
        previous_file = folder / str(batch.id - 1)
        self.before = int(previous_file.read_text()) if previous_file.exists() else None
        self._mark = folder / str(batch.id)

    def raise_to(self, value: int | None) -> int | None:
        """Update the high-water mark with this batch's value and return the maximum so far."""
        max_value = max(
            (number for number in (self.before, value) if number is not None),
            default=None,
        )
        if max_value is not None and not self._mark.exists():
            self._mark.write_text(str(max_value))
        return max_value


class Timers:
    """Keys indexed by timestamp, so later batches can find the keys that are due without scanning their state."""

    def __init__(self, batch: MicroBatch, name: str, key: str):
        schema = StructType.fromDDL(f"filed_at string, {key} string")
        self._table = AppendTable(batch.state_folder / name, schema, ["filed_at"])
        self._commit_id, self._key = batch.id, key

    def set(self, rows: DataFrame, timestamp_ms: Column) -> None:
        """Register a timer at `timestamp_ms` for each row's key. Call at most once per batch."""
        self._table.append(
            rows.withColumn("filed_at", time_key(timestamp_ms)), self._commit_id
        )

    def between(self, first_ms: int, last_ms: int) -> DataFrame:
        """Return the keys for which earlier batches set a timer between `first_ms` and `last_ms`, inclusive."""
        time_filter = time_range("filed_at", first_ms, last_ms)
        timers = self._table.scan(
            self._table.folders(time_filter.partitions, before=self._commit_id)
        )
        return timers.filter(time_filter.condition).select(self._key)


class Revision(NamedTuple):
    """Before and after images of the rows affected by a micro-batch. `before` is None if there is no prior state."""

    before: DataFrame | None
    after: DataFrame

    @classmethod
    def adding(cls, rows: DataFrame) -> Revision:
        """Create an insert-only revision."""
        return cls(None, rows)

    def map(self, plan: Plan) -> Revision:
        """Apply `plan` to both the before and after images."""
        return Revision(
            None if self.before is None else plan(self.before), plan(self.after)
        )

    def either(self) -> DataFrame:
        """Return the union of the before and after images."""
        return (
            self.after
            if self.before is None
            else union_by_name(self.before, self.after)
        )


def apply_revision(batch: MicroBatch, table: UpsertTable, revision: Revision) -> None:
    """Upsert new and changed rows, and delete those that the revision removed."""
    table.upsert(
        (
            revision.after
            if revision.before is None
            else _changed_entries(table, revision)
        ),
        batch.id,
    )


def _changed_entries(table: UpsertTable, revision: Revision) -> DataFrame:
    key = table.layout.key
    row_struct = F.struct(*table.schema.names)
    before, after = revision.map(lambda rows: conform_to_schema(rows, table.schema))
    entries = (
        union_by_name(
            before.select(*key, row_struct.alias("old")),
            after.select(*key, row_struct.alias("new")),
        )
        .groupBy(*key)
        .agg(
            F.first("old", ignorenulls=True).alias("old"),
            F.first("new", ignorenulls=True).alias("new"),
        )
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            F.coalesce("new", "old").alias("row"),
            F.col("new").isNull().alias("is_tombstone"),
        )
    )
    return entries.select("row.*", "is_tombstone")


def replace(
    batch: MicroBatch, table: UpsertTable, keys: DataFrame, rows: DataFrame
) -> None:
    """Replace all stored rows for `keys` with `rows`."""
    before = (
        batch.stage(table.rows(keys, before=batch.id))
        if table.has_commits(before=batch.id)
        else None
    )
    apply_revision(batch, table, Revision(before, rows))


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def merge(
    batch: MicroBatch,
    table: UpsertTable | StateTable,
    rows: DataFrame,
    combine: Plan,
    by: Sequence[str] | None = None,
    describe: Plan = _identity,
) -> Revision:
    """Merge `rows`, which must already be reduced by `combine`, into a table.

    `combine` receives the union of `rows` and the stored rows that match them on the key columns `by`.
    `by` defaults to the full key; pass an empty sequence to fully recompute a small table. `describe` then
    adds the table's remaining columns, such as names from a dimension. Rows outside the key range of the
    matched stored rows (most of a backlog) need no combining or diffing, so they skip both shuffles.
    """
    if isinstance(table, StateTable):
        table = table.table(batch, rows)
    if not table.has_commits(before=batch.id):
        table.upsert(describe(rows), batch.id)
        return Revision.adding(table.rows(before=batch.id + 1))

    by = table.layout.key if by is None else by
    rows = batch.stage(rows)
    stored_df = batch.stage(
        table.rows(rows.select(*by) if by else None, before=batch.id)
    )
    in_stored_range = (
        partition_ranges(stored_df.select(*by)).condition if by else F.lit(True)
    )
    overlapping_df, new_df = split_by_condition(rows, in_stored_range)
    merged_df, inserts_df = (
        conform_to_schema(describe(df), table.schema)
        for df in (combine(union_by_name(stored_df, overlapping_df)), new_df)
    )
    changes_df = _changed_entries(table, Revision(stored_df, merged_df))
    table.upsert(
        union_by_name(changes_df, inserts_df.withColumn("is_tombstone", F.lit(False))),
        batch.id,
    )
    return Revision(stored_df, union_by_name(merged_df, inserts_df))


def merge_in_store(
    batch: MicroBatch,
    state: StateTable,
    rows: DataFrame,
    combine: Plan,
    one_per_key: bool = False,
) -> Revision:
    """Merge `rows` into per-device or per-user state. Like `merge`, but backed by Spark's state store.

    A key may have several rows. Set `one_per_key` if `combine` returns only one row per key.
    """
    rows = batch.stage(rows)
    store = batch.store(state.name, rows.schema, state.key)
    revision = Revision.adding(rows)
    if not batch.is_first:
        stored_df = store.get(rows.select(*state.key), batch.id)
        revision = Revision(
            stored_df,
            batch.stage(
                conform_to_schema(combine(union_by_name(stored_df, rows)), rows.schema)
            ),
        )
    batch.meanwhile(lambda: store.put(revision.after, batch.id, one_per_key))
    return revision


def keep_earliest(
    batch: MicroBatch, state: StateTable, earliest_df: DataFrame
) -> Revision:
    """Track the earliest row per key in arrival order. `earliest_df` holds the earliest rows within this batch."""
    return merge_in_store(
        batch,
        state,
        earliest_df,
        lambda rows: earliest(rows, state.key),
        one_per_key=True,
    )


def accumulate(
    batch: MicroBatch,
    table: UpsertTable | StateTable,
    totals: Revision,
    by: Sequence[str] | None = None,
    describe: Plan = _identity,
) -> Revision:
    """Add `totals.after` to a table of sums, and subtract `totals.before`. Each must have one row per key.

    Every non-key column is a measure, and a row whose measures all return to zero is deleted.
    See `merge` for `by` and `describe`.
    """
    key = table.key if isinstance(table, StateTable) else table.layout.key
    measures = {
        column.name: column.dataType
        for column in totals.after.schema
        if column.name not in key
    }

    def sum_measures(rows: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in measures.items()
        )
        return (
            rows.groupBy(*key)
            .agg(*sums)
            .filter(" OR ".join(f"{name} != 0" for name in measures))
        )

    deltas = totals.after
    if totals.before is not None:
        retractions = totals.before.withColumns(
            {name: -F.col(name) for name in measures}
        )
        deltas = sum_measures(union_by_name(deltas, retractions))
    return merge(batch, table, deltas, sum_measures, by, describe)
