"""Table-agnostic CDC transformations: snapshots, current rows and the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.functions.values import map_with_lookup
from tillhouse.operators.keyed import latest
from tillhouse.sources.changes import row_key

OPERATION_NAMES = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}


def build_snapshot_messages(
    df: DataFrame, source_table: str, snapshot_ms: int
) -> DataFrame:
    """Wrap each source row in a CDC envelope with op 'r'. `seq` is null because the rows do not come from a stream."""
    envelope = alias_columns(
        op=F.lit("r"),
        after=F.struct(
            *(F.col(name).cast("string").alias(name) for name in df.columns)
        ),
        source=F.struct(
            *alias_columns(table=F.lit(source_table), snapshot=F.lit("true"))
        ),
        ts_ms=F.lit(snapshot_ms),
    )
    return df.select(
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(source_table).alias("subject"),
        F.to_json(F.struct(*envelope)).alias("payload"),
    )


def get_keyed_changes(changes: DataFrame) -> DataFrame:
    """Add `row_key` and drop changes where it is null."""
    return changes.withColumn("row_key", row_key()).filter(F.col("row_key").isNotNull())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each source row.

    Deletes are kept as tombstones so that a late-arriving older change cannot restore a deleted row.
    """
    keyed = get_keyed_changes(changes).select(
        "source_table", "row_key", "op", "ts_ms", "seq", "image"
    )
    return latest(keyed, ["source_table", "row_key"])


def get_current_rows(changes: DataFrame) -> DataFrame:
    """Return the current rows of the source tables after applying all changes."""
    return get_latest_changes(changes).filter(F.col("op") != "d")


def cdc_audit_log(changes: DataFrame) -> DataFrame:
    """Flatten changes into audit rows with JSON before and after images. `id` combines the row key and event time."""
    return get_keyed_changes(changes).select(
        F.concat_ws("_", "row_key", "ts_ms").alias("id"),
        map_with_lookup(F.col("op"), OPERATION_NAMES).alias("op"),
        F.col("source.db").alias("db_name"),
        F.to_json("before").alias("log_before"),
        F.to_json("after").alias("log_after"),
        F.col("source_table").alias("t_name"),
        F.col("ts_ms").cast("string").alias("ts"),
        "seq",
    )
