"""Audit log and compaction jobs over the full CDC stream."""

from pyspark.sql import functions as F

from tillhouse.operators.keyed import latest
from tillhouse.plans.changelog import cdc_audit_log, get_latest_changes
from tillhouse.sinks.topics import topic_sink
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.changes import read_changes
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import merge

AUDIT_LOG = TableSpec(
    "id string, op string, db_name string, log_before string, log_after string, t_name string, ts string, seq bigint",
    key=("id", "t_name"),
    version=("seq",),
    helpers=("seq",),
)

CURRENT_ROWS = TableSpec(
    "source_table string, row_key string, op string, ts_ms bigint, image string, seq bigint",
    key=("row_key", "source_table"),
    served="op != 'd'",
    helpers=("seq",),
)


def change_audit_log_job(run: StreamRun, changes: str, output: str) -> UpsertTable:
    """Upsert one audit row per change, including its before and after images."""
    table = UpsertTable(run.spark, output, AUDIT_LOG)
    audit_df = cdc_audit_log(read_changes(run.messages(changes)))
    run.consume(audit_df, output, lambda batch: table.upsert(batch.rows, batch.id))
    return table


def changelog_compaction_job(
    run: StreamRun, changes: str, output: str, changelog: str
) -> UpsertTable:
    """Maintain the current rows of every source table, with each row's fields as JSON in `image`.

    Each row change is published to the `changelog` topic as a keyed message, with a tombstone for a delete.
    Changes that arrive after a newer one are not published, so consumers can apply last-write-wins.
    """
    table = UpsertTable(run.spark, output, CURRENT_ROWS)
    run.claim(changelog)

    def compact_batch(batch: MicroBatch) -> None:
        updates_df = get_latest_changes(read_changes(batch.rows)).withColumn(
            "image", F.to_json("image")
        )
        merge(batch, table, updates_df, lambda df: latest(df, CURRENT_ROWS.key))
        messages = table.committed(batch.id).select(
            "seq",
            F.to_json(F.struct("source_table", "row_key")).alias("key"),
            F.col("source_table").alias("subject"),
            F.when(F.col("op") != "d", F.col("image")).alias("payload"),
        )
        topic_sink(messages, changelog, batch.id)

    run.consume(run.messages(changes), output, compact_batch)
    return table
