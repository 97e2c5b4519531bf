"""Jobs that replicate a keyed table's changes to the serving store used by dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name, anti_join
from tillhouse.sinks.jdbc import jdbc_upsert
from tillhouse.sinks.topics import upsert_sink
from tillhouse.sinks.upserts import UpsertTable
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun


def serve_to_database_job(
    run: StreamRun,
    table: str,
    url: str,
    target: str,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Replicate a fact, summary or audit table to the `target` table of a relational database."""
    source = UpsertTable.open(run.spark, table)

    def write_batch(batch: MicroBatch) -> None:
        jdbc_upsert(
            _lookup_serving_entries(batch, source),
            url,
            target,
            source.layout.key,
            connections,
            properties,
        )

    run.consume(run.entries(source).select(*source.layout.key), url, write_batch)


def serve_to_topic_job(run: StreamRun, table: str, output: str) -> None:
    """Publish the changes to a fact, summary or audit table as keyed JSON messages for a downstream store to ingest."""
    source = UpsertTable.open(run.spark, table)

    def write_batch(batch: MicroBatch) -> None:
        upsert_sink(
            _lookup_serving_entries(batch, source), source.layout.key, output, batch.id
        )

    run.consume(run.entries(source).select(*source.layout.key), output, write_batch)


def _lookup_serving_entries(batch: MicroBatch, table: UpsertTable) -> DataFrame:
    """Return the table's current row for each key in the batch, or a tombstone if there is none.

    Looking up current rows instead of forwarding changelog entries ensures a late, stale version is never published.
    """
    keys = batch.stage(batch.rows.distinct())
    current_df = batch.stage(table.read(keys))
    deleted_keys = anti_join(keys, current_df.select(*keys.columns))
    return union_by_name(
        current_df.withColumn("is_tombstone", F.lit(False)),
        deleted_keys.withColumn("is_tombstone", F.lit(True)),
    )
