"""Jobs that ingest raw CDC events and log lines into topics, then clean and archive those topics."""

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import SECOND_MS
from tillhouse.functions.values import digest
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.keyed import earliest
from tillhouse.plans.changelog import build_snapshot_messages
from tillhouse.plans.logs import build_archive_lines
from tillhouse.plans.money import MONEY_FIELDS_SCHEMA, decode_money
from tillhouse.sinks.archive import ARCHIVE_FILE_BYTES, day_partitioned_sink
from tillhouse.sinks.commits import INITIAL_LOAD
from tillhouse.sinks.topics import create_topic, topic_sink
from tillhouse.sources.changes import read_changes, read_envelopes
from tillhouse.sources.files import log_file_ingest, number_lines
from tillhouse.sources.messages import parse_or_quarantine
from tillhouse.sources.tables import read_source_table
from tillhouse.storage import Location
from tillhouse.streaming.history import deduplicate_across_batches
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import HighWaterMark

START_MODES = ("initial", "latest")


def cdc_ingest_job(
    run: StreamRun,
    changes: str,
    output: str,
    tables: Mapping[str, str] | None = None,
    snapshot_ms: int | None = None,
    start_mode: str = "initial",
) -> None:
    """Ingest a snapshot of the source tables, followed by all live changes, into a single changelog.

    `tables` maps each source table name to its Parquet export or JDBC URL. Start mode 'initial' first writes
    a one-time snapshot with timestamp `snapshot_ms` (default: now); 'latest' ingests only the live changes.
    Each file is sorted by table so that downstream jobs can skip the tables they do not need.
    """
    if start_mode not in START_MODES:
        raise ValueError(f"the start mode is one of {START_MODES}, not {start_mode!r}")
    run.claim(output)
    start_marker = Location(run.spark, run.checkpoint) / "_started"
    if not start_marker.exists():
        if start_mode == "initial" and tables:
            timestamp_ms = (
                int(time.time() * SECOND_MS) if snapshot_ms is None else snapshot_ms
            )
            snapshot_dfs = (
                build_snapshot_messages(
                    read_source_table(run.spark, location, name), name, timestamp_ms
                )
                for name, location in tables.items()
            )
            topic_sink(union_by_name(*snapshot_dfs), output, INITIAL_LOAD)
        start_marker.write_text(start_mode)

    changes_df = read_envelopes(run.messages(changes)).selectExpr(
        "seq", "key", "source_table AS subject", "payload"
    )
    run.consume(
        changes_df,
        output,
        lambda batch: topic_sink(
            batch.rows.sortWithinPartitions("subject"), output, batch.id
        ),
    )


def log_file_shipping_job(run: StreamRun, input_dir: str, output: str) -> None:
    """Publish the lines of each new file in `input_dir` to the raw log topic exactly once.

    Messages are keyed by device ID, which spreads a file across partitions while preserving per-device order.
    The subject is the file name. Lines that are not a single JSON object are skipped.
    """

    def process_batch(batch: MicroBatch) -> None:
        lines_df = batch.stage(
            batch.rows.withColumn("line_id", F.monotonically_increasing_id())
        )
        last_seq = HighWaterMark(batch, "last_seq")
        published_count = last_seq.before or 0
        messages_df = number_lines(
            lines_df, first=published_count + 1
        ).withColumnRenamed("file_name", "subject")
        topic_sink(messages_df, output, batch.id)
        last_seq.raise_to(published_count + lines_df.count())

    valid_df, _ = parse_or_quarantine(
        log_file_ingest(run.spark, input_dir, run.max_bytes),
        "common struct<mid string>",
    )
    run.consume(
        valid_df.withColumn("key", F.col("body.common.mid")).drop("body"),
        output,
        process_batch,
    )


def topic_replay_job(
    run: StreamRun, source: str, output: str, start_seq: int | None = None
) -> None:
    """Replay a topic into `output` from the earliest message or from `start_seq`, skipping tombstones."""
    messages_df = run.messages(source).filter(F.col("payload").isNotNull())
    if start_seq is not None:
        messages_df = messages_df.filter(F.col("seq") >= start_seq)
    run.consume(
        messages_df, output, lambda batch: topic_sink(batch.rows, output, batch.id)
    )


def redelivery_dedup_job(run: StreamRun, changes: str, output: str) -> None:
    """Deduplicate change events, no matter how late they are redelivered."""
    # Duplicates share an event time, so putting it first in the key limits the lookup to the batch's time range.
    key_columns = ["ts_ms", "content"]

    def parse_messages(messages_df: DataFrame) -> DataFrame:
        changes_df = read_envelopes(messages_df).selectExpr(
            "seq", "key", "source_table AS subject", "payload", "ts_ms"
        )
        return changes_df.withColumn("content", digest("payload"))

    def process_batch(batch: MicroBatch) -> None:
        topic_sink(
            deduplicate_across_batches(
                batch, "seen", earliest(batch.rows, key_columns), key_columns
            ),
            output,
            batch.id,
        )

    run.consume_in_order(changes, parse_messages, output, process_batch)


def change_money_decoding_job(run: StreamRun, changes: str, output: str) -> None:
    """Republish changes with monetary fields decoded to decimals, for sources that send doubles or base64 bytes.

    Fact jobs should read from `output`. In a file-based topic, `money` also lists those fields and their encodings.
    """
    create_topic(run.spark, output, MONEY_FIELDS_SCHEMA)
    decoded_df = decode_money(read_changes(run.messages(changes), kept=["key"]))
    messages_df = decoded_df.selectExpr(
        "seq", "key", "source_table AS subject", "payload", "money"
    )
    run.consume(
        messages_df,
        output,
        lambda batch: topic_sink(batch.rows, output, batch.id, typed_columns=["money"]),
    )


def log_day_archive_job(
    run: StreamRun, log: str, output: str, file_bytes: int = ARCHIVE_FILE_BYTES
) -> None:
    """Archive raw log lines as text, partitioned by event date. Lines without a timestamp go to an error directory."""

    def process_batch(batch: MicroBatch) -> None:
        day_partitioned_sink(batch.stage(batch.rows), output, batch.id, file_bytes)

    run.consume(build_archive_lines(run.messages(log)), output, process_batch)
