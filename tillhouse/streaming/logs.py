"""Jobs that clean and split the raw behaviour log.

Each record is appended once and corrected using only the state available when it arrives. A backlog is
therefore processed in arrival order, regardless of file order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.plans import logs
from tillhouse.plans.log_streams import (
    QUARANTINE_STREAM,
    STREAMS,
    to_topic_messages,
    split_log,
)
from tillhouse.sinks.appends import AppendTable
from tillhouse.sinks.commits import conform_to_schema
from tillhouse.sinks.topics import create_topic, routed_sink, routed_topic
from tillhouse.sources.logs import (
    TYPED_VIEW_SCHEMA,
    FULL_RECORD_SCHEMA,
    FULL_VIEW_SCHEMA,
    visitor_claims,
)
from tillhouse.storage import Location
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import StateTable, keep_earliest

REPAIR_SCHEMA = (
    "seq bigint, mid string, ts bigint, claimed string, first_day string, is_new string"
)


def log_split_job(
    run: StreamRun, log: str, output: str, topics: Sequence[str] = STREAMS
) -> None:
    """Split the raw log into the JSON topics err, start, page, display and action, correcting new-visitor flags.

    Malformed lines are quarantined unchanged in the dirty topic. `topics` selects which of the six to write.
    Batches are neither cached nor staged: a lightweight pass finds the invalid flags, and a second does the split.
    """
    if not topics or not set(topics) <= set(STREAMS):
        raise ValueError(f"choose one or more of the topics {', '.join(STREAMS)}")
    streams = [name for name in STREAMS if name in topics]
    for name in streams:
        create_topic(
            run.spark,
            routed_topic(output, name),
            TYPED_VIEW_SCHEMA if name == "page" else None,
        )

    schema = (
        FULL_VIEW_SCHEMA
        if set(topics) <= {QUARANTINE_STREAM, "page"}
        else FULL_RECORD_SCHEMA
    )

    def process_batch(batch: MicroBatch) -> None:
        reported_flags_df = batch.stage(visitor_claims(batch.rows))
        invalid_flags_df = batch.stage(
            logs.find_invalid_is_new(
                reported_flags_df, _first_seen_days(batch, reported_flags_df)
            )
        )
        lines_df = logs.parse_and_repair_lines(batch.rows, invalid_flags_df, schema)
        routed_sink(
            to_topic_messages(split_log(lines_df, streams)),
            output,
            batch.id,
            typed_columns=["view"],
        )

    run.consume_in_order(
        log, lambda df: df.select("seq", "payload"), output, process_batch
    )


def new_visitor_repair_job(run: StreamRun, log: str, output: str) -> AppendTable:
    """Write the reported and corrected new-visitor flags for every log record."""
    table = AppendTable(
        Location(run.spark, output), StructType.fromDDL(REPAIR_SCHEMA), sort_by=["seq"]
    )

    def process_batch(batch: MicroBatch) -> None:
        records_df = batch.stage(batch.rows)
        table.append(
            conform_to_schema(
                logs.validate_is_new(records_df, _first_seen_days(batch, records_df)),
                table.schema,
            ),
            batch.id,
        )

    run.consume_in_order(log, visitor_claims, output, process_batch)
    return table


def _first_seen_days(batch: MicroBatch, records_df: DataFrame) -> DataFrame:
    """Update and return the first-seen date of each device in the batch. Device state never expires."""
    return keep_earliest(
        batch, StateTable("devices", ("mid",)), logs.get_device_first_days(records_df)
    ).after
