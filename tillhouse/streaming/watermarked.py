"""Watermarked jobs that trade completeness for speed.

State is evicted once the watermark passes it, and output rows are never updated. As a result, a message more than
`delay` behind the latest one may be dropped. An audit ledger stored with the output records each message's outcome:

admitted: the message was added to the job's state.
late: the message arrived behind the watermark.
future: its event time is more than `max_lead` after its arrival. Admitting it would make subsequent messages late.

The ledger retains the payloads of late and future messages so that they can be replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.measures import alias_columns
from tillhouse.functions.times import MINUTE_MS
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.windows import WINDOW_COLUMNS, with_event_time
from tillhouse.plans import comments, traffic
from tillhouse.sinks.appends import AppendTable
from tillhouse.sinks.topics import topic_sink
from tillhouse.sources.changes import read_changes
from tillhouse.sources.dimensions import Dimensions, read_dimension
from tillhouse.sources.logs import read_pruned_page_views
from tillhouse.sources.topics import kafka_topic
from tillhouse.storage import Location
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import (
    Handler,
    StreamRun,
    demultiplex_stream,
    multiplex_streams,
)

CLOSED_PAGE_WINDOW_SCHEMA = (
    f"{WINDOW_COLUMNS}, page_id string, pv_ct bigint, device_ct bigint"
)

# A message is late if the watermark has reached `due_ms`, which is its event time or the end of its window.
LEDGER_SCHEMA = "seq bigint, due_ms bigint, fate string, payload string"


def closed_page_windows_job(
    run: StreamRun,
    log: str,
    output: str,
    size: str = "10 seconds",
    delay: str = "3 seconds",
    max_lead: str = "1 minute",
) -> AppendTable:
    """Append the view and device counts for each window and page once, when the watermark closes the window.

    Reads the raw log or the page topic. Use `read_view_outcomes` to check the outcome of each view.
    """
    table = _closed_windows_table(run.spark, output)
    views = read_pruned_page_views(run.messages(log), ["page_id"], "arrived_at")
    is_future = _is_future("ts", max_lead)
    counts = traffic.aggregate_page_windows(views.filter(~is_future), size, delay)
    windowed = with_event_time(views, "ts").withColumn(
        "window", F.window("event_time", size)
    )
    arrivals = windowed.select(
        "seq",
        "payload",
        *alias_columns(due_ms=F.unix_millis("window.end"), is_future=is_future),
    )
    _consume_with_ledger(
        run, counts, arrivals, output, lambda batch: table.append(batch.rows, batch.id)
    )
    return table


def prompt_comment_orders_job(
    run: StreamRun,
    changes: str,
    dimensions: Dimensions,
    output: str,
    within_ms: int = MINUTE_MS,
    delay: str = "3 seconds",
    max_lead: str = "1 minute",
) -> None:
    """Interval-join comments to changes of their orders and append the matches to a topic, dropping late events.

    The messages have the same format as those of the comment-order-wide job, so moderation can consume either.
    """
    events = read_changes(
        run.messages(changes), comments.WIDE_TABLES, kept=["arrived_at"]
    )
    is_future = _is_future("ts_ms", max_lead)
    valid_df = events.filter(~is_future)
    joined_df = comments.join_comments_to_orders(
        comments.comment_events(valid_df),
        comments.order_events(valid_df),
        within_ms,
        delay,
    )

    def write_batch(batch: MicroBatch) -> None:
        dictionary = read_dimension(run.spark, dimensions, "dim_base_dic")
        topic_sink(
            comments.build_wide_messages(batch.rows, dictionary), output, batch.id
        )

    arrivals = events.select(
        "seq", "payload", *alias_columns(due_ms=F.col("ts_ms"), is_future=is_future)
    )
    _consume_with_ledger(run, joined_df, arrivals, output, write_batch)


def ledger_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the ledger of the watermarked job that writes to `output`. Its `fate` column is each message's outcome."""
    return AppendTable(
        Location(spark, output) / "_ledger",
        StructType.fromDDL(LEDGER_SCHEMA),
        sort_by=["seq"],
    )


def read_view_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the ledger of the closed page windows job, labelling each admitted view as 'counted' or still 'open'."""
    closed_until = (
        _closed_windows_table(spark, output)
        .read()
        .agg(F.unix_millis(F.max("edt").cast("timestamp")))
        .scalar()
    )
    entries = ledger_table(spark, output).read()
    is_admitted = F.col("fate") == "admitted"
    outcome = F.when(F.col("due_ms") <= closed_until, "counted").otherwise("open")
    return union_by_name(
        entries.filter(is_admitted).withColumn("fate", outcome),
        entries.filter(~is_admitted),
    )


def _closed_windows_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(
        Location(spark, output),
        StructType.fromDDL(CLOSED_PAGE_WINDOW_SCHEMA),
        sort_by=["stt"],
    )


def _is_future(millis_col: str, max_lead: str) -> Column:
    return F.coalesce(
        F.expr(f"timestamp_millis({millis_col}) > arrived_at + INTERVAL {max_lead}"),
        F.lit(False),
    )


def _consume_with_ledger(
    run: StreamRun,
    results: DataFrame,
    arrivals: DataFrame,
    output: str,
    handler: Handler,
) -> None:
    """Pass `results` to `handler` and record `arrivals` in the ledger, which is in the checkpoint for Kafka output."""
    ledger = ledger_table(run.spark, run.checkpoint if kafka_topic(output) else output)

    def process_batch(batch: MicroBatch) -> None:
        # Materialize the batch: Spark only updates state when rows are evaluated, which a retried commit would skip.
        multiplexed_df = batch.stage(batch.rows)
        drop_reason = F.when(F.col("is_future"), "future").when(
            F.col("due_ms") <= run.late_until(batch), "late"
        )
        outcome_columns = {
            "fate": drop_reason.otherwise("admitted"),
            "payload": F.when(drop_reason.isNotNull(), F.col("payload")),
        }
        ledger.append(
            demultiplex_stream(multiplexed_df, "arrival").withColumns(outcome_columns),
            batch.id,
        )
        batch.rows = demultiplex_stream(multiplexed_df, "result")
        handler(batch)

    run.consume(
        multiplex_streams(result=results, arrival=arrivals), output, process_batch
    )
