"""Streaming jobs for the comment fact table, the comment-order join, and comment moderation."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import HOUR_MS, MINUTE_MS
from tillhouse.operators.joins import lookup, union_by_name, anti_join
from tillhouse.operators.keyed import EVENT_ORDER
from tillhouse.plans import comments
from tillhouse.plans.lexicon import LEXICON_SCHEMA
from tillhouse.sinks.appends import AppendTable
from tillhouse.sinks.snapshots import read_replaced_table
from tillhouse.sinks.topics import topic_sink
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.changes import read_changes, read_writes
from tillhouse.sources.dimensions import Dimensions, read_dimension
from tillhouse.sources.messages import parse_trusted_payloads
from tillhouse.storage import Location
from tillhouse.streaming.history import append_history
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import merge

logger = logging.getLogger(__name__)

COMMENTS = TableSpec(
    """id string, user_id string, sku_id string, appraise string, appraise_name string, comment_txt string,
    ts_ms bigint, seq bigint""",
    key=("id",),
    version=EVENT_ORDER,
    helpers=("seq",),
)

WIDE_COMMENT_SCHEMA = """
    seq bigint, info_seq bigint, ts_ms bigint, db string, source_table string, server_id string, op string,
    id bigint, order_id bigint, user_id bigint, sku_id bigint, spu_id bigint, nick_name string, appraise string,
    dic_name string, comment_txt string, create_time bigint, info_op string, info_tm_ms bigint, info_id bigint,
    info_user_id bigint, info_province_id bigint, info_consignee string, info_total_amount decimal(16,2),
    info_order_status string, info_create_time bigint, info_operate_time bigint, ds string"""

MODERATED_COMMENTS = TableSpec(
    """order_id bigint, ts_ms bigint, user_id bigint, consignee string, ds string, msg string, is_violation int,
    violation_grade string, violation_msg string, seq bigint, info_seq bigint""",
    key=comments.EVENT_KEY,
    helpers=comments.PAIR_ORDER,
)

COMMENT_EVENT_SCHEMA = (
    "order_id bigint, ts_ms bigint, seq bigint, info_seq bigint, id bigint"
)


def comment_fact_job(
    run: StreamRun, changes: str, dimensions: Dimensions, output: str
) -> UpsertTable:
    """Upsert each comment's latest version that has a known rating, enriched with the rating name."""
    table = UpsertTable(run.spark, output, COMMENTS)

    def upsert_batch(batch: MicroBatch) -> None:
        dictionary_df = read_dimension(run.spark, dimensions, "dim_base_dic")
        table.upsert(comments.get_comment_versions(batch.rows, dictionary_df), batch.id)

    run.consume(
        read_writes(run.messages(changes), [comments.COMMENT_TABLE]),
        output,
        upsert_batch,
    )
    return table


def comment_order_wide_job(
    run: StreamRun,
    changes: str,
    dimensions: Dimensions,
    output: str,
    within_ms: int = MINUTE_MS,
) -> None:
    """Join comments to their order's changes within `within_ms`, appending each pair to a topic once both arrive."""

    def get_minute_buckets(df: DataFrame) -> DataFrame:
        start, end = (
            _floor_millis(F.col("ts_ms") + offset_ms, MINUTE_MS)
            for offset_ms in (-within_ms, within_ms)
        )
        return df.select(
            F.explode(F.sequence(start, end, F.lit(MINUTE_MS))).alias("minute")
        )

    def join_batch(batch: MicroBatch) -> None:
        history = append_history(
            batch,
            "history",
            batch.rows,
            minute=_floor_millis(F.col("ts_ms"), MINUTE_MS),
        )
        comment_history = history.map(comments.comment_events)
        order_history = history.map(comments.order_events)
        # Cover every pair in which at least one side is new, without duplicates.
        join_inputs = [(comment_history.new, order_history.new)]
        if not batch.is_first:
            join_inputs.append(
                (
                    comment_history.new,
                    order_history.past(get_minute_buckets(comment_history.new)),
                )
            )
            join_inputs.append(
                (
                    comment_history.past(get_minute_buckets(order_history.new)),
                    order_history.new,
                )
            )

        wide_df = union_by_name(
            *(
                comments.join_comments_to_orders(*pair, within_ms)
                for pair in join_inputs
            )
        )
        dictionary_df = read_dimension(run.spark, dimensions, "dim_base_dic")
        topic_sink(
            comments.build_wide_messages(wide_df, dictionary_df), output, batch.id
        )

    changes_df = read_changes(run.messages(changes), comments.WIDE_TABLES)
    run.consume(changes_df.drop("payload", "before", "after"), output, join_batch)


def comment_moderation_job(
    run: StreamRun, wide_comments: str, lexicon: str, output: str
) -> UpsertTable:
    """Classify each comment once as banned, suspect or clean, using the lexicon current when it arrives."""
    table = UpsertTable(run.spark, output, MODERATED_COMMENTS)

    def moderate_batch(batch: MicroBatch) -> None:
        lexicon_df = read_replaced_table(run.spark, lexicon, LEXICON_SCHEMA)
        merge(
            batch,
            table,
            comments.comment_moderation(batch.rows, lexicon_df),
            comments.dedup_events,
        )

    run.consume(
        parse_trusted_payloads(run.messages(wide_comments), WIDE_COMMENT_SCHEMA),
        output,
        moderate_batch,
    )
    return table


def approx_event_dedup_job(
    run: StreamRun,
    wide_comments: str,
    output: str,
    expected_events: int = 1_000_000,
    error_rate: float = 0.01,
) -> AppendTable:
    """Approximately deduplicate comment events, emitting the first row and keeping only a short hash as state.

    A new event is dropped as a false positive if an earlier batch had the same fingerprint in the same event-time
    hour. Fingerprints are sized to keep the false positive rate under `error_rate` for `expected_events` per hour.
    If an hour exceeds that count, the job logs a warning and stores 64-bit hashes for its further events, so the
    bound still holds.
    """
    if expected_events < 1 or not 0 < error_rate < 1:
        raise ValueError(
            "the expected event count must be positive, and the error rate between 0 and 1"
        )
    table = AppendTable(
        Location(run.spark, output),
        StructType.fromDDL(COMMENT_EVENT_SCHEMA),
        sort_by=["ts_ms"],
    )
    num_fingerprints = min(math.ceil(expected_events / error_rate), 2**62)
    run.pin(fingerprints=str(num_fingerprints))
    full_hash = F.xxhash64(*comments.EVENT_KEY)
    dedup_cols = {
        "hour": _floor_millis(F.col("ts_ms"), HOUR_MS),
        "short": F.pmod(full_hash, num_fingerprints),
        "whole": full_hash,
    }

    def deduplicate_batch(batch: MicroBatch) -> None:
        seen_table = AppendTable(
            batch.state_folder / "seen",
            StructType.fromDDL("hour bigint, fingerprint bigint"),
            ["hour"],
        )
        new_events_df = batch.stage(
            comments.dedup_events(batch.rows).withColumns(dedup_cols)
        )
        seen_df = seen_table.read(new_events_df.select("hour"), before=batch.id)
        for hash_col in ("short", "whole"):
            new_events_df = anti_join(new_events_df, seen_df.toDF("hour", hash_col))
        table.append(new_events_df, batch.id)

        emitted_df = table.read_commit(batch.id).withColumns(dedup_cols)
        hourly_counts_df = (
            union_by_name(seen_df.select("hour"), emitted_df.select("hour"))
            .groupBy("hour")
            .count()
        )
        over_capacity_df = batch.stage(
            hourly_counts_df.filter(F.col("count") > expected_events)
        )
        if max_count := over_capacity_df.agg(F.max("count")).first()[0]:
            logger.warning(
                "an hour has %d events, more than the %d expected",
                max_count,
                expected_events,
            )
        fingerprint = F.when(F.col("count").isNull(), F.col("short")).otherwise(
            F.col("whole")
        )
        seen_table.append(
            lookup(emitted_df, over_capacity_df, ["hour"]).withColumn(
                "fingerprint", fingerprint
            ),
            batch.id,
        )

    run.consume_in_order(
        wide_comments,
        lambda messages: parse_trusted_payloads(messages, COMMENT_EVENT_SCHEMA),
        output,
        deduplicate_batch,
    )
    return table


def _floor_millis(millis: Column, unit_ms: int) -> Column:
    return millis - F.pmod(millis, unit_ms)
