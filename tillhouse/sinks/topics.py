"""Sinks that append messages to topics.

Delivery is exactly-once for file-based topics and at-least-once for Kafka: a micro-batch that is
retried after a failure is sent again, and downstream consumers deduplicate the messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sinks.commits import commit, commit_partitions
from tillhouse.sources.topics import COLUMNS_FILE, SEQ_HEADER, KafkaTopic, kafka_topic
from tillhouse.storage import Location


def json_payload(*columns: Column | str) -> Column:
    """Serialize the columns to a JSON object aliased as `payload`, omitting null fields."""
    return F.to_json(F.struct(*columns)).alias("payload")


def create_topic(
    spark: SparkSession, location: str, typed_columns: str | None = None
) -> None:
    """Create a file-based topic so consumers can subscribe before its first message.

    `typed_columns` is the DDL schema of the columns that a new topic stores alongside the payload.
    Kafka topic creation is left to the broker.
    """
    if kafka_topic(location) or Location(spark, location).exists():
        return
    folder = Location(spark, location).create()
    if typed_columns:
        (folder / COLUMNS_FILE).write_text(typed_columns)


def topic_sink(
    messages: DataFrame,
    location: str,
    commit_id: int,
    typed_columns: Sequence[str] = (),
) -> None:
    """Append messages (`seq`, `payload`, and optionally `key` and `subject`) to a single topic.

    File-based topics also store the `typed_columns`. Kafka receives only the key, the payload and a `seq` header.
    """
    if kafka := kafka_topic(location):
        _send(messages.withColumn("topic", F.lit(kafka.name)), kafka)
    else:
        writer = _select_message_columns(messages, *typed_columns).write.format(
            "parquet"
        )
        commit(writer, Location(messages.sparkSession, location), commit_id)


def routed_sink(
    messages: DataFrame,
    location: str,
    commit_id: int,
    typed_columns: Sequence[str] = (),
) -> None:
    """Route messages to topics under `location` by their `topic` column, in a single pass."""
    if kafka := kafka_topic(location):
        _send(messages.withColumn("topic", F.concat(F.lit(kafka.name), "topic")), kafka)
    else:
        writer = _select_message_columns(
            messages, "topic", *typed_columns
        ).write.format("parquet")
        commit_partitions(
            writer, ["topic"], Location(messages.sparkSession, location), commit_id
        )


def routed_topic(location: str, name: str) -> str:
    """Return the location `routed_sink` uses for topic `name`. For Kafka, the topic in `location` is a prefix."""
    if not kafka_topic(location):
        return f"{location}/topic={name}"
    address, separator, options = location.partition("?")
    return f"{address}{name}{separator}{options}"


def upsert_sink(
    changes: DataFrame, key_cols: Sequence[str], location: str, commit_id: int
) -> None:
    """Append rows, one per key, to a keyed JSON changelog. Rows flagged `is_tombstone` get a null payload.

    `seq` is set to the commit ID, which is sufficient to order the messages for each key.
    """
    messages = changes.select(
        F.lit(commit_id).alias("seq"),
        F.to_json(F.struct(*key_cols)).alias("key"),
        F.when(
            ~F.col("is_tombstone"), json_payload(*changes.drop("is_tombstone").columns)
        ).alias("payload"),
    )
    topic_sink(messages, location, commit_id)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages with a `topic` column to the schema expected by Spark's Kafka sink."""
    seq_header = F.struct(
        F.lit(SEQ_HEADER).alias("key"),
        F.col("seq").cast("string").cast("binary").alias("value"),
    )
    records = _select_message_columns(messages, "topic")
    return records.select(
        "topic",
        "key",
        F.col("payload").alias("value"),
        F.array(seq_header).alias("headers"),
    )


def _send(messages: DataFrame, kafka: KafkaTopic) -> None:
    to_kafka(messages).write.format("kafka").options(**kafka.options).save()


def _select_message_columns(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the stored message columns and `extra_cols`, filling missing optional columns with null."""
    optional_cols = (
        (F.col(name) if name in messages.columns else F.lit(None))
        .cast("string")
        .alias(name)
        for name in ("key", "subject")
    )
    arrived_at = F.current_timestamp().alias("arrived_at")
    return messages.select(
        F.col("seq").cast("bigint"), arrived_at, *optional_cols, "payload", *extra_cols
    )
