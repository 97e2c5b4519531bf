"""Readers for topics, which are append-only logs of text messages.

A topic is a Parquet file, a folder of Parquet files, or `kafka://servers/topic?option=value`. In each case
its rows have the columns of `MESSAGE_SCHEMA`:

seq: the message's sequence number in arrival order.
key: optional; the compaction and partitioning key of a keyed topic.
subject: optional; the message's source table, so that readers can filter without parsing the payload.
payload: the message text; null for a tombstone.

A folder may declare extra columns in its `COLUMNS_FILE`. They hold pre-parsed, typed payload fields, so that readers
can scan a few columns instead of parsing every message.
"""

from typing import NamedTuple
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage import Location

MESSAGE_SCHEMA = (
    "seq bigint, arrived_at timestamp, key string, subject string, payload string"
)

COLUMNS_FILE = "_columns"

SEQ_HEADER = "tillhouse.seq"

# By default Spark silently ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# The `seq` encoding for Kafka records supports 1,024 partitions and timestamps from 2020 to 2054.
_KAFKA_PARTITIONS = 1 << 10
_KAFKA_OFFSETS_PER_MS = 1 << 13
_KAFKA_EPOCH_MS = 1_577_836_800_000
_KAFKA_READ_OPTIONS = {"startingOffsets": "earliest", "includeHeaders": "true"}


class KafkaTopic(NamedTuple):
    """A topic name and its connection options for Spark's Kafka connector."""

    name: str
    options: dict[str, str]

    @property
    def read_options(self) -> dict[str, str]:
        return {**_KAFKA_READ_OPTIONS, "subscribe": self.name, **self.options}


def kafka_topic(location: str) -> KafkaTopic | None:
    """Parse a `kafka://` location into a `KafkaTopic`, or return None for a file path."""
    if not location.startswith("kafka://"):
        return None
    url = urlsplit(location)
    return KafkaTopic(
        url.path.lstrip("/"),
        {"kafka.bootstrap.servers": url.netloc, **dict(parse_qsl(url.query))},
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to `MESSAGE_SCHEMA`.

    A message forwarded by a warehouse job keeps the `seq` stored in its header. Other messages are ordered by
    broker timestamp, then offset and partition. The offset is added to the timestamp and never wraps, so ordering
    within a partition is exact. Across partitions, an offset difference of 8 million is equivalent to one second.
    """
    seq_header = F.get(
        F.filter("headers", lambda header: header["key"] == SEQ_HEADER), 0
    )
    logical_time = (
        F.unix_millis("timestamp") - _KAFKA_EPOCH_MS
    ) * _KAFKA_OFFSETS_PER_MS + F.col("offset")
    partition_error = F.raise_error(
        f"a topic may have at most {_KAFKA_PARTITIONS} partitions"
    )
    partition = F.when(
        F.col("partition") < _KAFKA_PARTITIONS, F.col("partition")
    ).otherwise(partition_error)
    derived_seq = logical_time * _KAFKA_PARTITIONS + partition
    return records.select(
        F.coalesce(
            seq_header["value"].cast("string").try_cast("bigint"), derived_seq
        ).alias("seq"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string"),
        F.lit(None).cast("string").alias("subject"),
        F.col("value").cast("string").alias("payload"),
    )


def parquet_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or a folder recursively, reading about `max_bytes` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **UNLIMITED_FILE_AGE_OPTIONS
    )
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def topic_source(
    spark: SparkSession, location: str, max_bytes: int | None = None
) -> DataFrame:
    """Read a topic as a stream, starting from its earliest message.

    `max_bytes` rate-limits file-based topics. A Kafka location sets its own rate limit and start position
    with options such as `maxOffsetsPerTrigger` and `startingOffsets`.
    """
    if kafka := kafka_topic(location):
        return from_kafka(
            spark.readStream.format("kafka").options(**kafka.read_options).load()
        )
    return parquet_stream(spark, location, stored_columns(spark, location), max_bytes)


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read a whole topic as a batch. Kafka messages resent with the same `seq` are deduplicated."""
    if kafka := kafka_topic(location):
        options = kafka.read_options | {"startingOffsets": "earliest"}
        messages = from_kafka(spark.read.format("kafka").options(**options).load())
        return messages.dropDuplicates(["seq", "key", "payload"])
    return (
        spark.read.schema(stored_columns(spark, location))
        .option("recursiveFileLookup", "true")
        .parquet(location)
    )


def stored_columns(spark: SparkSession, location: str) -> str:
    """Return the schema of a file-based topic as a DDL string."""
    topic = Location(spark, location)
    columns_file = topic / COLUMNS_FILE
    return (
        MESSAGE_SCHEMA
        if topic.is_file() or not columns_file.exists()
        else f"{MESSAGE_SCHEMA}, {columns_file.read_text()}"
    )


def position_at(messages: DataFrame, timestamp: str) -> int | None:
    """Return the `seq` of the first message that arrived at or after `timestamp`, or None if there is none."""
    filtered_df = messages.filter(
        F.col("arrived_at") >= F.lit(timestamp).cast("timestamp")
    )
    return filtered_df.agg(F.min("seq")).first()[0]
