"""Utilities for running a job as a Structured Streaming query."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import union_by_name
from tillhouse.sinks.commits import read_folders
from tillhouse.sinks.upserts import UpsertTable, drop_tombstones
from tillhouse.sources.backlog import file_positions, slice_starts, topic_files
from tillhouse.sources.topics import (
    kafka_topic,
    parquet_stream,
    stored_columns,
    topic_source,
)
from tillhouse.storage import Location
from tillhouse.streaming.history import drop_producer_retries
from tillhouse.streaming.micro_batch import FIRST_COMMIT, JobState, MicroBatch, Plan

logger = logging.getLogger(__name__)

Handler = Callable[[MicroBatch], object]

_STOP_CHECK_SECONDS = 1
_SEQ_LIMIT = 2**63


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming job with the given checkpoint location, trigger and rate limit.

    interval: processing-time trigger interval. If set, run until stopped; otherwise process the backlog and return.
    max_bytes: approximate maximum size of a micro-batch read from a file source.
    resends: whether the input needs deduplication by `seq`. Kafka input is always assumed to need it.
    stop: set from another thread to stop the job. An interrupted micro-batch is retried on the next run.
    topics: the topics the job has subscribed to.
    """

    spark: SparkSession
    checkpoint: str
    interval: str | None = None
    max_bytes: int | None = None
    resends: bool = False
    stop: Event = field(default_factory=Event)
    topics: set[str] = field(default_factory=set)

    def messages(self, location: str) -> DataFrame:
        """Read a topic as a stream of messages, including any typed columns it declares."""
        self.topics.add(location)
        return topic_source(self.spark, location, self.max_bytes)

    def entries(self, table: UpsertTable) -> DataFrame:
        """Stream every entry written to another job's table, including tombstones, using its declared schema."""
        return parquet_stream(
            self.spark, table.path, table.layout.changelog_columns, self.max_bytes
        )

    def changelog(self, table: UpsertTable) -> DataFrame:
        """Stream the table's `entries` without tombstones. Each row includes its `revision`."""
        return drop_tombstones(self.entries(table))

    def consume(self, stream: DataFrame, output: str, handler: Handler) -> None:
        """Pass each micro-batch of `stream` to `handler`, which writes to `output` and must not depend on order."""
        self.follow(
            stream,
            output,
            handler,
            lambda batch_df, batch_id: [(FIRST_COMMIT + batch_id, batch_df)],
        )

    def consume_in_order(
        self, topic: str, parse: Plan, output: str, handler: Handler
    ) -> None:
        """Parse and `consume` a topic for a job that requires messages in arrival order.

        Spark reads the whole backlog as one batch, which is then split by `seq` into slices of about `max_bytes`.
        Each slice is committed separately.
        """
        self.topics.add(topic)
        is_rate_limited = bool(self.max_bytes) and not kafka_topic(topic)

        def split_batch(
            batch_df: DataFrame, batch_id: int
        ) -> Iterator[tuple[int, DataFrame]]:
            files = topic_files(batch_df) if is_rate_limited else []
            for commit_id, first, last in self._unfinished_slices(
                batch_id, slice_starts(files, self.max_bytes)
            ):
                if is_rate_limited:
                    paths = [
                        file.path for file in files if first <= file.first_seq <= last
                    ]
                    schema = StructType.fromDDL(stored_columns(self.spark, topic))
                    yield commit_id, parse(read_folders(self.spark, schema, paths))
                else:
                    yield commit_id, batch_df.filter(F.col("seq").between(first, last))

        messages = topic_source(self.spark, topic)
        self.follow(
            file_positions(messages) if is_rate_limited else parse(messages),
            output,
            handler,
            split_batch,
        )

    def follow(
        self,
        stream: DataFrame,
        output: str,
        handler: Handler,
        split_batch: Callable[[DataFrame, int], Iterable[tuple[int, DataFrame]]],
    ) -> None:
        """Run the streaming query. `split_batch` maps each Spark batch to (commit ID, DataFrame) pairs."""
        checkpoint = Location(self.spark, self.checkpoint)
        self.claim(output)
        self.pin(time_zone=self.spark.conf.get("spark.sql.session.timeZone"))
        state = JobState(checkpoint / "state")
        may_have_duplicates = self.resends or any(map(kafka_topic, self.topics))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for commit_id, commit_df in split_batch(batch_df, batch_id):
                start_time = time.monotonic()
                with MicroBatch(commit_df, commit_id, state) as batch:
                    if may_have_duplicates and "seq" in commit_df.columns:
                        batch.rows = drop_producer_retries(batch)
                    handler(batch)
                logger.info(
                    "%s: commit %d took %.1f s",
                    checkpoint.path,
                    commit_id,
                    time.monotonic() - start_time,
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.queryName(checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with state:
            query = writer.option(
                "checkpointLocation", (checkpoint / "stream").path
            ).start()
            try:
                while not query.awaitTermination(_STOP_CHECK_SECONDS):
                    if self.stop.is_set():
                        break
            finally:
                query.stop()

    def late_until(self, batch: MicroBatch) -> int:
        """Return the event-time cutoff for late rows, which is the watermark Spark logged for the previous batch."""
        if batch.is_first:
            return 0
        offset_log = Location(
            self.spark,
            f"{self.checkpoint}/stream/offsets/{batch.id - FIRST_COMMIT - 1}",
        ).read_text()
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]

    def _unfinished_slices(
        self, batch_id: int, starts: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the commit ID, first `seq` and last `seq` of each unfinished slice.

        A retried batch reuses its original slice boundaries, even if the rate limit has changed.
        """
        slices_dir = Location(self.spark, self.checkpoint) / "slices"
        previous = (
            json.loads((slices_dir / str(batch_id - 1)).read_text())
            if batch_id
            else None
        )
        first_commit = (
            previous["first_commit"] + len(previous["starts"]) + 1
            if previous
            else FIRST_COMMIT
        )
        metadata = _read_or_create_file(
            slices_dir / str(batch_id),
            json.dumps({"first_commit": first_commit, "starts": starts}),
        )
        bounds = [-_SEQ_LIMIT, *json.loads(metadata)["starts"], _SEQ_LIMIT]
        for commit_id, (start, end) in enumerate(pairwise(bounds), first_commit):
            finished_marker = slices_dir / f"finished-{commit_id}"
            if end == _SEQ_LIMIT:
                yield commit_id, start, end - 1
            elif not finished_marker.exists():
                yield commit_id, start, end - 1
                finished_marker.write_text("")

    def pin(self, **settings: str) -> None:
        """Persist settings that the job's state depends on, raising if the checkpoint was started with other values.

        For example, changing the window size would retract an updated row from a window it was never counted in.
        """
        for name, value in settings.items():
            if (
                pinned := _read_or_create_file(
                    Location(self.spark, self.checkpoint) / f"_{name}", value
                )
            ) != value:
                raise ValueError(
                    f"{self.checkpoint} was started with {name} {pinned!r}, not {value!r}"
                )

    def claim(self, output: str) -> None:
        """Register this checkpoint as the owner of an output directory, raising if another checkpoint owns it.

        A new checkpoint restarts its batch IDs, so its batches would be mistaken for ones already committed.
        """
        if kafka_topic(output) or output.startswith("jdbc:"):
            return
        output_dir = Location(self.spark, output)
        if not output_dir.renames_atomically():
            logger.warning(
                "%s copies folders to rename them, so a crash can leave half a commit there",
                output,
            )
        job_id = _read_or_create_file(
            Location(self.spark, self.checkpoint) / "_job", uuid.uuid4().hex
        )
        if _read_or_create_file(output_dir / "_job", job_id) != job_id:
            raise ValueError(
                f"{output} was written from another checkpoint than {self.checkpoint}"
            )


def _read_or_create_file(file: Location, default_text: str) -> str:
    """Return the file's contents, creating it with `default_text` if it does not exist."""
    if file.exists():
        return file.read_text()
    file.write_text(default_text)
    return default_text


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams, wrapping each in its own struct column. Use `demultiplex_stream` to separate them."""
    return union_by_name(
        *(df.select(F.struct("*").alias(name)) for name, df in streams.items())
    )


def demultiplex_stream(df: DataFrame, name: str) -> DataFrame:
    """Extract the stream called `name` from the output of `multiplex_streams`."""
    return df.filter(F.col(name).isNotNull()).select(f"{name}.*")


def with_trigger_stream(stream: DataFrame, trigger_stream: DataFrame) -> DataFrame:
    """Make `stream` also run a micro-batch, possibly empty, whenever `trigger_stream` has new rows."""
    return union_by_name(stream, trigger_stream.filter(F.lit(False)))
