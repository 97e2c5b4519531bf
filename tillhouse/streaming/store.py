"""Per-device and per-user state backed by Spark's state store, which supports key lookups at any state size.

These keys do not cluster, so a Parquet table would need a full scan in every micro-batch. Aggregating in the job's
main query would disable adaptive query execution and would not expose a row's previous value. Instead, the job
runs a small auxiliary query and sends it one request row per key through a directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StructType

from tillhouse.sinks.commits import commit_partitions, read_folders
from tillhouse.storage import WITHOUT_SUCCESS_FILE, Location

# Pending writes up to this size are deferred to the next lookup. A larger backlog is flushed when the job ends,
# so that it does not slow down the next batch.
_MAX_PENDING_BYTES = 1 << 20


class KeyedStore(ExitStack):
    """Stores a small number of rows of `schema` per `key`. Its query starts lazily and stops on context exit."""

    def __init__(self, folder: Location, schema: StructType, key: Sequence[str]):
        super().__init__()
        self._folder = folder
        self._schema = schema.toNullable()
        self._key = list(key)
        self._inbox = folder / "inbox"
        self._answers = folder / "answers"

    def __exit__(self, exc_type, *details) -> None:
        try:
            if (
                exc_type is None
                and self._inbox.exists()
                and self._inbox.byte_count() > _MAX_PENDING_BYTES
            ):
                self._catch_up()
        finally:
            super().__exit__(exc_type, *details)

    def get(self, keys: DataFrame, commit_id: int) -> DataFrame:
        """Return the rows stored for `keys` before this commit. The result is saved so a retry gets the same rows."""
        self._send(keys.distinct(), commit_id)
        self._catch_up()
        response_dir = self._answers / f"asked_at={commit_id}"
        return read_folders(
            response_dir.spark,
            self._schema,
            [(response_dir / name).path for name in response_dir.names()],
        ).distinct()

    def put(self, df: DataFrame, commit_id: int, one_per_key: bool = False) -> None:
        """Overwrite the stored rows for each key in `df`. If keys are unique, set `one_per_key` to avoid a shuffle."""
        row_struct = F.struct(*self._schema.names)
        if one_per_key:
            grouped_df = df.select(*self._key, F.array(row_struct).alias("rows"))
        else:
            grouped_df = df.groupBy(*self._key).agg(
                F.collect_list(row_struct).alias("rows")
            )
        self._send(grouped_df, commit_id)

    def _send(self, requests: DataFrame, commit_id: int) -> None:
        tagged_requests = requests.withColumn(
            "commit_id", F.lit(commit_id).cast("bigint")
        )
        tagged_requests.write.options(**WITHOUT_SUCCESS_FILE).parquet(
            self._inbox.path, mode="append"
        )

    def _catch_up(self) -> None:
        # Wait twice: the first call can return after a file listing that began before the last request was written.
        for _ in range(2):
            self._query.processAllAvailable()

    @cached_property
    def _query(self) -> StreamingQuery:
        request_schema = StructType([self._schema[name] for name in self._key])
        request_schema.add("rows", ArrayType(self._schema)).add("commit_id", LongType())
        archive_options = {
            "cleanSource": "archive",
            "sourceArchiveDir": (self._folder / "done").qualified(),
        }
        requests = (
            self._folder.spark.readStream.options(**archive_options)
            .schema(request_schema)
            .parquet(self._inbox.path)
        )
        written_at = F.when(F.col("rows").isNotNull(), F.col("commit_id"))
        state_df = requests.groupBy(*self._key).agg(
            F.max_by("rows", written_at).alias("rows"),
            F.max(written_at).alias("written_at"),
            F.max("commit_id").alias("asked_at"),
        )
        responses = state_df.filter(F.col("asked_at") > F.col("written_at")).select(
            "asked_at", F.inline("rows")
        )
        query = (
            responses.writeStream.queryName(self._folder.path)
            .outputMode("update")
            .option("checkpointLocation", (self._folder / "stream").path)
            .trigger(processingTime="100 milliseconds")
            .foreachBatch(self._publish)
            .start()
        )
        self.callback(query.stop)
        return query

    def _publish(self, responses: DataFrame, batch_id: int) -> None:
        commit_partitions(
            responses.write.format("parquet"), ["asked_at"], self._answers, batch_id
        )
