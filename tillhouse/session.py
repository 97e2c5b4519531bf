"""Spark session setup and the configuration required by the jobs."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

TUNING_CONFIG = {
    # A hot key, such as a default device id or a promoted SKU, can account for a third of a join's rows.
    # Let AQE split skewed partitions early, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Compressed JSON costs far more CPU and memory per byte than Spark assumes. Smaller input splits spread
    # even a small micro-batch over all cores and reduce the data each task sorts in a large one.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "64m",
    # Keep one writer open per output partition when a task writes to only a few, such as the six log streams.
    # Otherwise it would buffer and sort its entire output, many times its compressed input, just to partition it.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Topics are JSON text, which zstd stores in about half the space of Spark's default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # A watermarked job holds its entire backlog as state while catching up, so state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Static settings that can only be applied at session creation.
AT_START = {
    # The Spark UI opens an unauthenticated port, so it is opt-in.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same plans, and together the jobs far exceed the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune(spark: SparkSession, time_zone: str = "UTC") -> SparkSession:
    """Apply `TUNING_CONFIG` without overriding existing settings, and set the time zone used for day boundaries."""
    local_config = {
        # Spark's default of 200 shuffle partitions suits neither local mode nor a large cluster, which sets its own.
        "spark.sql.shuffle.partitions": str(2 * spark.sparkContext.defaultParallelism),
        # Without Hadoop's native library, the default starts several processes to rename one local checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    for key, value in (
        TUNING_CONFIG | local_config if is_local(spark) else TUNING_CONFIG
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", time_zone)
    return spark


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None, time_zone: str = "UTC"
) -> SparkSession:
    """Get or create a tuned session. Configure the master and resources through `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=AT_START | dict(settings or {})
    )
    return tune(builder.getOrCreate(), time_zone)


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Result]],
    on_failure: Callable[[], object] = lambda: None,
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. On the first error or interrupt, calls `on_failure` immediately and
    re-raises once the remaining actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            on_failure()
            raise
    return [future.result() for future in futures]
