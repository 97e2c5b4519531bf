"""Text file sources for streaming app logs and word lists."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.topics import UNLIMITED_FILE_AGE_OPTIONS
from tillhouse.storage import Location

logger = logging.getLogger(__name__)


def log_file_ingest(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of each file that arrives in `folder`. Files must be complete on arrival.

    Each row has `file_name`, `payload` and `split`, the start offset of the input split it was read from.
    Files whose names start with `_` or `.` are treated as in progress and skipped.
    """
    hidden = [
        name
        for name in Location(spark, folder).glob("[_.]*")
        if not name.endswith(("_SUCCESS", ".crc"))
    ]
    if hidden:
        logger.warning(
            "%d files in %s are skipped until they are renamed, such as %s",
            len(hidden),
            folder,
            hidden[0],
        )
    reader = spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # Spark reports URI-encoded file names. Escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return reader.text(folder).select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("payload"),
    )


def number_lines(lines: DataFrame, first: int) -> DataFrame:
    """Assign `log_file_ingest` lines a `seq` starting at `first`, ordered by file name and position in the file.

    Requires a materialized `line_id` that is consecutive within each split. Only one summary row per split
    is sorted, which avoids a global sort of the lines.
    """
    splits = lines.groupBy("file_name", "split").agg(
        F.min("line_id").alias("first_id"), F.count("*").alias("line_ct")
    )
    preceding_count = F.sum("line_ct").over(
        Window.orderBy("file_name", "split")
    ) - F.col("line_ct")
    offsets = splits.select(
        "file_name",
        "split",
        (preceding_count + first - F.col("first_id")).alias("shift"),
    )
    joined = lookup(lines, offsets, ["file_name", "split"])
    return joined.withColumn("seq", F.col("line_id") + F.col("shift")).drop(
        "line_id", "shift", "split"
    )


def read_word_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` recursively, returning one row per file with its relative `file_path` and `content`."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    relative_path = F.substr(
        "path", F.lit(len(Location(spark, folder).qualified()) + 2)
    )
    text = F.regexp_replace(F.col("content").cast("string"), "\\A\ufeff", "")
    return files.select(relative_path.alias("file_path"), text.alias("content"))
