"""DataFrame helpers for the corpus operators: content keys, literals and staging tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.storage import ScratchDir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchDir):
    """Scratch space that stages corpus-sized tables as zstd-compressed Parquet and cleans up their shuffle files."""

    def stage(self, df: DataFrame) -> DataFrame:
        path, conf = self.new_path(), self.spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Stage `df` with `Workspace.stage` in a directory kept for the lifetime of the application."""
    return Workspace(df.sparkSession).stage(df)


def or_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: str | Column) -> Column:
    """Encode a text column as UTF-8, returning empty bytes for null."""
    return or_empty(text).cast("binary")


def content_key(content: Column, *context_cols: str) -> Column:
    """Hash the bytes of `content` and the small columns in `context_cols` into a 128-bit key (truncated SHA-256)."""
    if context_cols:
        context_json = F.to_json(
            F.array(*(F.col(name).cast("string") for name in context_cols))
        )
        content = F.concat(context_json.cast("binary"), content)
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a `row` struct alongside `columns` to avoid column name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def nulls_last_key(sort_col: str, *tiebreakers: str | Column) -> Column:
    """Build a sort key that orders by `sort_col` ascending with nulls last, then by `tiebreakers`."""
    return F.struct(F.col(sort_col).isNull().alias("missing"), sort_col, *tiebreakers)


def typed_literal(value, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of SQL type `data_type`."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], **schema: str
) -> DataFrame:
    """Build a small DataFrame with the given `schema`. Unlike `createDataFrame`, this starts no Python workers."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    rows_literal = typed_literal(
        [dict(zip(schema, row, strict=True)) for row in rows],
        f"array<struct<{fields}>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_literal))
