"""Helpers for running this package's Python code in Spark tasks, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.storage import ScratchDir

# Spark's default limit suits narrow rows. Processing text takes many times the batch size in worker memory.
_BATCH_LIMIT_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
_OUTPUT_BATCH_BYTES = 4 << 20
_OUTPUT_BATCH_ROWS = 4096


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors, and set the Arrow batch size limit unless already configured."""
    if spark.conf.get(_BATCH_LIMIT_CONF[0], None) is None:
        spark.conf.set(*_BATCH_LIMIT_CONF)
    _ship_library(spark.sparkContext)


@cache
def _ship_library(context) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = ScratchDir(SparkSession.active()) / f"{package_dir.name}-workers.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    context.addPyFile(zip_path.qualified())


def map_batches(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Apply `func` to each batch's columns as Arrow arrays. It must return columns matching `schema`."""
    return _map_in_arrow(
        df, lambda batches: (func(*batch.columns) for batch in batches), schema
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to an iterator over each partition's rows. It may yield any number of rows matching `schema`."""

    def process_partition(batches):
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        return (list(zip(*chunk)) for chunk in _chunk_rows(func(rows)))

    return _map_in_arrow(df, process_partition, schema)


def map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Apply `func` to each row's values. It must return one row matching `schema`."""
    return map_partitions(
        df, lambda partition: (func(*row) for row in partition), schema
    )


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches):
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(
            len(value) for value in row if isinstance(value, (bytes, str, list))
        )
        if size >= _OUTPUT_BATCH_BYTES or len(chunk) == _OUTPUT_BATCH_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
