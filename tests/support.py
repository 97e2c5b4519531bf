"""Helpers for building small test inputs and comparing results."""

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.queries.expected import resolve_sql_dependencies
from tillhouse.sources.changes import read_changes
from tillhouse.sources.logs import FULL_RECORD_SCHEMA, log_records
from tillhouse.sources.tables import SCHEMAS

MARCH_1_MS = 1_740_787_200_000
FIRST_ARRIVAL = datetime(2025, 2, 26, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def change(table, op, ts_ms=MARCH_1_MS, before=None, **image) -> str:
    """Build a JSON CDC envelope, using the extra keyword arguments as the row image."""
    row_images = (
        {"before": image, "after": None}
        if op == "d"
        else {"before": before, "after": image}
    )
    return json.dumps(
        {
            **row_images,
            "source": {"db": "shop", "table": table, "server_id": 1},
            "op": op,
            "ts_ms": ts_ms,
        }
    )


def log_line(mid, ts=MARCH_1_MS, common=None, **sections) -> str:
    return json.dumps({"common": {"mid": mid, **(common or {})}, **sections, "ts": ts})


def frame(spark, schema: str, rows) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table)


def messages(spark, *payloads) -> DataFrame:
    return frame(spark, "seq bigint, payload string", enumerate(payloads, start=1))


def changes(spark, *payloads) -> DataFrame:
    return read_changes(messages(spark, *payloads))


def records(spark, *payloads) -> DataFrame:
    return log_records(messages(spark, *payloads), FULL_RECORD_SCHEMA)


def write_table(path: Path, table_name: str, rows) -> str:
    """Write tuples to a Parquet file using the schema declared for `table_name`."""
    schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, SCHEMAS[table_name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def add_file(source_dir: Path, table_name: str, rows) -> None:
    """Atomically add a file to a streaming source directory, with a later modification time than previous files."""
    file_index = len(list(source_dir.glob("*.parquet")))
    temp_path = write_table(source_dir / "_draft", table_name, rows)
    os.utime(temp_path, (FIRST_ARRIVAL.timestamp() + file_index,) * 2)
    os.rename(temp_path, source_dir / f"{file_index:04}.parquet")


class Topic:
    """A directory-backed test topic that writes one file per batch of messages."""

    def __init__(self, source_dir: Path):
        source_dir.mkdir(parents=True)
        self.path = str(source_dir)
        self._seq = 0

    def deliver(self, *payloads, arrival: datetime = FIRST_ARRIVAL) -> None:
        rows = [
            (seq, arrival + timedelta(seconds=seq), payload)
            for seq, payload in enumerate(payloads, start=self._seq + 1)
        ]
        add_file(Path(self.path), "db_changes", rows)
        self._seq += len(payloads)


def collect_sorted_rows(table: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (table.select(*columns) if columns else table).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def select_rows(data_dir: Path, query: str) -> list[tuple]:
    """Run a SELECT and return its rows. A `-- uses:` line declares dependencies on expected-result queries."""
    table = run_sql(data_dir, resolve_sql_dependencies(query.strip()))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_value(column_name: str, value):
    if isinstance(value, float):
        return round(value, 9)
    if column_name in ("log_before", "log_after") and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(
            tuple(_normalize_value(*cell) for cell in row.items())
            for row in table.to_pylist()
        )
        for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], []), "(unexpected rows, missing rows)"


@contextmanager
def started_together(request, run: Callable) -> Iterator[dict[str, Future]]:
    """Submit `run` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Small queries are dominated by single-threaded planning, so running them concurrently speeds up the suite.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(6) as pool:
        yield {
            test.nodeid: pool.submit(run, **test.callspec.params)
            for test in tests
            if request.fixturename in test.fixturenames
        }
        pool.shutdown(cancel_futures=True)
