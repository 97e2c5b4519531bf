"""Upserts into a relational serving database."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.sources.jdbc import dialect, is_derby, quote_identifier

KEY_TEXT_TYPE = "VARCHAR(255)"


def jdbc_upsert(
    changes: DataFrame,
    url: str,
    table: str,
    key_cols: Sequence[str],
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Apply upserts and deletes to a database table, creating it if it does not exist.

    `changes` must have one row per key and an `is_tombstone` flag. Spark's JDBC writer can only insert,
    so the rows are loaded into a new staging table. A single transaction then deletes the matching keys
    from `table` and inserts the non-tombstone rows. The operation is idempotent.
    """
    spark = changes.sparkSession
    properties = dict(properties or {})
    data_df = changes.drop("is_tombstone")
    is_string = {
        column.name: isinstance(column.dataType, StringType)
        for column in data_df.schema
    }
    has_nulls = data_df.agg(
        *(F.bool_or(F.isnull(name)).alias(name) for name in key_cols)
    ).first()
    staging_table = f"{table}_{uuid.uuid4().hex[:12]}"

    def staged_col(name: str) -> str:
        column = f"{staging_table}.{quote_identifier(spark, url, name)}"
        # Spark stores strings in Derby as CLOB, which Derby cannot compare.
        return (
            f"CAST({column} AS VARCHAR(32672))"
            if is_string[name] and is_derby(url)
            else column
        )

    def build_key_predicate(name: str) -> str:
        target_col = f"{table}.{quote_identifier(spark, url, name)}"
        equality = f"{target_col} = {staged_col(name)}"
        # Null-safe equality prevents index lookups and hash joins, so use it only for columns that contain nulls.
        return (
            f"({equality} OR {target_col} IS NULL AND {staged_col(name)} IS NULL)"
            if has_nulls[name]
            else equality
        )

    key_types = ", ".join(
        f"{name} {KEY_TEXT_TYPE}" for name in key_cols if is_string[name]
    )
    create_options = {"createTableColumnTypes": key_types} if key_types else {}
    data_df.limit(0).write.jdbc(url, table, "append", properties | create_options)

    staging_df = changes.withColumn("is_tombstone", F.col("is_tombstone").cast("int"))
    staging_df.repartition(connections).write.jdbc(
        url, staging_table, "error", properties
    )
    with _transaction(spark, url, table, properties) as statement:
        key_match = " AND ".join(map(build_key_predicate, key_cols))
        statement.executeUpdate(
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {key_match})"
        )
        # DISTINCT removes duplicates from tasks that were retried after loading their rows.
        statement.executeUpdate(
            f"INSERT INTO {table} ({', '.join(quote_identifier(spark, url, name) for name in data_df.columns)}) "
            f"SELECT DISTINCT {', '.join(map(staged_col, data_df.columns))} FROM {staging_table} "
            f"WHERE {quote_identifier(spark, url, 'is_tombstone')} = 0"
        )
        statement.executeUpdate(f"DROP TABLE {staging_table}")


@contextmanager
def _transaction(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str]
) -> Iterator:
    """Yield a JDBC statement inside a transaction, using the same connection factory as Spark's writer."""
    jvm = spark._jvm
    settings = jvm.PythonUtils.toScalaMap({**properties, "url": url, "dbtable": table})
    options = getattr(
        jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
    )(settings)
    connection = dialect(spark, url).createConnectionFactory(options).apply(-1)
    try:
        connection.setAutoCommit(False)
        yield connection.createStatement()
        connection.commit()
    finally:
        connection.rollback()
        connection.close()
