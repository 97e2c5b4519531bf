"""Read query results from a relational database over JDBC."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Disable predicate pushdown because the database may ignore case or padding when comparing strings.
_SCAN_PROPERTIES = {"fetchsize": "10000", "pushDownPredicate": "false"}


def jdbc_scan(
    spark: SparkSession,
    url: str,
    query: str,
    split_by: str | None = None,
    splits: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the result of `query` from the database at `url`.

    Without `split_by`, the read uses a single partition, which suits rule tables. Otherwise it is
    range-partitioned on that string or numeric result column into at most `splits` partitions.
    """
    table = f"({query}) scanned"
    properties = {**_SCAN_PROPERTIES, **(properties or {})}
    if split_by is None:
        return spark.read.jdbc(url, table, properties=properties)
    column = quote_identifier(spark, url, split_by)
    bounds = _range_bounds(spark, url, table, column, splits, properties)
    return spark.read.jdbc(
        url, table, predicates=range_predicates(column, bounds), properties=properties
    )


def is_derby(url: str) -> bool:
    """Return whether `url` points to Derby, Spark's bundled embedded database, which has limited SQL support."""
    return url.startswith("jdbc:derby:")


def dialect(spark: SparkSession, url: str):
    """Return Spark's `JdbcDialect` for the database at `url`."""
    return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)


def quote_identifier(spark: SparkSession, url: str, name: str) -> str:
    """Quote a column name using the dialect of the database at `url`."""
    return dialect(spark, url).quoteIdentifier(name)


def _range_bounds(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    splits: int,
    properties: dict[str, str],
) -> list[str]:
    """Return up to `splits - 1` partition bounds, as SQL literals, that divide the rows evenly by `column`.

    The bounds are selected and sorted in the database so that they follow its string collation.
    """

    def run_query(query: str) -> list:
        return spark.read.jdbc(
            url, f"({query}) answer", properties=properties
        ).collect()

    stride = (
        int(run_query(f"SELECT COUNT({column}) AS filled FROM {table}")[0][0]) // splits
        + 1
    )
    values_sql = f"SELECT {column} AS bound FROM {table} WHERE {column} IS NOT NULL"
    if is_derby(url):
        # Derby's ROW_NUMBER() only follows input order, so sort in a subquery.
        numbered_sql = f"SELECT ROW_NUMBER() OVER () AS place, bound FROM ({values_sql} ORDER BY 1) sorted"
    else:
        numbered_sql = f"SELECT ROW_NUMBER() OVER (ORDER BY bound) AS place, bound FROM ({values_sql}) unsorted"
    bounds = sorted(
        run_query(
            f"SELECT place, bound FROM ({numbered_sql}) numbered WHERE MOD(place, {stride}) = 0"
        )
    )
    return [
        "'" + bound.replace("'", "''") + "'" if isinstance(bound, str) else str(bound)
        for _, bound in bounds
    ]


def range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build non-overlapping range predicates that cover every row, including those where `column` is null."""
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} > {low} AND {column} <= {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} <= {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} > {bounds[-1]}",
    ]
