"""Declared schemas and readers for stored tables, including key lookups and day-partition scans."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.jdbc import jdbc_scan

SCHEMAS = {
    "app_log": "seq bigint, arrived_at timestamp, device_key string, file_name string, payload string",
    "db_changes": "seq bigint, arrived_at timestamp, payload string",
    "rule_changes": "seq bigint, arrived_at timestamp, payload string",
    "dim_base_category": "id string, category_level int, name string, parent_id string",
    "dim_base_dic": "dic_code string, dic_name string, parent_code string",
    "dim_base_province": "id string, name string",
    "dim_base_trademark": "id string, tm_name string",
    "dim_sku_info": "id string, sku_name string, spu_id string, category3_id string, tm_id string, price string",
    "dim_spu_info": "id string, spu_name string, description string, category3_id string, tm_id string",
    "routing_rules": """source_table string, rule_kind string, source_type string, sink_table string,
        sink_columns string, sink_family string, sink_row_key string""",
    "word_files": "file_path string, content string",
    "listing_pages": "page_id bigint, url string, fetched_at timestamp, html string",
}

DIMENSIONS = tuple(name for name in SCHEMAS if name.startswith("dim_"))

# Category ids are not unique across the three levels. Every other dimension is keyed by its first column.
KEYED_DIMENSIONS = tuple(name for name in DIMENSIONS if name != "dim_base_category")


def read_table(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read the Parquet table at `path`, applying the schema declared under `schema_name` if there is one."""
    return (
        spark.read.schema(SCHEMAS[schema_name])
        if schema_name in SCHEMAS
        else spark.read
    ).parquet(path)


def read_source_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a source database table from a Parquet export or a JDBC URL.

    JDBC reads are partitioned across tasks when the table has an `id` column.
    """
    if not location.startswith("jdbc:"):
        return read_table(spark, location, name)
    query = f"SELECT * FROM {name}"
    columns = {
        column.lower(): column for column in jdbc_scan(spark, location, query).columns
    }
    return jdbc_scan(spark, location, query, split_by=columns.get("id")).toDF(*columns)


def read_rules(spark: SparkSession, location: str) -> DataFrame:
    """Read the initial routing rules, before any rule change is applied. See `read_source_table`."""
    return read_source_table(spark, location, "routing_rules")


class TableFolder:
    """A folder of tables, each stored as a file or folder named `NAME.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)


def dim_scan(dim_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a dimension on all columns of `keys_df`, which may be large and contain duplicates."""
    return dim_df.join(keys_df.distinct(), keys_df.columns, "left_semi")


def preview_rows(dim_df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the first `limit` rows ordered by `key`, with a 1-based `position` column."""
    row = F.struct(key, *(name for name in dim_df.columns if name != key))
    preview_df = (
        dim_df.orderBy(key)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )
    return preview_df.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("position"), "col.*"
    )


def partition_scan(
    df: DataFrame, first_day: str, last_day: str, partition_col: str = "ds"
) -> DataFrame:
    """Filter to an inclusive range of day partitions. Partition pruning skips the files of all other days."""
    return df.filter(F.col(partition_col).between(first_day, last_day))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact row count of each table, including empty tables."""
    counts = (
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_ct"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)
