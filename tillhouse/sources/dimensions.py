"""Dimension lookups against stored tables or tables maintained by the dimension sync job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.keyed import partial_update, with_field_timestamps
from tillhouse.sinks.dimensions import DimensionStore
from tillhouse.sources.tables import SCHEMAS, TableFolder, dim_scan
from tillhouse.storage import Location

# One or more directories, searched in order. Each contains stored tables or the output of the dimension sync.
Dimensions = Sequence[str] | str

_CATEGORIES = "dim_base_category"
_CATEGORY_LEVELS = (1, 2, 3)


def read_dimension(
    spark: SparkSession, dimensions: Dimensions, name: str, ids: DataFrame | None = None
) -> DataFrame:
    """Read a dimension's current rows from the first directory that contains it, optionally filtered by `ids`.

    Streaming jobs call this in every micro-batch to pick up changes without a restart.
    """
    folders = [dimensions] if isinstance(dimensions, str) else dimensions
    synced_levels = []
    for folder in folders:
        stored = TableFolder(spark, folder)
        dim_store = DimensionStore(spark, folder)
        if Location(spark, stored.path(name)).exists():
            dim_df = (
                _merge_categories([*synced_levels, stored.table(name)])
                if synced_levels
                else stored.table(name)
            )
            return _filter_by_ids(dim_df, ids)
        if name in dim_store.sinks():
            return dim_store.table(name, StructType.fromDDL(SCHEMAS[name]), ids)
        if name == _CATEGORIES:
            synced_levels += _category_levels(dim_store)
    if synced_levels:
        return _filter_by_ids(_merge_categories(synced_levels), ids)
    raise FileNotFoundError(f"no dimension {name} in {', '.join(folders)}")


def _filter_by_ids(dim_df: DataFrame, ids: DataFrame | None) -> DataFrame:
    return dim_df if ids is None else dim_scan(dim_df, ids)


def _category_levels(dim_store: DimensionStore) -> list[DataFrame]:
    """Read each synced category level into a common hierarchy schema.

    The sync mirrors the shop database, which has one table per category level.
    """

    def read_level(level: int) -> DataFrame:
        schema = StructType.fromDDL(
            f"id string, name string, category{level - 1}_id string"
        )
        df = dim_store.table(f"{_CATEGORIES}{level}", schema).toDF(
            "id", "name", "parent_id"
        )
        return df.withColumn("category_level", F.lit(level))

    sinks = dim_store.sinks()
    return [
        read_level(level)
        for level in _CATEGORY_LEVELS
        if f"{_CATEGORIES}{level}" in sinks
    ]


def _merge_categories(category_dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge categories, taking each name and parent from the first DataFrame that provides a value."""
    ranked = union_by_name(
        *(
            df.withColumn("precedence", F.lit(-index))
            for index, df in enumerate(category_dfs)
        )
    )
    versioned = with_field_timestamps(
        ranked, ["name", "parent_id"], order=["precedence"]
    )
    return partial_update(versioned, ["id", "category_level"]).drop("stamps")
