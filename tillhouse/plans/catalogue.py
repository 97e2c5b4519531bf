"""Dimension lookups for fact tables: code names, the product hierarchy and SKU history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import money
from tillhouse.operators.joins import lookup, union_by_name
from tillhouse.operators.keyed import latest
from tillhouse.operators.ordered import with_next, with_previous
from tillhouse.operators.temporal import as_of_join
from tillhouse.sources.changes import ALL_OPS, cdc_select, field

HIERARCHY_TABLES = (
    "dim_sku_info",
    "dim_spu_info",
    "dim_base_trademark",
    "dim_base_category",
)
HIERARCHY_COLUMNS = tuple(
    f"{level}_{suffix}"
    for level in ("sku", "spu", "trademark", "category3", "category2", "category1")
    for suffix in ("id", "name")
)


def with_code_name(
    df: DataFrame,
    dictionary: DataFrame,
    code_col: str,
    name_col: str,
    how: str = "inner",
) -> DataFrame:
    """Look up `code_col` in the dictionary and add its name as `name_col`. Unknown codes are dropped by default."""
    return lookup(
        df,
        dictionary.select(
            F.col("dic_code").alias(code_col), F.col("dic_name").alias(name_col)
        ),
        [code_col],
        how,
    )


def skus(sku_info: DataFrame) -> DataFrame:
    """Return the SKU dimension with fact table column names and a decimal price."""
    renamed = sku_info.withColumnsRenamed({"id": "sku_id", "tm_id": "trademark_id"})
    return renamed.withColumn("price", money(F.col("price")))


def with_product_name(df: DataFrame, spu_info: DataFrame) -> DataFrame:
    """Add `spu_name` by joining on `spu_id`. An SPU is the parent product of its SKU variants."""
    return lookup(
        df, spu_info.select(F.col("id").alias("spu_id"), "spu_name"), ["spu_id"]
    )


def with_brand_name(df: DataFrame, trademarks: DataFrame) -> DataFrame:
    """Add `trademark_name` by joining on `trademark_id`."""
    return lookup(
        df,
        trademarks.select("id", "tm_name").toDF("trademark_id", "trademark_name"),
        ["trademark_id"],
    )


def with_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category hierarchy for `category3_id`. The small tree is flattened first, so `df` is joined only once."""

    def select_level(level: int) -> DataFrame:
        columns = (
            f"category{level}_id",
            f"category{level}_name",
            f"category{level - 1}_id",
        )
        return (
            categories.filter(F.col("category_level") == level)
            .select("id", "name", "parent_id")
            .toDF(*columns)
        )

    hierarchy = lookup(
        lookup(select_level(3), select_level(2), ["category2_id"]),
        select_level(1).drop("category0_id"),
        ["category1_id"],
    )
    return lookup(df, hierarchy, ["category3_id"])


def sku_hierarchy(
    sku_info: DataFrame,
    spu_info: DataFrame,
    trademarks: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return each SKU with its product, brand and three category levels.

    An unmatched foreign key leaves the attributes of that level and its ancestors null.
    """
    enriched = with_brand_name(with_product_name(skus(sku_info), spu_info), trademarks)
    return with_categories(enriched, categories).select(*HIERARCHY_COLUMNS)


def get_sku_state_changes(sku_info: DataFrame, changes: DataFrame) -> DataFrame:
    """Return changes to each SKU's name, brand, category or price, skipping no-op updates.

    The stored dimension provides the initial state at time 0. A null `state` marks a delete.
    """

    def build_state(get_column: Callable[[str], Column]) -> Column:
        string_columns = (
            get_column(name).alias(name)
            for name in ("sku_name", "tm_id", "category3_id")
        )
        return F.struct(*string_columns, money(get_column("price")).alias("price"))

    initial = sku_info.select(
        F.col("id").alias("sku_id"),
        F.lit(0).alias("ts_ms"),
        build_state(F.col).alias("state"),
    )
    new_state = F.when(F.col("op") != "d", build_state(field))
    sku_changes = cdc_select(
        changes, "sku_info", ALL_OPS, sku_id=field("id"), state=new_state
    )
    states = union_by_name(
        initial, sku_changes.dropna(subset=["sku_id"])
    ).withColumnRenamed("ts_ms", "valid_from_ms")
    states = latest(states, ["sku_id", "valid_from_ms"], ["seq"]).drop("seq")
    lagged = with_previous(states, ["sku_id"], ["valid_from_ms"], ["state"])
    return lagged.filter(~F.col("state").eqNullSafe(F.col("previous.state"))).drop(
        "previous"
    )


def sku_history(sku_info: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each SKU.

    `valid_from_ms` is inclusive. `valid_to_ms` is exclusive, and null for the current version.
    """
    versions = with_next(
        get_sku_state_changes(sku_info, changes),
        ["sku_id"],
        ["valid_from_ms"],
        ["valid_from_ms"],
    )
    valid_to = F.col("next.valid_from_ms").alias("valid_to_ms")
    return versions.filter(F.col("state").isNotNull()).select(
        "sku_id", "valid_from_ms", valid_to, "state.*"
    )


def order_price_as_of(order_lines: DataFrame, states: DataFrame) -> DataFrame:
    """Compare each order line with the list price from `get_sku_state_changes` as of the line's event time."""
    prices = states.select(
        "sku_id",
        "valid_from_ms",
        "state.price",
        F.col("state").isNotNull().alias("is_listed"),
    )
    order_lines = order_lines.select(
        "id", "sku_id", "ts_ms", "sku_num", "split_original_amount"
    )
    priced = as_of_join(
        order_lines, prices, ["sku_id"], F.col("ts_ms"), ["valid_from_ms"], "listing"
    )
    price_gap = F.col("split_original_amount") - F.col("sku_num") * F.col(
        "listing.price"
    )
    return priced.select(
        "id",
        "sku_id",
        "ts_ms",
        "split_original_amount",
        F.col("listing.price").alias("list_price"),
        F.when(F.col("listing.is_listed"), F.col("listing.valid_from_ms")).alias(
            "valid_from_ms"
        ),
        price_gap.cast("decimal(38,4)").alias("price_gap"),
    )
