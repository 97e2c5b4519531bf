"""Daily revenue per brand, using dimensions that change while the job runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, union_by_name, semi_join
from tillhouse.operators.keyed import latest
from tillhouse.plans import revenue
from tillhouse.plans.orders import ORDER_TABLES
from tillhouse.sinks.dimensions import DimensionStore, dim_upsert
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.changes import read_writes
from tillhouse.sources.tables import TableFolder
from tillhouse.streaming.dimensions import DimensionSync
from tillhouse.streaming.history import append_history
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.orders import ENTRY_ORDER, ORDER_LINES, write_line_versions
from tillhouse.streaming.routing import RuleFeed
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.state import Revision, StateTable, accumulate, merge

BRAND_REVENUE = TableSpec(
    "date_id string, trademark_id string, trademark_name string, order_ct bigint, order_amount decimal(26,2)",
    key=("date_id", "trademark_id"),
)

_SKUS = "dim_sku_info"
_BRANDS = "dim_base_trademark"

_BRANDED_LINES = StateTable("lines", ("id",))
_BRAND_ORDERS = StateTable("orders", ("order_id", *BRAND_REVENUE.key))


def brand_revenue_job(
    run: StreamRun,
    changes: str,
    routing_rules: str,
    rule_changes: str,
    dimensions: str,
    output: str,
) -> UpsertTable:
    """Maintain daily revenue per brand, consistent with the SKU and brand dimensions updated by the same stream.

    Each micro-batch updates the dimensions, order lines and aggregates together, in the `dimensions`,
    `order_lines` and `revenue` folders of `output`. When a SKU changes brand, its historical revenue is
    reattributed to the new brand.
    """
    rule_feed = RuleFeed(run, routing_rules, rule_changes)
    seed_paths = {
        name: TableFolder(run.spark, dimensions).path(name) for name in (_SKUS, _BRANDS)
    }
    store = DimensionStore(run.spark, f"{output}/dimensions")
    sync = DimensionSync(
        rule_feed, changes, store, seeds=seed_paths, only=list(seed_paths)
    )
    fact_table = UpsertTable(run.spark, f"{output}/order_lines", ORDER_LINES)
    revenue_table = UpsertTable(run.spark, f"{output}/revenue", BRAND_REVENUE)

    def aggregate_batch(batch: MicroBatch) -> None:
        sync.apply(batch)
        write_line_versions(batch, read_writes(batch.rows, ORDER_TABLES), fact_table)
        line_revision = _rebrand_lines(batch, fact_table.committed(batch.id), sync)
        totals = accumulate(
            batch, _BRAND_ORDERS, line_revision.map(revenue.brand_order_totals)
        ).map(revenue.brand_totals)
        names_df = _read_dimension_column(
            sync, _BRANDS, "tm_name", before=batch.id + 1
        ).toDF("trademark_id", "trademark_name")
        # With one row per day and brand, the table is small enough to rejoin the brand names on every batch.
        accumulate(
            batch,
            revenue_table,
            totals,
            by=(),
            describe=lambda df: lookup(df, names_df, ["trademark_id"]),
        )

    run.consume(rule_feed.waking(run.messages(changes)), output, aggregate_batch)
    return revenue_table


def _affects_column(column: str) -> Column:
    """Return a predicate matching cells that set `column` or delete the row."""
    return F.col("column_name").isNull() | (F.col("column_name") == column)


def _read_dimension_column(
    sync: DimensionSync,
    sink: str,
    column: str,
    before: int,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Read a dimension column as of just before commit `before`, optionally restricted to `row_keys`.

    Falls back to the seed data while the dimension has no routing rule.
    """
    if sink in sync.store.sinks(before):
        cells_df = sync.store.written_cells(sink, row_keys, before)
    else:
        cells_df = (
            sync.seed_cells(sink)
            if row_keys is None
            else semi_join(sync.seed_cells(sink), row_keys)
        )
    return dim_upsert(cells_df.filter(_affects_column(column))).select(
        "row_key", "cell_value"
    )


def _find_rebranded_skus(batch: MicroBatch, sync: DimensionSync) -> DataFrame:
    """Return the SKUs whose brand changed in this batch.

    Only SKUs written by the batch need comparing, unless the routing rule also changed.
    """
    old_sink, new_sink = (
        sync.store.sinks(before).get(_SKUS) for before in (batch.id, batch.id + 1)
    )
    affected_keys = None
    if old_sink == new_sink:
        cells_df = (
            sync.store.committed_cells(_SKUS, batch.id)
            if new_sink
            else sync.seed_cells(_SKUS).limit(0)
        )
        affected_keys = cells_df.filter(_affects_column("tm_id")).select("row_key")
    old_df, new_df = (
        _read_dimension_column(sync, _SKUS, "tm_id", before, affected_keys)
        for before in (batch.id, batch.id + 1)
    )
    diff_df = (
        union_by_name(old_df, new_df)
        .groupBy("row_key", "cell_value")
        .count()
        .filter(F.col("count") == 1)
    )
    return batch.stage(diff_df.select(F.col("row_key").alias("sku_id")))


def _rebrand_lines(
    batch: MicroBatch, line_versions_df: DataFrame, sync: DimensionSync
) -> Revision:
    """Assign brands to the batch's order lines, and update the stored lines of SKUs whose brand changed."""
    lines_df = line_versions_df.select(
        "id", *ENTRY_ORDER, "sku_id", "order_id", "date_id", "split_total_amount"
    )
    brand_cols = {
        "trademark_id": F.lit(None).cast("string"),
        "branded_at": F.lit(batch.id).cast("bigint"),
    }
    state = _BRANDED_LINES.table(batch, lines_df.withColumns(brand_cols))
    sku_index = append_history(
        batch,
        "lines_by_sku",
        lines_df.select("sku_id", "id"),
        is_staged=True,
        sku_id=F.col("sku_id"),
    )
    if not batch.is_first:
        affected_ids = batch.stage(
            sku_index.past(_find_rebranded_skus(batch, sync)).select("id")
        )
        lines_df = batch.stage(
            union_by_name(
                lines_df,
                state.rows(affected_ids, before=batch.id).select(*lines_df.columns),
            )
        )
    brands_df = _read_dimension_column(
        sync,
        _SKUS,
        "tm_id",
        batch.id + 1,
        lines_df.select(F.col("sku_id").alias("row_key")),
    )
    enriched_df = lookup(
        latest(lines_df, ["id"], ENTRY_ORDER),
        brands_df.toDF("sku_id", "trademark_id"),
        ["sku_id"],
    )
    updates_df = enriched_df.withColumn("branded_at", brand_cols["branded_at"])
    return merge(
        batch,
        state,
        updates_df,
        lambda df: latest(df, ["id"], (*ENTRY_ORDER, "branded_at")),
    )
