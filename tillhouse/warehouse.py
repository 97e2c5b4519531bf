"""The standard warehouse: the core jobs wired together over one folder layout.

ods/          the ingested change log, organized so that each job reads only its own source tables
dim/          dimension tables and word lists
dwd/          facts: one row or message per business event
dws/          summaries: counts and amounts per window
checkpoints/  each job's progress and state, under the job's name
"""

from collections.abc import Callable, Sequence
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.batch.tables import lexicon_load_job
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.reconciliation import summary_totals
from tillhouse.session import run_concurrently
from tillhouse.sinks.commits import commit, commit_folder, commit_ids, read_folders
from tillhouse.sinks.topics import routed_topic
from tillhouse.sinks.upserts import UpsertTable
from tillhouse.sources.tables import KEYED_DIMENSIONS, TableFolder
from tillhouse.storage import Location
from tillhouse.streaming import (
    carts,
    changelog,
    comments,
    logs,
    orders,
    refunds,
    revenue,
    routing,
    traffic,
    users,
)
from tillhouse.streaming.dimensions import dim_sync_job
from tillhouse.streaming.ingest import cdc_ingest_job
from tillhouse.streaming.run import StreamRun
from tillhouse.streaming.search import KEYWORD_WINDOW, keyword_window_job

# Summary tables that dashboards read, keyed by their folder name in `dws`.
SERVING_TABLES = {
    "traffic_window": traffic.TRAFFIC_WINDOW,
    "home_detail_uv_window": traffic.HOME_DETAIL_WINDOW,
    "login_window": users.LOGIN_WINDOW,
    "keyword_window": KEYWORD_WINDOW,
    "cart_add_uu_window": carts.CART_ADD_UU_WINDOW,
    "province_order_window": revenue.PROVINCE_ORDER_WINDOW,
    "sku_order_window": revenue.SKU_ORDER_WINDOW,
}


class Step:
    """A streaming job with its inputs, options and target layer."""

    def __init__(self, layer: str, job: Callable, *inputs: object, **options: object):
        self.layer = layer
        self.name = job.__name__.removesuffix("_job")
        self._job = job
        self._inputs = inputs
        self._options = options

    def run(
        self,
        spark: SparkSession,
        root: str,
        checkpoints: str | None = None,
        **stream_options: object,
    ) -> None:
        """Run the job in the warehouse at `root`, passing `stream_options` to its `StreamRun`."""
        run = StreamRun(
            spark,
            f"{checkpoints or f'{root}/checkpoints'}/{self.name}",
            **stream_options,
        )
        self._job(
            run,
            *self._inputs,
            output=f"{root}/{self.layer}/{self.name}",
            **self._options,
        )


def warehouse_job(
    spark: SparkSession,
    tables: str,
    output: str,
    database: str = "warehouse",
    max_bytes: int | None = None,
    stored_dimensions: bool = False,
    interval: str | None = None,
) -> None:
    """Incrementally update every dimension, fact and summary table from a folder of raw tables.

    Each job processes only data that has arrived since its last run, so this can be scheduled, and rerun
    after a failure. With an `interval`, all jobs then keep streaming until one of them fails.
    Name lookups use the synced dimensions, or the stored tables if `stored_dimensions` is set, which makes
    a rebuild reproducible.
    """
    raw_tables = TableFolder(spark, tables)
    dimension_paths = (
        [tables] if stored_dimensions else [f"{output}/dim/dim_sync", tables]
    )
    step_groups = _build_step_groups(raw_tables, output, dimension_paths, database)
    lexicon_load_job(spark, raw_tables.path("word_files"), f"{output}/dim/lexicon")
    for steps in step_groups:
        run_steps(spark, steps, output, max_bytes=max_bytes)
    if interval:
        run_steps(
            spark,
            [step for steps in step_groups for step in steps],
            output,
            max_bytes=max_bytes,
            interval=interval,
        )


def summaries_job(
    spark: SparkSession,
    log: str,
    changes: str,
    tables: str,
    output: str,
    checkpoints: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Incrementally update only the seven serving tables from the two raw topics, and record their daily totals.

    Each call is one round: it processes new data through the shared upstream jobs (log split, cart adds and
    order lines). `tables` is the folder containing the word files and dimensions.
    Returns the totals of all rounds so far. A failed round commits no totals, and the next call completes it.
    """
    chains = [
        ([Step("dwd", logs.log_split_job, log)], _page_summary_steps(output)),
        ([Step("dwd", carts.cart_add_fact_job, changes)], _cart_summary_steps(output)),
        (
            [Step("dwd", orders.order_detail_fact_job, changes)],
            _order_summary_steps(output, [tables]),
        ),
    ]
    lexicon_load_job(
        spark, TableFolder(spark, tables).path("word_files"), f"{output}/dim/lexicon"
    )
    run_chains(spark, chains, output, checkpoints=checkpoints, max_bytes=max_bytes)

    summaries = {
        name: UpsertTable(spark, f"{output}/dws/{name}", layout)
        for name, layout in SERVING_TABLES.items()
    }
    totals_dir = Location(spark, f"{output}/round_totals")
    round_no = max(commit_ids(totals_dir), default=0) + 1
    totals_df = union_by_name(
        *map(
            summary_totals,
            summaries,
            run_concurrently(spark, [table.read for table in summaries.values()]),
        )
    )
    totals_df = totals_df.select(F.lit(round_no).alias("round_no"), "*")
    commit(totals_df.write.format("parquet"), totals_dir, round_no)
    return read_folders(
        spark,
        totals_df.schema,
        [
            commit_folder(totals_dir, commit_id).path
            for commit_id in commit_ids(totals_dir)
        ],
    )


def run_steps(
    spark: SparkSession, steps: Sequence[Step], root: str, **run_options: object
) -> None:
    """Run steps concurrently. If one fails, stop the others so that the failure cannot go unnoticed."""
    run_chains(spark, [[steps]], root, **run_options)


def run_chains(
    spark: SparkSession,
    chains: Sequence[Sequence[Sequence[Step]]],
    root: str,
    **run_options: object,
) -> None:
    """Run chains concurrently, each as a sequence of groups of concurrent steps. Any failure stops all chains."""
    stop_event = Event()

    def run_chain(chain: Sequence[Sequence[Step]]) -> None:
        for steps in chain:
            if not stop_event.is_set():
                run_concurrently(
                    spark,
                    [
                        partial(step.run, spark, root, stop=stop_event, **run_options)
                        for step in steps
                    ],
                    stop_event.set,
                )

    run_concurrently(
        spark,
        [partial(run_chain, chain) for chain in chains],
        on_failure=stop_event.set,
    )


def _build_step_groups(
    raw_tables: TableFolder, root: str, dimension_paths: Sequence[str], database: str
) -> list[list[Step]]:
    """Return step groups in dependency order. Each reads only the raw tables and the output of earlier groups."""
    rule_paths = raw_tables.path("routing_rules"), raw_tables.path("rule_changes")
    seed_paths = {name: raw_tables.path(name) for name in KEYED_DIMENSIONS}
    changes_path = f"{root}/ods/cdc_ingest"
    lexicon_path = f"{root}/dim/lexicon"
    order_lines_path = f"{root}/dwd/order_detail_fact"
    ingest_steps = [
        Step("ods", cdc_ingest_job, raw_tables.path("db_changes"), start_mode="latest"),
        Step("dwd", logs.log_split_job, raw_tables.path("app_log")),
    ]
    cdc_steps = [
        Step(
            "dim",
            dim_sync_job,
            changes_path,
            *rule_paths,
            seeds=seed_paths,
            database=database,
        ),
        Step("dwd", routing.fact_routing_job, changes_path, *rule_paths),
        Step("dwd", changelog.change_audit_log_job, changes_path),
        Step("dwd", carts.cart_add_fact_job, changes_path),
        Step("dwd", carts.cart_daily_snapshot_job, changes_path, database=database),
        Step("dwd", orders.order_detail_fact_job, changes_path),
        Step("dws", users.payment_user_window_job, changes_path),
    ]
    enrichment_steps = [
        Step("dwd", orders.order_cancel_fact_job, changes_path, order_lines_path),
        Step(
            "dwd",
            orders.payment_success_fact_job,
            changes_path,
            order_lines_path,
            dimension_paths,
        ),
        Step("dwd", refunds.order_refund_fact_job, changes_path, dimension_paths),
        Step("dwd", refunds.refund_payment_fact_job, changes_path, dimension_paths),
        Step("dwd", comments.comment_fact_job, changes_path, dimension_paths),
        Step("dwd", comments.comment_order_wide_job, changes_path, dimension_paths),
    ]
    downstream_steps = [
        Step(
            "dwd",
            comments.comment_moderation_job,
            f"{root}/dwd/comment_order_wide",
            lexicon_path,
        ),
        *_page_summary_steps(root),
        *_cart_summary_steps(root),
        *_order_summary_steps(root, dimension_paths),
        Step("dws", routing.routed_fact_window_job, f"{root}/dwd/fact_routing"),
    ]
    return [ingest_steps, cdc_steps, enrichment_steps, downstream_steps]


def _page_summary_steps(root: str) -> list[Step]:
    page_topic = routed_topic(f"{root}/dwd/log_split", "page")
    return [
        Step("dws", traffic.traffic_window_job, page_topic),
        Step("dws", traffic.home_detail_uv_window_job, page_topic),
        Step("dws", users.login_window_job, page_topic),
        Step("dws", keyword_window_job, page_topic, f"{root}/dim/lexicon"),
    ]


def _cart_summary_steps(root: str) -> list[Step]:
    return [Step("dws", carts.cart_add_uu_window_job, f"{root}/dwd/cart_add_fact")]


def _order_summary_steps(root: str, dimension_paths: Sequence[str]) -> list[Step]:
    order_lines_path = f"{root}/dwd/order_detail_fact"
    return [
        Step(
            "dws", revenue.province_order_window_job, order_lines_path, dimension_paths
        ),
        Step("dws", revenue.sku_order_window_job, order_lines_path, dimension_paths),
    ]
