"""Reconcile the summary tables maintained by the streaming jobs against their source facts."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.plans import reconciliation
from tillhouse.sinks.snapshots import replace_table
from tillhouse.sinks.upserts import UpsertTable
from tillhouse.sources.logs import read_page_topic
from tillhouse.sources.topics import read_topic
from tillhouse.storage import ScratchDir

logger = logging.getLogger(__name__)

# Maps each fact type to a function that reads it from a path and computes its daily totals.
_DAILY_TOTALS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "order_lines": lambda spark, path: reconciliation.compute_daily_order_totals(
        UpsertTable.open(spark, path).read()
    ),
    "cart_adds": lambda spark, path: reconciliation.compute_daily_cart_totals(
        UpsertTable.open(spark, path).changelog()
    ),
    "pages": lambda spark, path: reconciliation.compute_daily_view_totals(
        read_page_topic(read_topic(spark, path))
    ),
}


def reconcile_job(
    spark: SparkSession,
    kind: str,
    fact: str,
    summaries: Mapping[str, str],
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Compare the daily totals of summary tables, given by name and path, with their source fact table.

    `kind` is the type of `fact`: 'order_lines', 'cart_adds' or 'pages'. Run this after the summaries have caught up,
    or their latest days will differ. The report is always written; if `strict` is set, any mismatch then fails the job.
    """
    if kind not in _DAILY_TOTALS or not summaries:
        raise ValueError(
            f"name at least one summary, and one of the kinds {', '.join(_DAILY_TOTALS)}"
        )
    with ScratchDir(spark) as scratch:
        fact_totals = scratch.stage(_DAILY_TOTALS[kind](spark, fact))

        def reconcile_summary(name: str) -> DataFrame:
            daily_results = reconciliation.reconcile(
                UpsertTable.open(spark, summaries[name]).read(), fact_totals
            )
            return daily_results.select(F.lit(name).alias("summary"), "*")

        report = replace_table(
            union_by_name(*map(reconcile_summary, summaries)), output
        )
    if mismatch_ct := report.filter(~F.col("agrees")).count():
        message = f"{mismatch_ct} daily totals differ from {fact}; see {output}"
        if strict:
            raise ValueError(message)
        logger.warning(message)
    return report
