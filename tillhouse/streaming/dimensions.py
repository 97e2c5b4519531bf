"""Streaming jobs that sync dimension tables from the CDC stream."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.plans.rules import route_dims, route_hashed_dims, unpivot_dimension
from tillhouse.sinks.catalog import Database
from tillhouse.sinks.dimensions import DimensionStore
from tillhouse.sinks.topics import topic_sink
from tillhouse.sources.changes import read_changes, read_envelopes
from tillhouse.sources.tables import read_table
from tillhouse.sources.topics import read_topic
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.routing import RuleFeed
from tillhouse.streaming.run import StreamRun


@dataclass(frozen=True)
class DimensionSync:
    """Applies micro-batches from the `changes` topic to a dimension store.

    route: converts change events to dimension cells using the routing rules.
    seeds: maps each seeded sink to the path of the table holding its initial data.
    only: the sinks to sync; if empty, every sink named in the rules.
    database: optional database in which to register the tables as views.
    """

    feed: RuleFeed
    changes: str
    store: DimensionStore
    route: Callable[[DataFrame, DataFrame], DataFrame] = route_dims
    seeds: Mapping[str, str] = field(default_factory=dict)
    only: Sequence[str] = ()
    database: str | None = None

    def apply(self, batch: MicroBatch) -> None:
        """Create and drop tables to match the active rules, then write the batch's cells.

        New tables and tables whose rules changed are backfilled from their seed and the full topic. Cells
        are merged by version, so a change that appears in both the backfill and a batch is applied idempotently.
        """
        spark = self.feed.run.spark
        routes = self.feed.in_force(batch, "dim")
        if self.only:
            routes = routes.to_sinks(self.only)
        sinks = self.store.sync_dim_tables(routes.by_sink(), batch.id)
        backfill_sinks = [
            name for name, sink in sinks.items() if sink.built_at == batch.id
        ]

        cell_dfs = [
            self.route(read_changes(batch.rows, routes.source_tables()), routes.table)
        ]
        cell_dfs += [
            self.seed_cells(name) for name in backfill_sinks if name in self.seeds
        ]
        if backfill_sinks and not batch.is_first:
            backfill_routes = routes.to_sinks(backfill_sinks)
            history_df = read_changes(
                read_topic(spark, self.changes), backfill_routes.source_tables()
            )
            cell_dfs.append(self.route(history_df, backfill_routes.table))
        self.store.write(union_by_name(*cell_dfs), batch.id)
        self.register(since=batch.id)

    def register(self, since: int | None = None) -> None:
        """Refresh the catalog views if a database is configured."""
        if self.database:
            self.store.register(Database(self.feed.run.spark, self.database), since)

    def seed_cells(self, sink: str) -> DataFrame:
        """Read a sink's seed table and unpivot it into cells."""
        return unpivot_dimension(
            read_table(self.feed.run.spark, self.seeds[sink], sink), sink
        )


def dim_sync_job(
    run: StreamRun,
    changes: str,
    routing_rules: str,
    rule_changes: str,
    output: str,
    seeds: Mapping[str, str] | None = None,
    database: str | None = None,
) -> DimensionStore:
    """Maintain one keyed table per dimension rule, merging changes at the cell level and applying deletes.

    `seeds` maps sinks to the tables holding their initial data. If `database` is set, every table is also
    registered there as a view.
    """
    feed = RuleFeed(run, routing_rules, rule_changes)
    sync = DimensionSync(
        feed,
        changes,
        DimensionStore(run.spark, output),
        seeds=seeds or {},
        database=database,
    )
    sync.register()
    run.consume(feed.waking(run.messages(changes)), output, sync.apply)
    return sync.store


def dim_sync_hashed_job(
    run: StreamRun,
    changes: str,
    routing_rules: str,
    rule_changes: str,
    output: str,
    copy: str,
    database: str | None = None,
) -> DimensionStore:
    """Sync dimensions using hashed row keys, ignoring deletes, and forward every change to the `copy` topic."""
    feed = RuleFeed(run, routing_rules, rule_changes)
    sync = DimensionSync(
        feed,
        changes,
        DimensionStore(run.spark, output),
        route_hashed_dims,
        database=database,
    )
    sync.register()
    run.claim(copy)

    def process_batch(batch: MicroBatch) -> None:
        topic_sink(
            read_envelopes(batch.rows).withColumn("subject", F.col("source_table")),
            copy,
            batch.id,
        )
        sync.apply(batch)

    run.consume(feed.waking(run.messages(changes)), output, process_batch)
    return sync.store
