"""Jobs driven by routing rules. Rules take effect between micro-batches, without a restart."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.payloads import FIELD_MAP_TYPE
from tillhouse.operators.keyed import EVENT_ORDER
from tillhouse.operators.windows import WINDOW, WINDOW_COLUMNS
from tillhouse.plans import rules
from tillhouse.sinks.commits import INITIAL_LOAD, commit, read_folders
from tillhouse.sinks.topics import json_payload, routed_sink
from tillhouse.sinks.upserts import TableSpec, UpsertTable
from tillhouse.sources.changes import read_changes
from tillhouse.sources.messages import parse_trusted_payloads
from tillhouse.sources.tables import read_rules
from tillhouse.sources.topics import read_topic
from tillhouse.streaming.micro_batch import MicroBatch
from tillhouse.streaming.run import StreamRun, with_trigger_stream
from tillhouse.streaming.state import Revision, StateTable, accumulate

# Each rule maps to a table or topic, so exceeding this limit indicates that the rule tables are corrupt.
MAX_RULES = 100_000

ROUTED_FACT_SCHEMA = f"seq bigint, source_type string, sink_table string, ts_ms bigint, data {FIELD_MAP_TYPE}"

CURRENT_RULES = TableSpec(
    """rule_kind string, source_table string, source_type string, sink_table string, sink_columns string,
    sink_family string, sink_row_key string, op string, ts_ms bigint, seq bigint""",
    key=rules.RULE_KEY,
    version=EVENT_ORDER,
    served="op != 'd'",
    helpers=("op", *EVENT_ORDER),
)

ROUTED_FACT_WINDOW = TableSpec(
    f"{WINDOW_COLUMNS}, sink_table string, message_ct bigint, fact_ct bigint",
    key=(*WINDOW, "sink_table"),
)


class Routes(NamedTuple):
    """Routing rules, both as a DataFrame (`table`) to join with changes and as collected `rows` to plan the batch."""

    table: DataFrame
    rows: list[Row]

    def to_sinks(self, sinks: Sequence[str]) -> Routes:
        """Filter the rules to those that target one of `sinks`."""
        rows = [rule for rule in self.rows if rule.sink_table in sinks]
        return Routes(self.table.filter(F.col("sink_table").isin(*sinks)), rows)

    def source_tables(self) -> list[str]:
        return sorted({rule.source_table for rule in self.rows})

    def by_sink(self) -> dict[str, list[str]]:
        """Map each sink to the rule fields that determine its contents, serialised as JSON for comparison."""
        signatures_by_sink = defaultdict(set)
        for rule in self.rows:
            signatures_by_sink[rule.sink_table].add(
                json.dumps([rule.source_table, rule.sink_columns, rule.sink_row_key])
            )
        return {
            sink: sorted(signatures) for sink, signatures in signatures_by_sink.items()
        }


@dataclass(frozen=True)
class RuleFeed:
    """A source of routing rules: preloaded rules at a path or JDBC URL, plus a topic of rule changes."""

    run: StreamRun
    preloaded: str
    changes: str

    def in_force(self, batch: MicroBatch, kind: str) -> Routes:
        """Return the active routes of the given kind, with all rule changes so far applied.

        The rule set is small, so each batch reloads it. A snapshot is committed so that retries route identically.
        """
        spark = self.run.spark
        active_rules_df = rules.current_rules(
            read_rules(spark, self.preloaded),
            read_changes(read_topic(spark, self.changes)),
        )
        routes_df = rules.routes(active_rules_df, kind)
        snapshot = commit(
            routes_df.write.format("parquet"), batch.state_folder / "routes", batch.id
        )
        snapshot_df = read_folders(spark, routes_df.schema, [snapshot.path])
        rows = snapshot_df.take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} {kind} rules are in force")
        # Changes are heavily skewed towards a few source tables, so broadcast the rules to avoid a shuffle.
        return Routes(F.broadcast(snapshot_df), rows)

    def waking(self, stream_df: DataFrame) -> DataFrame:
        """Wrap `stream_df` so that rule changes also trigger a micro-batch."""
        return with_trigger_stream(stream_df, self.run.messages(self.changes))


def current_rules_job(
    run: StreamRun, routing_rules: str, rule_changes: str, output: str
) -> UpsertTable:
    """Maintain a table of the active routing rules, initialised from the preloaded rules."""
    table = UpsertTable(run.spark, output, CURRENT_RULES)
    table.upsert(
        rules.get_preloaded_versions(read_rules(run.spark, routing_rules)), INITIAL_LOAD
    )
    versions_df = rules.get_rule_versions(read_changes(run.messages(rule_changes)))
    run.consume(versions_df, output, lambda batch: table.upsert(batch.rows, batch.id))
    return table


def fact_routing_job(
    run: StreamRun,
    changes: str,
    routing_rules: str,
    rule_changes: str,
    output: str,
    strict: bool = False,
) -> None:
    """Route simple facts, such as favourites and registrations, to one topic per sink named in the rules.

    If `strict` is set, a message that is not a JSON object fails the job instead of being skipped.
    """
    feed = RuleFeed(run, routing_rules, rule_changes)

    def process_batch(batch: MicroBatch) -> None:
        routes = feed.in_force(batch, "dwd")
        facts_df = rules.route_facts(
            read_changes(batch.rows, routes.source_tables(), strict=strict),
            routes.table,
        )
        routed_sink(
            facts_df.select(
                "seq", F.col("sink_table").alias("topic"), json_payload("*")
            ),
            output,
            batch.id,
        )

    run.consume(run.messages(changes), output, process_batch)


def routed_fact_window_job(
    run: StreamRun, facts: str, output: str, size: str = "10 seconds"
) -> UpsertTable:
    """Count routed messages and distinct facts per window and sink."""
    run.pin(size=size)
    table = UpsertTable(run.spark, output, ROUTED_FACT_WINDOW)

    def process_batch(batch: MicroBatch) -> None:
        new_deliveries = Revision.adding(rules.count_fact_deliveries(batch.rows, size))
        delivery_totals = accumulate(
            batch,
            StateTable("deliveries", (*ROUTED_FACT_WINDOW.key, "fact")),
            new_deliveries,
        )
        accumulate(batch, table, delivery_totals.map(rules.routed_fact_counts))

    run.consume(
        parse_trusted_payloads(run.messages(facts), ROUTED_FACT_SCHEMA),
        output,
        process_batch,
    )
    return table
