"""Shared input readers and scratch storage for the query functions."""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.batch.tables import lexicon_load_job
from tillhouse.session import tune
from tillhouse.sinks.catalog import Database
from tillhouse.sinks.dimensions import DimensionStore
from tillhouse.sinks.topics import routed_topic
from tillhouse.sources.changes import read_changes, read_writes
from tillhouse.sources.logs import KNOWN_FIELDS_SCHEMA, log_records, page_views
from tillhouse.sources.messages import prefilter_by_text
from tillhouse.sources.tables import KEYED_DIMENSIONS, TableFolder
from tillhouse.storage import ScratchDir, stage
from tillhouse.streaming.dimensions import dim_sync_job
from tillhouse.streaming.logs import log_split_job
from tillhouse.streaming.run import StreamRun

# Models train on events before 2025-03-08 00:00:00 UTC and score later events.
TRAINING_CUTOFF_MS = 1_741_392_000_000


class Workspace(TableFolder):
    """A folder of raw input tables with fresh scratch space for job output. Sets the session time zone to UTC."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(tune(spark), folder)

    @cached_property
    def _scratch(self) -> ScratchDir:
        return ScratchDir(self.spark)

    def new_output(self) -> str:
        return self._scratch.new_path("output")

    def new_run(self) -> StreamRun:
        return StreamRun(self.spark, self._scratch.new_path("checkpoint"))

    def new_database(self) -> Database:
        return Database(
            self.spark,
            f"warehouse_{uuid.uuid4().hex[:12]}",
            self._scratch.new_path("database"),
        )

    def changes(self, *tables: str, fields: Sequence[str] | None = None) -> DataFrame:
        """Read CDC records, optionally limited to the given source tables and fields."""
        return read_changes(self.table("db_changes"), tables or None, fields)

    def writes(self, *tables: str) -> DataFrame:
        """Read the CDC records used to build facts from the given source tables."""
        return read_writes(self.table("db_changes"), tables)

    def staged_writes(self, *tables: str) -> DataFrame:
        """Materialize `writes` so that a plan joining the tables to each other parses them only once."""
        return stage(self.writes(*tables))

    def records(self) -> DataFrame:
        """Read the app log records."""
        return log_records(self.table("app_log"))

    def views(
        self, mentioning: str | None = None, schema: str = KNOWN_FIELDS_SCHEMA
    ) -> DataFrame:
        """Read page views. If `mentioning` is set, a prefilter may drop views with no field equal to that value."""
        log_df = self.table("app_log")
        return page_views(
            prefilter_by_text(log_df, [mentioning]) if mentioning else log_df, schema
        )

    def page_topic(self) -> str:
        """Split the raw log and return the page topic path."""
        output_path = self.new_output()
        log_split_job(
            self.new_run(), self.path("app_log"), output_path, topics=["page"]
        )
        return routed_topic(output_path, "page")

    def lexicon(self) -> str:
        """Load the word files and return the lexicon path."""
        output_path = self.new_output()
        lexicon_load_job(self.spark, self.path("word_files"), output_path)
        return output_path

    def routing_inputs(self) -> list[str]:
        """Return the input paths for rule-driven jobs: CDC records, stored rules and rule changes."""
        return [
            self.path(name) for name in ("db_changes", "routing_rules", "rule_changes")
        ]

    def synced_dimensions(self) -> DimensionStore:
        """Merge all changes into the stored dimensions."""
        seed_paths = {name: self.path(name) for name in KEYED_DIMENSIONS}
        return dim_sync_job(
            self.new_run(), *self.routing_inputs(), self.new_output(), seed_paths
        )
