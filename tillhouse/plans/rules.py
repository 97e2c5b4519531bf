"""Routing rules and rule-based routing of change events.

A rule routes a source table's changes to a sink: a 'dim' rule to a keyed dimension table, a 'dwd'
rule to a stream of simple facts. Rules are stored as database rows and can change while jobs run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.functions.payloads import format_fields, drop_null_fields, select_fields
from tillhouse.functions.values import blank_to_null, digest, is_blank, map_with_lookup
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.keyed import latest
from tillhouse.operators.windows import WINDOW, aggregate_by_window
from tillhouse.sources.changes import field

RULE_TABLES = {"table_process_dim": "dim", "table_process_dwd": "dwd"}
RULE_KEY = ("rule_kind", "source_table", "source_type")
RULE_SETTINGS = ("sink_table", "sink_columns", "sink_family", "sink_row_key")

INITIAL_VERSION = -1


def _initial_version_columns() -> list[Column]:
    return alias_columns(
        ts_ms=F.lit(INITIAL_VERSION).cast("bigint"),
        seq=F.lit(INITIAL_VERSION).cast("bigint"),
    )


def get_preloaded_versions(rules: DataFrame) -> DataFrame:
    """Return stored rules as initial versions that any change supersedes."""
    return rules.select(
        *RULE_KEY, *RULE_SETTINGS, F.lit("r").alias("op"), *_initial_version_columns()
    )


def get_rule_versions(changes: DataFrame) -> DataFrame:
    """Return each change to the rule tables as the full rule that it upserts or deletes."""
    rule_kind = map_with_lookup(F.col("source_table"), RULE_TABLES)
    settings = (field(name).alias(name) for name in (*RULE_KEY[1:], *RULE_SETTINGS))
    versions = changes.select(
        rule_kind.alias("rule_kind"), *settings, "op", "ts_ms", "seq"
    )
    return versions.dropna(subset=["rule_kind", "source_table"])


def current_rules(preloaded_rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each rule, excluding deleted rules."""
    versions = latest(
        union_by_name(
            get_preloaded_versions(preloaded_rules), get_rule_versions(changes)
        ),
        RULE_KEY,
    )
    return versions.filter(F.col("op") != "d").select(*RULE_KEY, *RULE_SETTINGS)


def routes(rules: DataFrame, rule_kind: str) -> DataFrame:
    """Return rules of `rule_kind` that have a sink, with `sink_columns` parsed as an array (null means all columns)."""
    valid_rules = rules.filter(
        (F.col("rule_kind") == rule_kind) & ~is_blank("sink_table")
    )
    return valid_rules.withColumn(
        "sink_columns",
        F.transform(F.split("sink_columns", ","), lambda name: F.trim(name)),
    )


def route_facts(changes: DataFrame, fact_routes: DataFrame) -> DataFrame:
    """Return one row per change and matching rule, with the rule's selected fields in `data`. Deletes are ignored."""
    matched = changes.filter(F.col("op") != "d").join(fact_routes, "source_table")
    matched = matched.filter(
        F.col("source_type").isNull() | (F.col("source_type") == F.col("op"))
    )
    sink_fields = select_fields(drop_null_fields(F.col("after")), F.col("sink_columns"))
    return matched.select(
        "seq", "source_type", "sink_table", "ts_ms", sink_fields.alias("data")
    )


def route_dims(changes: DataFrame, dim_routes: DataFrame) -> DataFrame:
    """Convert changes to dimension table cells. A delete produces one tombstone cell with a null column name.

    Only the rule's columns are written, and blank values are skipped so they do not overwrite existing ones.
    """
    sink_fields = F.map_filter(
        select_fields(F.col("image"), F.col("sink_columns")),
        lambda _, value: ~is_blank(value),
    )
    cells = F.when(F.col("op") == "d", F.array(F.lit(None))).otherwise(
        F.map_entries(sink_fields)
    )
    return _cells(
        changes.join(dim_routes, "source_table"), blank_to_null(_key_field()), cells
    )


def route_hashed_dims(changes: DataFrame, dim_routes: DataFrame) -> DataFrame:
    """Return cells for a mirror table distributed by MD5-hashed key, keeping all non-null fields and ignoring deletes."""
    routed = changes.filter(F.col("op") != "d").join(dim_routes, "source_table")
    return _cells(
        routed, F.md5(_key_field()), F.map_entries(drop_null_fields(F.col("image")))
    )


def unpivot_dimension(dimension: DataFrame, sink_table: str) -> DataFrame:
    """Unpivot a stored dimension, keyed by its first column, into non-blank cells that any change supersedes."""
    values = F.array(
        *(
            F.struct(F.lit(name), F.col(name).cast("string"))
            for name in dimension.columns
        )
    )
    keyed_rows = dimension.select(
        F.lit(sink_table).alias("sink_table"),
        dimension[0].cast("string").alias("key"),
        values.alias("values"),
        *_initial_version_columns(),
    )
    return _cells(keyed_rows, F.col("key"), F.col("values")).filter(
        ~is_blank("cell_value")
    )


def _key_field() -> Column:
    return F.col("image")[F.col("sink_row_key")]


def _cells(df: DataFrame, row_key: Column, entries: Column) -> DataFrame:
    cell = F.inline(entries).alias("column_name", "cell_value")
    return df.select(
        "sink_table", row_key.alias("row_key"), cell, "ts_ms", "seq"
    ).dropna(subset=["row_key"])


def dim_table_lifecycle(preloaded_rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Return whether each dimension table exists after all rule changes, along with its create and drop counts.

    Inserting a rule creates its table, deleting a rule drops it, and an update is a drop followed by a create.
    """

    def build_lifecycle_event(
        step: int, image_col: str, ops: tuple[str, ...]
    ) -> Column:
        table = F.when(F.col("op").isin(*ops), F.col(image_col)["sink_table"])
        return F.struct(
            *alias_columns(
                step=F.lit(step), sink_table=table, exists=F.lit(image_col == "after")
            )
        )

    events = changes.filter(F.col("source_table") == "table_process_dim").select(
        "ts_ms",
        "seq",
        F.inline(
            F.array(
                build_lifecycle_event(0, "before", ("u", "d")),
                build_lifecycle_event(1, "after", ("r", "c", "u")),
            )
        ),
    )
    initial_state = preloaded_rules.filter(F.col("rule_kind") == "dim").select(
        *_initial_version_columns(),
        "sink_table",
        *alias_columns(step=F.lit(0), exists=F.lit(True)),
    )
    order_by = ("ts_ms", "seq", "step")
    existed = F.lag("exists", 1, False).over(
        Window.partitionBy("sink_table").orderBy(*order_by)
    )
    history = (
        union_by_name(initial_state, events)
        .dropna(subset=["sink_table"])
        .withColumn("existed", existed)
    )
    return history.groupBy("sink_table").agg(
        F.max_by("exists", F.struct(*order_by)).alias("is_present"),
        F.count_if(
            F.col("exists") & ~F.col("existed") & (F.col("ts_ms") != INITIAL_VERSION)
        ).alias("create_ct"),
        F.count_if(F.col("existed") & ~F.col("exists")).alias("drop_ct"),
    )


def count_fact_deliveries(
    facts: DataFrame, window_size: str = "10 seconds"
) -> DataFrame:
    """Count the deliveries of each distinct routed fact per window and sink."""
    hashed = facts.withColumn(
        "fact", digest(F.concat_ws(" ", "ts_ms", format_fields(F.col("data"))))
    )
    return aggregate_by_window(
        hashed, "ts_ms", window_size, ["sink_table", "fact"], message_ct=F.count("*")
    )


def routed_fact_counts(deliveries: DataFrame) -> DataFrame:
    """Count messages and distinct facts per window and sink from the output of `count_fact_deliveries`."""
    return deliveries.groupBy(*WINDOW, "sink_table").agg(
        F.sum("message_ct").alias("message_ct"),
        F.count("*").alias("fact_ct"),
    )
