"""Routing rule history, built from a snapshot of the rule table and subsequent CDC events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidehouse.functions.texts import SAFE_NAME_PATTERN
from tidehouse.operators.joins import union_by_name
from tidehouse.operators.sequences import first_per_key
from tidehouse.sources.archive import RULE_FIELDS

RULE_KEY = ("source_table", "operate_type")

# The sink_type values for fact topics and dimension tables.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"
DEFAULT_KEY_COLUMN = "id"


def build_rule_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per rule upsert or delete, with `position` as the sort key.

    Snapshot rules have no start time. An update deletes the old key before upserting the new one,
    so changing a rule's key leaves no stale rule. `flaw` holds the reason a rule is unusable.
    """
    op = F.col("op")

    def build_entry(is_upsert: bool, rule: Column) -> Column:
        return F.struct(F.lit(is_upsert).alias("sets"), rule.alias("rule"))

    entry_structs = F.array(
        build_entry(False, F.when(op.isin("u", "d"), F.col("before_rule"))),
        build_entry(True, F.when(op.isin("c", "r", "u"), F.col("after_rule"))),
    )
    cdc_entries = (
        changes.distinct()
        .select("seq", "committed_at", F.inline(entry_structs))
        .select(F.lit("change").alias("phase"), "seq", "committed_at", "sets", "rule.*")
    )
    snapshot_entries = snapshot.withColumns(
        {"phase": F.lit("snapshot"), "sets": F.lit(True)}
    )

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    validation_error = (
        F.when(
            is_false_or_null(F.col("sink_type").isin(FACT_SINK, DIMENSION_SINK)),
            "unknown_sink_type",
        )
        .when(F.col("sink_columns").isNull(), "no_columns")
        .when(
            is_false_or_null(F.col("sink_table").rlike(SAFE_NAME_PATTERN)),
            "unsafe_sink_table",
        )
    )
    return (
        union_by_name(snapshot_entries, cdc_entries)
        .dropna(subset=list(RULE_KEY))
        .withColumns(
            {
                "position": F.struct("committed_at", "seq", "sets"),
                "listed": F.array_remove(F.split("sink_columns", ","), ""),
                "key_column": F.coalesce("sink_pk", F.lit(DEFAULT_KEY_COLUMN)),
                "flaw": validation_error,
                "usable": validation_error.isNull(),
            }
        )
    )


def build_rule_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 rule versions valid over [`valid_from`, `valid_to`); null is unbounded."""
    window = Window.partitionBy(*RULE_KEY).orderBy("position")
    return (
        history.withColumns(
            {
                "valid_from": F.col("committed_at"),
                "valid_to": F.lead("committed_at").over(window),
                "next_phase": F.lead("phase").over(window),
            }
        )
        .filter(F.col("sets") & ~F.col("next_phase").eqNullSafe("snapshot"))
        .drop("next_phase")
    )


def get_table_requests(history: DataFrame) -> DataFrame:
    """Return the usable dimension insert rules, with a `reason` if one can't define a table."""
    whitelisted_cols = F.col("listed")
    reason = (
        F.when(
            F.size(F.array_distinct(whitelisted_cols)) < F.size(whitelisted_cols),
            "repeated_column",
        )
        .when(
            ~F.forall(whitelisted_cols, lambda name: name.rlike(SAFE_NAME_PATTERN)),
            "unsafe_column",
        )
        .when(
            ~F.array_contains(whitelisted_cols, F.col("key_column")), "key_not_listed"
        )
    )
    return history.filter(
        F.col("sets")
        & F.col("usable")
        & (F.col("sink_type") == DIMENSION_SINK)
        & (F.col("operate_type") == "insert")
    ).withColumn("reason", reason)


def get_table_definitions(history: DataFrame) -> DataFrame:
    """Return the `listed` columns and `key_column` of each `sink_table`'s first valid request."""
    valid_requests = get_table_requests(history).filter(F.col("reason").isNull())
    definitions = valid_requests.select(
        "sink_table", "listed", "key_column", "position"
    )
    return first_per_key(definitions, ["sink_table"], "position").drop("position")


def rejected_rules(history: DataFrame) -> DataFrame:
    """Return the rules that are unusable or can't define their table, each with its `reason`."""
    rules_with_reason = history.filter(F.col("sets")).withColumn(
        "reason", F.col("flaw")
    )
    return (
        rules_with_reason.unionByName(get_table_requests(history))
        .filter(F.col("reason").isNotNull())
        .select("phase", "seq", "reason", *RULE_FIELDS)
    )
