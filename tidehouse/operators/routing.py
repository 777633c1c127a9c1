"""CDC routing: join each database change to its rule and keep only the whitelisted fields.

Rules are joined without a hint. Spark broadcasts them while their files are small, which avoids
shuffling the changes, and falls back to a shuffle join if they exceed the broadcast threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidehouse.functions.documents import (
    get_string_map,
    get_variant_map,
    prefilter_by_keywords,
    to_message,
)
from tidehouse.functions.texts import null_if_empty
from tidehouse.operators.changes import parse_changes
from tidehouse.operators.rules import DIMENSION_SINK, FACT_SINK, RULE_KEY

OUTPUTS = ("fact", "dimension", "lost")

# Searching a payload for more names than this costs as much as parsing it.
_MAX_SEARCHED_NAMES = 20
_RULE_COLUMNS = (
    "sink_type",
    "sink_table",
    "listed",
    "key_column",
    "usable",
    "valid_from",
)


def _join_rule(
    changes: DataFrame,
    rules: DataFrame,
    output_col: str,
    valid_from: Column,
    valid_to: Column,
) -> DataFrame:
    """Left join the rule valid for each change's key and arrival time, as struct `output_col`."""
    rule_ranges = rules.select(
        F.col("source_table").alias("rule_table"),
        F.col("operate_type").alias("rule_operation"),
        valid_from.alias("since"),
        valid_to.alias("until"),
        F.struct("phase", "seq", *_RULE_COLUMNS).alias(output_col),
    )
    arrived_at = F.col("arrived_at")
    join_condition = (
        (F.col("source_table") == F.col("rule_table"))
        & (F.col("operation") == F.col("rule_operation"))
        & (F.col("since").isNull() | (arrived_at >= F.col("since")))
        & (F.col("until").isNull() | (arrived_at < F.col("until")))
    )
    return changes.join(rule_ranges, join_condition, "left").select(
        *changes.columns, output_col
    )


def with_rule_at_arrival(
    changes: DataFrame, rule_versions: DataFrame, output_col: str = "rule"
) -> DataFrame:
    """Add the rule in effect when the change arrived, or null."""
    return _join_rule(
        changes, rule_versions, output_col, F.col("valid_from"), F.col("valid_to")
    )


def with_current_rule(
    changes: DataFrame, rule_versions: DataFrame, output_col: str = "rule"
) -> DataFrame:
    """Add the rule currently in effect, or null."""
    unbounded = F.lit(None).cast("timestamp")
    return _join_rule(
        changes,
        rule_versions.filter(F.col("valid_to").isNull()),
        output_col,
        unbounded,
        unbounded,
    )


def with_next_usable_rule(
    changes: DataFrame, rule_versions: DataFrame, output_col: str = "rule"
) -> DataFrame:
    """Add the first usable rule to take effect after the change arrived, or null."""
    took_effect = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    usable_versions = rule_versions.filter(
        F.col("usable") & F.col("valid_from").isNotNull() & took_effect
    )
    previous_valid_from = F.lag("valid_from").over(
        Window.partitionBy(*RULE_KEY).orderBy("valid_from")
    )
    return _join_rule(
        changes, usable_versions, output_col, previous_valid_from, F.col("valid_from")
    )


def _filter_whitelisted_fields(fields: Column) -> Column:
    return F.map_filter(fields, lambda name, _: F.array_contains("rule.listed", name))


def whitelisted_data() -> Column:
    """Return the changed row's whitelisted fields, preserving their JSON types."""
    return _filter_whitelisted_fields(get_variant_map("data"))


def whitelisted_strings() -> Column:
    """Return the changed row's whitelisted fields as strings."""
    return _filter_whitelisted_fields(get_string_map("data"))


def kept_names(rule: str = "rule") -> Column:
    """Return the changed row's field names that `rule` whitelists, in their original order."""
    return F.array_intersect(
        F.map_keys(get_variant_map("data")), F.col(f"{rule}.listed")
    )


def row_key() -> Column:
    """Return the key of the dimension row that a routed change targets, or null if it has none."""
    key_column = F.col("rule.key_column")
    key_value = null_if_empty(F.try_element_at(get_string_map("data"), key_column))
    return F.when(F.array_contains("rule.listed", key_column), key_value)


def fate() -> Column:
    """Return a parsed change's destination (`fact` or `dimension`) or its rejection reason."""
    return (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("rule").isNull(), "unrouted")
        .when(~F.col("rule.usable"), "bad_rule")
        .when(F.col("rule.sink_type") == FACT_SINK, "fact")
        .when(row_key().isNull(), "no_key")
        .otherwise("dimension")
    )


def build_fact_messages(routed_changes: DataFrame) -> DataFrame:
    """Build a message per valid fact change: `topic`, `seq` and whitelisted data as `payload`."""
    return routed_changes.filter(
        F.col("rule.usable") & (F.col("rule.sink_type") == FACT_SINK)
    ).select(
        F.col("rule.sink_table").alias("topic"),
        "seq",
        to_message(whitelisted_data()).alias("payload"),
    )


def route(messages: DataFrame, rule_versions: DataFrame) -> DataFrame:
    """Route raw changes, adding the routing result (`fate`), the `output` and its columns.

    A `fact` has its message in `payload`. A `dimension` write has its `row_key` and the `cells` it
    sets. A rejected (`lost`) change has its routing result in `reason` and its text in `raw`.
    """
    changes = parse_changes(messages).withColumns(
        {
            name: F.when(F.col("reason").isNull(), F.col(name))
            for name in ("source_table", "operation")
        }
    )
    is_fact = F.col("fate") == "fact"
    is_dimension = F.col("fate") == "dimension"
    is_rejected = ~(is_fact | is_dimension)
    return (
        with_rule_at_arrival(changes, rule_versions)
        .withColumn("fate", fate())
        .select(
            *(
                "seq",
                "arrived_at",
                "fate",
                "source_table",
                "operation",
                "rule.sink_table",
            ),
            F.col("rule.phase").alias("rule_phase"),
            F.col("rule.seq").alias("rule_seq"),
            F.when(is_rejected, "lost").otherwise(F.col("fate")).alias("output"),
            F.when(is_fact, to_message(whitelisted_data())).alias("payload"),
            F.when(is_dimension, row_key()).alias("row_key"),
            F.when(is_dimension, whitelisted_strings()).alias("cells"),
            F.when(is_rejected, F.col("fate")).alias("reason"),
            F.when(is_rejected, F.col("payload")).alias("raw"),
        )
    )


def prefilter_dimension_changes(
    messages: DataFrame, rule_versions: DataFrame, *tables: str
) -> DataFrame:
    """Before parsing, drop changes that no rule can route to `tables` (default: any dimension)."""
    dimension_rules = rule_versions.filter(
        F.col("usable") & (F.col("sink_type") == DIMENSION_SINK)
    )
    if tables:
        dimension_rules = dimension_rules.filter(F.col("sink_table").isin(*tables))
    source_tables = (
        dimension_rules.select("source_table").distinct().take(_MAX_SEARCHED_NAMES + 1)
    )
    if len(source_tables) > _MAX_SEARCHED_NAMES:
        return messages
    return prefilter_by_keywords(messages, *sorted(name for (name,) in source_tables))


def dimension_writes(
    messages: DataFrame, rule_versions: DataFrame, *tables: str
) -> DataFrame:
    """Route raw changes and return the writes to the given dimension tables."""
    return (
        route(
            prefilter_dimension_changes(messages, rule_versions, *tables), rule_versions
        )
        .filter(F.col("sink_table").isin(*tables) & (F.col("fate") == "dimension"))
        .select("sink_table", "row_key", "seq", "arrived_at", "operation", "cells")
    )
