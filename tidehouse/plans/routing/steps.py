"""Individual routing steps in batch mode, for ad hoc queries and debugging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.documents import text
from tidehouse.jobs.ingest import LandedFeed, ingest_changes
from tidehouse.operators.routing import (
    build_fact_messages,
    whitelisted_strings,
    with_current_rule,
)
from tidehouse.operators.rules import FACT_SINK
from tidehouse.plans.inputs import read_changes, read_routed, read_rule_versions
from tidehouse.sources.archive import read_table
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.scratch import scratch_path

_CHANGE_COLUMNS = ("seq", "source_table", "operation")


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change topic into typed and quarantine tables, and return one row per message."""
    landed = LandedFeed(spark, scratch_path(spark))
    ingest_changes(read_table(spark, data_dir, "db_changes"), landed)
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    message = F.coalesce("exact_json", F.to_json("doc")).alias("message")
    return landed.everything().select(
        *_CHANGE_COLUMNS, status, "ts", "record_id", message
    )


def change_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that have a source table and row data."""
    return read_changes(spark, data_dir).select("seq", "source_table", "record_id")


def bootstrap_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid change with its raw type and the normalized operation used for routing."""
    return read_changes(spark, data_dir).select(
        *_CHANGE_COLUMNS, text("type").alias("change_type")
    )


def rule_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that match a current rule, with that rule's sink and key column."""
    routed = with_current_rule(
        read_changes(spark, data_dir), read_rule_versions(spark, data_dir)
    )
    return routed.dropna(subset="rule").select(
        *_CHANGE_COLUMNS, "rule.sink_table", "rule.key_column"
    )


def rule_live_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that matched a rule at arrival, with that version's sink and `valid_from`."""
    routed = read_routed(spark, data_dir).dropna(subset="rule")
    return routed.select(*_CHANGE_COLUMNS, "rule.sink_table", "rule.valid_from")


def unrouted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that matched no rule at arrival, with their raw payload."""
    return (
        read_routed(spark, data_dir)
        .filter(F.col("rule").isNull())
        .select(*_CHANGE_COLUMNS, "payload")
    )


def column_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per whitelisted field of each change with a usable rule."""
    routed = read_routed(spark, data_dir).filter(F.col("rule.usable"))
    return routed.select(
        "seq", F.explode(whitelisted_strings()).alias("field", "content")
    )


def fact_dim_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change with a usable rule as a fact or a dimension change."""
    output = F.when(F.col("rule.sink_type") == FACT_SINK, "fact").otherwise("dimension")
    routed = read_routed(spark, data_dir).filter(F.col("rule.usable"))
    return routed.select(*_CHANGE_COLUMNS, output.alias("output"), "rule.sink_table")


def dynamic_topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish facts to topics using the rules in effect at arrival, and return each message."""
    topics = FolderTopics(spark, scratch_path(spark))
    topics.publish(build_fact_messages(read_routed(spark, data_dir)))
    return topics.read().select("topic", "seq", F.col("payload").alias("message"))
