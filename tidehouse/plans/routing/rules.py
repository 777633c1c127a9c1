"""Queries on the routing rules' change feed and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.jobs.ingest import RULE_MESSAGE_SCHEMA, publish_rule_feed
from tidehouse.operators.joins import union_by_name
from tidehouse.plans.inputs import read_rule_versions
from tidehouse.sources.archive import FEED_SCHEMAS, read_table
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.scratch import scratch_path
from tidehouse.storage.tables import VersionedTable


def rule_feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rule snapshot and its changes as one feed, and return each message or reject."""
    work_dir = scratch_path(spark)
    topics = FolderTopics(spark, f"{work_dir}/topics")
    quarantine = VersionedTable(spark, f"{work_dir}/quarantine")
    snapshot = read_table(spark, data_dir, "route_rules")
    publish_rule_feed(
        snapshot, read_table(spark, data_dir, "rule_changes"), topics, quarantine
    )
    message = F.from_json("payload", RULE_MESSAGE_SCHEMA)
    published = topics.read().select(
        "phase",
        "seq",
        message["database"].alias("db_name"),
        message["table"].alias("table_name"),
        message["type"].alias("change_type"),
        message["data"].alias("image"),
    )
    origin = F.from_json("raw", FEED_SCHEMAS["rule_changes"])["origin"]
    rejects = quarantine.read().select(
        F.lit("change").alias("phase"),
        "seq",
        origin["db"].alias("db_name"),
        origin["tbl"].alias("table_name"),
        F.lit("rejected").alias("change_type"),
    )
    return union_by_name(published, rejects).select("*", "image.*").drop("image")


def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule version with its validity interval; open-ended versions are current."""
    return read_rule_versions(spark, data_dir).select(
        *("phase", "seq", "source_table", "operate_type", "sink_type", "sink_table"),
        *("sink_columns", "key_column", "usable", "valid_from", "valid_to"),
    )
