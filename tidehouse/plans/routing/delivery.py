"""Jobs that deliver database changes: streaming routing, backfill, replay and compaction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.documents import (
    get_string_map,
    get_variant_map,
    text,
    with_document,
)
from tidehouse.functions.texts import join_sorted_names
from tidehouse.jobs.backfill import backfill_facts, compact_archive, replay_parked
from tidehouse.operators.rules import DIMENSION_SINK, FACT_SINK
from tidehouse.plans.inputs import (
    read_rule_history,
    read_rule_versions,
    create_seeded_store,
)
from tidehouse.sources.archive import read_table, stream_table
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.scratch import materialize, scratch_path
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.routing import RoutingSinks, start_change_routing


def route_archive(
    spark: SparkSession, data_dir: str
) -> tuple[FolderTopics, DimensionStore]:
    """Stream all changes through the routing job, and return its topics and dimension store."""
    work_dir = scratch_path(spark)
    topics = FolderTopics(spark, f"{work_dir}/topics")
    store = create_seeded_store(spark, data_dir)
    quarantine = AppendTable(spark, f"{work_dir}/quarantine")
    start_change_routing(
        stream_table(spark, data_dir, "db_changes"),
        partial(read_rule_history, spark, data_dir),
        RoutingSinks(
            topics,
            store,
            quarantine,
            VersionedTable(spark, f"{work_dir}/rejected_rules"),
        ),
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return topics, store


def change_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes to topics and dimensions, and return one row per field of each sink record."""
    topics, store = route_archive(spark, data_dir)
    fact_fields = with_document(topics.read()).select(
        F.lit(FACT_SINK).alias("sink_type"),
        F.col("topic").alias("sink_table"),
        F.col("seq").cast("string").alias("row_key"),
        F.explode(get_string_map("")).alias("field", "content"),
    )
    return fact_fields.union(store.cells().select(F.lit(DIMENSION_SINK), "*"))


def fact_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every fact topic using the current rules, and return one row per message."""
    changes = read_table(spark, data_dir, "db_changes")
    topics = FolderTopics(spark, scratch_path(spark))
    backfill_facts(changes, read_rule_versions(spark, data_dir), topics)
    return with_document(topics.read()).select(
        "seq",
        "topic",
        text("id").alias("record_id"),
        join_sorted_names(F.map_keys(get_variant_map(""))).alias("field_names"),
        F.col("payload").alias("message"),
    )


def unrouted_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store changes with no usable rule at arrival, and replay those that match a later rule."""
    work_dir = scratch_path(spark)
    unrouted = replay_parked(
        read_table(spark, data_dir, "db_changes"),
        materialize(read_rule_versions(spark, data_dir)),
        f"{work_dir}/parked",
        FolderTopics(spark, f"{work_dir}/topics"),
        DimensionStore(spark, f"{work_dir}/dimensions"),
    )
    return unrouted.drop("payload")


def change_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change archive to the last committed change of each source row."""
    return compact_archive(
        read_table(spark, data_dir, "db_changes"), scratch_path(spark)
    )
