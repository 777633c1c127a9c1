"""Dimension maintenance: table creation, upserts and version history."""

from pyspark.sql import DataFrame, SparkSession

from tidehouse.jobs.dimensions import merge_changes, provision_tables
from tidehouse.operators.dimensions import KEY, build_version_history
from tidehouse.plans.inputs import read_rule_history, read_writes, create_seeded_store
from tidehouse.sources.archive import read_table
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.scratch import materialize, scratch_path
from tidehouse.storage.tables import VersionedTable, publish


def dim_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision an empty dimension store from the rules and return one row per created column."""
    work_dir = scratch_path(spark)
    store = DimensionStore(spark, f"{work_dir}/store")
    rejected_rules = VersionedTable(spark, f"{work_dir}/rejected_rules")
    provision_tables(read_rule_history(spark, data_dir), store, rejected_rules)
    return store.describe()


def _build_merged_store(
    spark: SparkSession, data_dir: str, apply_deletes: bool
) -> DimensionStore:
    store = create_seeded_store(spark, data_dir)
    merge_changes(
        read_table(spark, data_dir, "db_changes"),
        read_rule_history(spark, data_dir),
        store,
        VersionedTable(spark, scratch_path(spark)),
        apply_deletes=apply_deletes,
    )
    return store


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all dimension writes without removing deleted rows, and return the store's cells."""
    return _build_merged_store(spark, data_dir, apply_deletes=False).cells()


def dim_upsert_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all dimension writes, removing deleted rows, and return the store's cells."""
    return _build_merged_store(spark, data_dir, apply_deletes=True).cells()


def dim_sku_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's title, category and price."""
    snapshot = read_table(spark, data_dir, "dim_sku").withColumnRenamed("id", KEY)
    writes = read_writes(spark, data_dir, "dim_sku")
    history = build_version_history(
        snapshot, materialize(writes), ["title", "category_id", "price"]
    )
    return publish(history.withColumnRenamed("row_key", "sku_id"), scratch_path(spark))
