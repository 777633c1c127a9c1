"""Batch jobs that provision and update the dimension store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidehouse.operators.changes import CHANGE_FEED
from tidehouse.operators.rejects import accepted, rejected
from tidehouse.operators.routing import prefilter_dimension_changes, route
from tidehouse.operators.rules import (
    rejected_rules,
    get_table_definitions,
    build_rule_versions,
)
from tidehouse.session import run_concurrently
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.journal import Batch
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import VersionedTable


def provision_tables(
    rule_history: DataFrame,
    store: DimensionStore,
    rejects: VersionedTable,
    batch: Batch | None = None,
) -> None:
    """Create the tables defined by the rules and write unusable rules to `rejects`."""
    definitions, _ = run_concurrently(
        store.spark,
        get_table_definitions(rule_history).collect,
        lambda: rejects.replace(rejected_rules(rule_history), batch),
    )
    for table in definitions:
        store.create(table.sink_table, table.listed, table.key_column)


def merge_changes(
    messages: DataFrame,
    rule_history: DataFrame,
    store: DimensionStore,
    quarantine: VersionedTable,
    *,
    apply_deletes: bool = False,
) -> None:
    """Extract dimension writes from raw changes and merge them into `store` idempotently."""
    rule_versions = materialize(build_rule_versions(rule_history))
    routed = route(prefilter_dimension_changes(messages, rule_versions), rule_versions)
    changes = materialize(
        routed.filter(F.col("fate").isin("dimension", "no_key")).drop("payload")
    )
    run_concurrently(
        store.spark,
        lambda: store.merge(accepted(changes), apply_deletes=apply_deletes),
        lambda: quarantine.replace(rejected(changes, CHANGE_FEED)),
    )
