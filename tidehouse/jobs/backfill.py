"""Batch jobs that rebuild outputs from the archive. Each is safe to rerun."""

from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.documents import (
    get_string_map,
    to_json,
    to_message,
    with_document,
)
from tidehouse.functions.texts import safe_folder_name, join_sorted_names
from tidehouse.operators.changes import compact, parse_valid_changes
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.operators.logs import (
    get_first_visit_days,
    is_flagged_new,
    log_rejects,
    parse_logs,
    repair_split_logs,
    split_logs,
    with_messages,
)
from tidehouse.operators.rejects import accepted, raw_if_rejected
from tidehouse.operators.routing import (
    prefilter_dimension_changes,
    build_fact_messages,
    whitelisted_data,
    kept_names,
    route,
    row_key,
    with_current_rule,
    with_next_usable_rule,
    with_rule_at_arrival,
)
from tidehouse.operators.rules import FACT_SINK
from tidehouse.session import run_concurrently
from tidehouse.sources.topics import Topics
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.journal import Batch, Journal
from tidehouse.storage.scratch import materialize, materialize_partitions, scratch_scope
from tidehouse.storage.tables import VersionedTable, publish


class DetailTables(VersionedTable):
    """The start, page and display detail tables, partitioned by day and replaced together."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["detail_table", "day"])

    def table(self, name: str) -> DataFrame:
        return self.read({"detail_table": [name]}).drop("detail_table")


def backfill_logs(
    messages: DataFrame,
    details: DetailTables,
    quarantine: VersionedTable,
    *,
    zone: str = "UTC",
    days: Collection[date | None] | None = None,
) -> None:
    """Rebuild the detail tables, optionally only the partitions for `days` in `zone`.

    A None entry in `days` selects undated logs. First-visit days are always computed from the
    whole archive, so a partial backfill gives the same result for its days as a full run.
    `quarantine` receives all invalid logs, plus the invalid displays of every day rebuilt so far.
    """
    spark = messages.sparkSession
    day = F.col("day")
    is_valid = F.col("reason").isNull()
    is_target_day, partitions = F.lit(True), None
    if days is not None:
        is_target_day = day.isin(*days).eqNullSafe(True) | (
            day.isNull() & (None in days)
        )
        partitions = {"day": days}
    relevant_logs = parse_logs(messages, zone).filter(
        is_target_day | is_flagged_new() | ~is_valid
    )
    parsed = with_messages(relevant_logs).select(
        *(
            "seq",
            "mid",
            "is_new",
            "day",
            "is_start",
            "reason",
            raw_if_rejected("payload"),
        ),
        *(
            F.when(is_target_day, F.col(name)).alias(name)
            for name in ("message", "display_messages")
        ),
        F.when(is_flagged_new() & is_valid, "claims").otherwise("others").alias("part"),
    )
    with scratch_scope(spark):
        flagged_new, other_logs = materialize_partitions(
            spark, parsed, "part", ["claims", "others"]
        ).values()
        logs = repair_split_logs(
            flagged_new.filter(is_target_day),
            accepted(other_logs),
            get_first_visit_days(flagged_new),
        )
        split_df = split_logs(logs, "mid", "is_new", "day").withColumnRenamed(
            "topic", "detail_table"
        )
        detail_rows = accepted(split_df).hint("rebalance", "detail_table", "day")
        rejects = log_rejects(flagged_new.union(other_logs), "day")
        if quarantine.holds():
            is_other_day_display = (
                F.col("reason").startswith("display") & ~is_target_day
            )
            rejects = union_by_name(
                rejects, quarantine.read().filter(is_other_day_display)
            )
        run_concurrently(
            spark,
            lambda: details.replace(detail_rows, None, partitions),
            lambda: quarantine.replace(rejects),
        )


def backfill_facts(
    messages: DataFrame, rule_versions: DataFrame, topics: Topics
) -> None:
    """Publish facts for all changes using the current rules, replacing any earlier backfill."""
    routed = with_current_rule(parse_valid_changes(messages), rule_versions)
    topics.replace(build_fact_messages(routed), "fact_backfill")


def write_change_audit(
    messages: DataFrame, rule_versions: DataFrame, path: str
) -> DataFrame:
    """Write each change's routing outcome, partitioned by `output`; `lost` rows keep `raw` text."""
    outcomes = route(messages, rule_versions).select(
        "seq",
        "fate",
        "source_table",
        "operation",
        "sink_table",
        "row_key",
        "raw",
        "output",
    )
    return publish(outcomes, path, ["output"])


def _get_parked_changes(messages: DataFrame, rule_versions: DataFrame) -> DataFrame:
    routed = with_rule_at_arrival(parse_valid_changes(messages), rule_versions)
    parked = routed.filter(~F.col("rule.usable").eqNullSafe(True)).drop("rule")
    is_waiting = F.col("rule").isNull()
    # Preserve nulls in dimension payloads, where a null clears the column value.
    payload = (
        F.when(is_waiting, F.col("payload"))
        .when(F.col("rule.sink_type") == FACT_SINK, to_message(whitelisted_data()))
        .otherwise(to_json(whitelisted_data()))
    )
    return with_next_usable_rule(parked, rule_versions).select(
        *("seq", "source_table", "operation"),
        F.when(is_waiting, "waiting").otherwise("released").alias("status"),
        F.col("rule.valid_from").alias("released_at"),
        "rule.sink_type",
        "rule.sink_table",
        join_sorted_names(kept_names()).alias("kept_names"),
        payload.alias("payload"),
        F.when(F.col("rule.sink_type") != FACT_SINK, row_key()).alias("row_key"),
    )


def _get_writes_to_replay(
    released: DataFrame, newly_released: DataFrame, routed: DataFrame
) -> DataFrame:
    """Return all writes to the `newly_released` keys, so stale values can't overwrite newer ones."""
    join_keys = ["sink_table", "row_key"]
    late_writes = with_document(released).withColumn("cells", get_string_map(""))
    writes = union_by_name(
        *(
            df.select(*join_keys, "seq", "operation", "cells")
            for df in (late_writes, routed)
        )
    )
    return materialize(
        skew_join(
            writes, newly_released.select(join_keys).distinct(), join_keys, "left_semi"
        )
    )


def replay_parked(
    messages: DataFrame,
    rule_versions: DataFrame,
    path: str,
    topics: Topics,
    store: DimensionStore,
    *,
    apply_deletes: bool = False,
) -> DataFrame:
    """Store changes that arrived with no usable rule at `path`, and replay those that now have one.

    A change is `released` if a usable rule arrived later. Its payload is the data whitelisted by
    that rule, and it is delivered to its topic or dimension exactly once across reruns. Other
    changes stay `waiting` and keep their raw text. `messages` must contain everything the routing
    job has processed, and that job must not write to `store` concurrently.
    """
    spark = messages.sparkSession
    table = VersionedTable(spark, path, ["status", "sink_type", "sink_table"])
    deliveries = Journal(spark, f"{path}/deliveries")
    is_released = F.col("status") == "released"

    def deliver_batch(batch: Batch) -> None:
        if deliveries.has_applied(batch):
            return
        released = table.read().filter(is_released)
        newly_released = released.filter(F.col("run") == batch.number)
        facts = newly_released.filter(F.col("sink_type") == FACT_SINK)
        topics.publish(
            facts.select(F.col("sink_table").alias("topic"), "seq", "payload"), batch
        )
        routed = route(
            prefilter_dimension_changes(messages, rule_versions), rule_versions
        )
        store.merge(
            _get_writes_to_replay(released, newly_released, routed),
            batch,
            apply_deletes,
        )
        deliveries.commit({}, batch)

    parked, batch = _get_parked_changes(messages, rule_versions), Batch(
        f"replay-{uuid4()}", 0
    )
    release_run = F.lit(None)
    if table.exists():
        last_batch = Batch(*table.properties()["run"])
        deliver_batch(last_batch)
        parked = parked.join(
            table.read().filter(is_released).select("seq", "run"), "seq", "left"
        )
        batch, release_run = Batch(last_batch.writer, last_batch.number + 1), F.col(
            "run"
        )
    table.replace(
        parked.withColumn("run", F.coalesce(release_run, F.lit(batch.number))),
        run=batch,
    )
    deliver_batch(batch)
    return table.read().drop("row_key", "run")


def compact_archive(messages: DataFrame, path: str) -> DataFrame:
    """Write the last committed change for each source row, partitioned by source table."""
    latest_changes = compact(parse_valid_changes(messages))
    output_df = latest_changes.withColumn(
        "table", safe_folder_name(F.col("source_table"))
    )
    return publish(output_df, path, ["table"]).drop("table")
