"""Streaming jobs that route database changes using rules that can be updated at runtime."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.functions.aggregates import total
from tidehouse.jobs.dimensions import provision_tables
from tidehouse.operators.changes import (
    CHANGE_FEED,
    data,
    is_insert,
    parse_valid_changes,
)
from tidehouse.operators.dimensions import lookup_as_of
from tidehouse.operators.envelopes import to_changes
from tidehouse.operators.joins import union_by_name
from tidehouse.operators.rejects import rejected
from tidehouse.operators.routing import OUTPUTS, dimension_writes, route
from tidehouse.operators.rules import RULE_KEY, build_rule_history, build_rule_versions
from tidehouse.session import run_concurrently
from tidehouse.sources.rule_feeds import get_or_create_snapshot, parse_envelopes
from tidehouse.sources.topics import Topics
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.journal import Batch
from tidehouse.storage.scratch import materialize, materialize_partitions
from tidehouse.storage.tables import AppendTable, VersionedTable
from tidehouse.streaming.runner import (
    share_via_shuffle,
    track_min_seq_per_key,
    start_multi_stream_job,
    start_single_pass,
)

# Reloads the rule history. Called for every micro-batch.
RuleReader = Callable[[], DataFrame]


def get_batch_rules(
    batch: Batch, read_rules: RuleReader, saved_rules: VersionedTable
) -> DataFrame:
    """Return the rule history saved on the batch's first attempt, so replays route identically."""
    saved_rules.replace(read_rules(), batch)
    return saved_rules.read()


@dataclass(frozen=True)
class RoutingSinks:
    """Sinks for routed changes. Unrouted changes are quarantined with `fate` as the reason."""

    topics: Topics
    store: DimensionStore
    quarantine: AppendTable
    rejected_rules: VersionedTable
    apply_deletes: bool = False

    def deliver(
        self,
        changes: DataFrame,
        rule_history: DataFrame,
        batch: Batch,
        *other_rejects: DataFrame,
    ) -> DataFrame:
        """Route one batch of raw changes and return them with their routing outcome in `fate`."""
        spark = self.store.spark
        routed_df = route(changes, build_rule_versions(rule_history))
        outputs, _ = run_concurrently(
            spark,
            lambda: materialize_partitions(spark, routed_df, "output", OUTPUTS),
            lambda: provision_tables(
                rule_history, self.store, self.rejected_rules, batch
            ),
        )
        facts = outputs["fact"].select(
            F.col("sink_table").alias("topic"), "seq", "payload"
        )
        rejects = union_by_name(rejected(outputs["lost"], CHANGE_FEED), *other_rejects)
        run_concurrently(
            spark,
            lambda: self.store.merge(outputs["dimension"], batch, self.apply_deletes),
            lambda: self.topics.publish(facts, batch),
            lambda: self.quarantine.append(rejects, batch),
        )
        return union_by_name(*outputs.values())


def start_change_routing(
    messages: DataFrame,
    read_rules: RuleReader,
    sinks: RoutingSinks,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Route each change to the fact topic or dimension table specified by its rule.

    A change uses the rule that was in effect when it reached the broker; later rules never apply
    retroactively.
    """
    saved_rules = VersionedTable(messages.sparkSession, f"{checkpoint}/rules")

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        sinks.deliver(changes, get_batch_rules(batch, read_rules, saved_rules), batch)

    return start_single_pass(process_batch, checkpoint, interval, messages)


def _compute_updated_ledger(
    ledger: VersionedTable, rule_history: DataFrame, routed_df: DataFrame
) -> DataFrame:
    outcome = F.col("fate")
    ledger_keys = ["phase", "rule_seq"]
    count_conditions = {
        "facts": outcome == "fact",
        "dimension_writes": outcome == "dimension",
    }
    count_conditions["held_back"] = ~outcome.isin("fact", "dimension")
    batch_entries = routed_df.select(
        F.col("rule_phase").alias("phase"),
        "rule_seq",
        *(
            condition.cast("long").alias(name)
            for name, condition in count_conditions.items()
        ),
        *(F.col("seq").alias(name) for name in ("first_seq", "last_seq")),
    )
    rule_stats = (
        ledger.plus(batch_entries)
        .groupBy(ledger_keys)
        .agg(
            *(total(name).alias(name) for name in count_conditions),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
    )
    rules = rule_history.filter("sets").withColumnRenamed("seq", "rule_seq")
    ledger_rules = rules.select(*ledger_keys, *RULE_KEY, "sink_table")
    return ledger_rules.join(rule_stats, ledger_keys, "left").fillna(
        0, list(count_conditions)
    )


def start_live_routing(
    messages: DataFrame,
    rule_envelopes: DataFrame,
    snapshot: DataFrame,
    sinks: RoutingSinks,
    ledger: VersionedTable,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Route changes using a rule `snapshot` and a CDC stream of subsequent rule changes.

    The snapshot is saved on the first start, and a batch's rule envelopes apply before its changes.
    `ledger` has one row for every rule ever set, summarizing the changes that matched it: counts of
    facts, dimension writes and unrouted changes, and their first and last `seq`.
    """
    snapshot = get_or_create_snapshot(snapshot, f"{checkpoint}/rule_snapshot")
    rule_changes = VersionedTable(messages.sparkSession, f"{checkpoint}/rule_changes")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # A micro-batch can't be pruned to a single source, so it is scanned once per source.
        envelopes = materialize(
            batch_df.filter("is_rule").drop("is_rule").dropDuplicates(["seq"])
        )
        rule_changes.replace(rule_changes.plus(parse_envelopes(envelopes)), batch)
        rule_history = materialize(build_rule_history(snapshot, rule_changes.read()))
        rule_rejects = rejected(to_changes(envelopes), "rule_changes")
        routed_df = sinks.deliver(
            batch_df.filter("not is_rule").drop("is_rule"),
            rule_history,
            batch,
            rule_rejects,
        )
        ledger.replace(_compute_updated_ledger(ledger, rule_history, routed_df), batch)

    # Poll the rules last, so that they are at least as recent as the changes.
    combined_stream = messages.withColumn("is_rule", F.lit(False)).unionByName(
        rule_envelopes.withColumn("is_rule", F.lit(True))
    )
    return start_single_pass(process_batch, checkpoint, interval, combined_stream)


def start_point_in_time_enrichment(
    messages: DataFrame,
    read_rules: RuleReader,
    store: DimensionStore,
    enriched_table: AppendTable,
    checkpoint: str,
    *,
    fact_table: str = "order_detail",
    foreign_key: str = "sku_id",
    dimension: str = "dim_sku",
    fields: Sequence[str] = ("title", "category_id", "price"),
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich facts from a dimension that the same stream updates, and keep that dimension current.

    Each fact sees exactly the writes that arrived before it, including within its own micro-batch.
    """
    saved_rules = VersionedTable(store.spark, f"{checkpoint}/rules")

    def process_batch(
        batch: Batch, changes: DataFrame, facts: DataFrame, firsts: DataFrame
    ) -> None:
        def route_writes() -> DataFrame:
            rule_versions = build_rule_versions(
                get_batch_rules(batch, read_rules, saved_rules)
            )
            return materialize(dimension_writes(changes, rule_versions, dimension))

        writes, new_facts = run_concurrently(
            store.spark,
            route_writes,
            lambda: materialize(facts.join(firsts, "seq", "left_semi")),
        )
        # Write the facts first, so a replay either skips them or reads the pre-merge dimension.
        stored_df = store.rows_for(dimension, new_facts, foreign_key)
        enriched_table.append(
            lookup_as_of(new_facts, foreign_key, stored_df, writes, fields), batch
        )
        store.merge(writes, batch)

    inserts = parse_valid_changes(messages, fact_table).filter(is_insert())
    facts = share_via_shuffle(inserts.select("record_id", "seq", data(foreign_key)))
    first_seqs = track_min_seq_per_key(facts, "record_id")
    return start_multi_stream_job(
        process_batch,
        checkpoint,
        interval,
        changes=messages,
        facts=facts,
        firsts=first_seqs,
    )
