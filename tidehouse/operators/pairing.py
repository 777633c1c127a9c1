"""One-to-one matching of payments and receipts, each of which waits from `since` to `until`.

Nearly all transactions have at most one event per side and are matched in a single aggregation.
Only the remaining (contested) transactions need ordered processing, which runs on pre-aggregated
events, one time slot at a time.

An outcome has a `status`, a `tx_id` and the columns of one or both sides.
"""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidehouse.functions.times import slot_start
from tidehouse.operators import matchers
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.operators.payments import PAY, RECEIPT, pair_columns
from tidehouse.operators.sequences import sum_before, merge_intervals, with_running
from tidehouse.storage.scratch import materialize

# Serialize the matchers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(matchers)

SLOT_S = 600

_SLOT_SUMMARY_SCHEMA = "tx_id string, burst long, slot long, note binary"
_RUN_KEYS = ["tx_id", "side", "since", "until"]


def _event_struct() -> Column:
    return F.struct("seq", "ts", "user_id", "channel", "since", "until")


def _side_structs() -> list[Column]:
    """Return an event as `pay` and `receipt` structs, one of which is null."""
    return [
        F.when(F.col("side") == side, _event_struct()).alias(side)
        for side in (PAY, RECEIPT)
    ]


def _status() -> Column:
    return (
        F.when(F.col(RECEIPT).isNull(), "unmatched_pay")
        .when(F.col(PAY).isNull(), "unmatched_receipt")
        .otherwise("matched")
        .alias("status")
    )


def to_unmatched_outcomes(events: DataFrame) -> DataFrame:
    """Convert events with no counterpart to unmatched outcomes."""
    return events.select("tx_id", *_side_structs()).select(
        _status(), "tx_id", *pair_columns()
    )


def _apply_matcher(
    df: DataFrame, rule: matchers.MatcherType, schema: StructType
) -> DataFrame:
    """Apply a matching rule to each transaction's rows in order, partitioned by time `slot`.

    Slots form a burst when a wait interval spans their boundaries. The single task that scans a
    burst reads only one summary per slot, so even a continuously active transaction is distributed.
    """

    def apply_phase(
        phase: matchers.Phase,
        input_df: DataFrame,
        partition_col: str,
        output_schema: StructType,
    ) -> DataFrame:
        sort_cols = [
            name
            for name in ("tx_id", "slot", "since", "side", "seq")
            if name in input_df.columns
        ]
        output_schema = output_schema.toNullable()
        map_fn = partial(
            matchers.run_phase,
            phase=phase,
            rule=rule,
            schema=to_arrow_schema(output_schema),
        )
        return (
            input_df.repartition("tx_id", partition_col)
            .sortWithinPartitions(sort_cols)
            .mapInArrow(map_fn, output_schema)
        )

    slots = df.groupBy("tx_id", "slot").agg(
        F.min("since").alias("start_ts"), F.max("until").alias("end_ts")
    )
    burst_slots = (
        merge_intervals(slots, "tx_id", 0)
        .withColumn(
            "slots", F.count("*").over(Window.partitionBy("tx_id", "chain_start"))
        )
        .filter(F.col("slots") > 1)
        .select("tx_id", "slot", F.col("chain_start").alias("burst"))
    )
    summary_schema = StructType.fromDDL(_SLOT_SUMMARY_SCHEMA)
    burst_rows = df.join(burst_slots, ["tx_id", "slot"])
    summaries = apply_phase(
        matchers.summarise_slots, burst_rows, "slot", summary_schema
    )
    initial_states = apply_phase(
        matchers.scan_bursts, summaries, "burst", summary_schema
    ).drop("burst")
    return apply_phase(
        matchers.settle_slots, union_by_name(df, initial_states), "slot", schema
    )


def get_run_boundaries(events: DataFrame) -> DataFrame:
    """Return the first and last event for each transaction, side and wait interval."""
    first_and_last = F.array_distinct(
        F.array(F.min(_event_struct()), F.max(_event_struct()))
    )
    runs = events.groupBy(*_RUN_KEYS, "pending").agg(first_and_last.alias("ends"))
    return runs.select("tx_id", "side", "pending", F.inline("ends"))


def one_at_a_time(events: DataFrame, longest_wait_s: int) -> DataFrame:
    """Match contested events, buffering one event that a newer one from its side supersedes.

    Among one side's events in the same second, only the first can match a waiting counterpart and
    only the last stays buffered; those in between are always superseded. The matcher therefore
    receives at most four events per transaction per second.
    """
    boundary_events = get_run_boundaries(events)
    slotted_events = boundary_events.withColumns(
        {"slot": slot_start(F.col("since"), SLOT_S), "reach": F.lit(longest_wait_s)}
    )
    result_schema = StructType().add("status", "string")
    result_schema.add("event", boundary_events.schema).add(
        "counterpart", boundary_events.schema
    )
    side_cols = {
        side: F.when(F.col("event.side") == side, F.col("event")).otherwise(
            F.col("counterpart")
        )
        for side in (PAY, RECEIPT)
    }
    boundary_outcomes = (
        _apply_matcher(slotted_events, matchers.LatestEventMatcher, result_schema)
        .withColumns(side_cols)
        .select("status", "event.tx_id", *pair_columns())
    )
    superseded_outcomes = (
        events.join(boundary_events, ["side", "seq"], "left_anti")
        .select("tx_id", *_side_structs())
        .select(F.lit("superseded").alias("status"), "tx_id", *pair_columns())
    )
    return union_by_name(boundary_outcomes, superseded_outcomes)


def _group_into_outcomes(events: DataFrame, pair_key: Column) -> DataFrame:
    return (
        events.select("tx_id", pair_key.alias("pair"), *_side_structs())
        .groupBy("tx_id", "pair")
        .agg(F.max(PAY).alias(PAY), F.max(RECEIPT).alias(RECEIPT))
        .select(_status(), "tx_id", *pair_columns())
    )


def in_turn(events: DataFrame) -> DataFrame:
    """Match contested events in arrival order with no expiry: nth payment to nth receipt."""
    indexed_events = with_running(
        events, ["tx_id", "side"], ["seq"], place=sum_before(F.lit(1))
    )
    return _group_into_outcomes(indexed_events, F.col("place"))


def oldest_first(events: DataFrame, wait_s: int) -> DataFrame:
    """Match contested events in FIFO order, with every event expiring after `wait_s`.

    Events from the same side and second form a run. The matcher receives only the size of each
    run; an event's offset within its run then determines which counterpart, if any, it matches.
    """
    indexed_events = with_running(
        events, ["tx_id", "side"], ["since", "seq"], place=sum_before(F.lit(1))
    )
    slot_width_s = max(SLOT_S, wait_s)
    start_slot, end_slot = (
        slot_start(F.col(name), slot_width_s) for name in ("since", "until")
    )
    runs = (
        indexed_events.groupBy(_RUN_KEYS)
        .agg(F.min("place").alias("first_place"), F.count("*").alias("count"))
        .withColumn("slot", F.explode(F.array_distinct(F.array(start_slot, end_slot))))
        .withColumn("inherited", F.col("slot") != start_slot)
    )
    result_schema = StructType(list(runs.select(*_RUN_KEYS, "first_place").schema))
    result_schema.add("takers", "long").add("first_taken", "long")
    run_offset = F.col("place") - F.col("first_place")
    matches_waiting = (run_offset < F.col("takers")).eqNullSafe(True)
    # Key each pair by the side and index of the event that waited.
    pair_key = F.struct(
        ((F.col("side") == PAY) != matches_waiting).alias("payment_waited"),
        F.when(matches_waiting, F.col("first_taken") + run_offset)
        .otherwise(F.col("place"))
        .alias("place"),
    )
    return _group_into_outcomes(
        skew_join(
            indexed_events,
            _apply_matcher(runs, matchers.FifoMatcher, result_schema),
            _RUN_KEYS,
        ),
        pair_key,
    )


def _match_simple_transactions(transactions: DataFrame) -> DataFrame:
    """Match transactions with at most one event per side by overlap of their wait intervals."""
    pay = F.col(PAY)
    receipt = F.col(RECEIPT)
    null_col = F.lit(None)

    def build_outcome(pay_col: Column, receipt_col: Column) -> Column:
        return F.struct(pay_col.alias(PAY), receipt_col.alias(RECEIPT))

    has_overlap = (pay["since"] <= receipt["until"]) & (
        receipt["since"] <= pay["until"]
    )
    outcomes = F.when(has_overlap, F.array(build_outcome(pay, receipt))).otherwise(
        F.array(build_outcome(pay, null_col), build_outcome(null_col, receipt))
    )
    return (
        transactions.select("tx_id", F.inline(outcomes))
        .filter(pay.isNotNull() | receipt.isNotNull())
        .select(_status(), "tx_id", *pair_columns())
    )


def match_events(
    events: DataFrame, match_contested: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign each event to exactly one outcome, using `one_at_a_time`, `oldest_first` or `in_turn`.

    The optional `pending` column holds deadlines carried over from a transaction's earlier events.
    """
    if "pending" not in events.columns:
        events = events.withColumn("pending", F.lit(None).cast("array<bigint>"))
    is_contested = (F.greatest(F.count(PAY), F.count(RECEIPT)) > 1) | (
        F.count("pending") > 0
    )
    transactions = (
        events.select("tx_id", "pending", *_side_structs())
        .groupBy("tx_id")
        .agg(
            F.max(PAY).alias(PAY),
            F.max(RECEIPT).alias(RECEIPT),
            is_contested.alias("contested"),
        )
    )
    contested_ids = transactions.filter("contested").select("tx_id")
    contested_events = materialize(
        skew_join(events, contested_ids, ["tx_id"], "left_semi")
    )
    return union_by_name(
        _match_simple_transactions(transactions.filter("not contested")),
        match_contested(contested_events),
    )
