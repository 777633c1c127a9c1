"""Parsing, late event detection and the interval join for the order and receipt feeds."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import total
from tidehouse.functions.texts import as_integer, as_seconds, null_if_empty
from tidehouse.functions.times import slot_start
from tidehouse.operators.joins import union_by_name, tiled_join
from tidehouse.operators.sequences import greatest_before, with_running

ORDER_FEED = "order_log"
RECEIPT_FEED = "receipt_log"
FEEDS = (ORDER_FEED, RECEIPT_FEED)
ORDER_FIELDS = ("user_id", "action", "tx_id", "ts")
RECEIPT_FIELDS = ("tx_id", "channel", "ts")

# The two sides of a transaction. Payments must sort before receipts within the same second.
PAY = "pay"
RECEIPT = "receipt"

MAX_OUT_OF_ORDER_S = 1


class MatchBounds(NamedTuple):
    """The maximum number of seconds a receipt may occur before and after its payment.

    Equivalently, a receipt waits `before` seconds for a match and a payment waits `after` seconds.
    """

    before: int = 3
    after: int = 5

    def wait(self) -> Column:
        """Return an event's wait time in seconds, based on its `side`."""
        return F.when(is_pay(), self.after).otherwise(self.before)


DEFAULT_BOUNDS = MatchBounds()


def _split_fields(lines: DataFrame, feed: str, field_names: Sequence[str]) -> DataFrame:
    """Split each line into named columns, without quoting or trimming. Extra fields are ignored."""
    # Predicates can't be pushed below a generator, so each line is split only once.
    split_lines = lines.withColumn("fields", F.explode(F.array(F.split("line", ","))))
    return split_lines.select(
        F.lit(feed).alias("feed"),
        *(name for name in lines.columns if name != "feed"),
        (F.size("fields") < len(field_names)).alias("short"),
        *(
            null_if_empty(F.get("fields", index)).alias(name)
            for index, name in enumerate(field_names)
        ),
    ).withColumn("ts", as_seconds(F.col("ts")))


def parse_orders(lines: DataFrame) -> DataFrame:
    """Parse order lines. `reason` holds any error; `valid` requires a user id and a timestamp."""
    parsed_lines = _split_fields(lines, ORDER_FEED, ORDER_FIELDS).withColumn(
        "user_id", as_integer(F.col("user_id"))
    )
    reason = (
        F.when(F.col("short"), "too_few_fields")
        .when(F.col("user_id").isNull(), "bad_user_id")
        .when(F.col("ts").isNull(), "bad_ts")
        .when((F.col("action") == PAY) & F.col("tx_id").isNull(), "no_tx_id")
    )
    is_valid = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    side = F.when(F.col("action") == PAY, PAY)
    return parsed_lines.withColumns(
        {"reason": reason, "valid": is_valid, "side": side}
    ).drop("short")


def parse_receipts(lines: DataFrame) -> DataFrame:
    """Parse receipt lines. `reason` holds any error; `valid` requires a timestamp."""
    reason = (
        F.when(F.col("short"), "too_few_fields")
        .when(F.col("ts").isNull(), "bad_ts")
        .when(F.col("tx_id").isNull(), "no_tx_id")
    )
    derived_cols = {
        "reason": reason,
        "valid": F.col("ts").isNotNull(),
        "side": F.lit(RECEIPT),
    }
    return (
        _split_fields(lines, RECEIPT_FEED, RECEIPT_FIELDS)
        .withColumns(derived_cols)
        .drop("short")
    )


def parse_feeds(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Parse and union both feeds; `feed` identifies each row's source."""
    return union_by_name(parse_orders(orders), parse_receipts(receipts))


def payment_events(lines: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the payment and receipt events from parsed lines, distinguished by `side`."""
    detail_cols = [name for name in ("user_id", "channel") if name in lines.columns]
    return lines.filter(F.col("reason").isNull() & F.col("side").isNotNull()).select(
        "tx_id", "ts", "side", "seq", *detail_cols, *extra_cols
    )


def is_pay() -> Column:
    return F.col("side") == PAY


def with_watermark(
    lines: DataFrame,
    max_out_of_order_s: int = MAX_OUT_OF_ORDER_S,
    max_ts_by_feed: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the valid lines, each with its `watermark_ts` at arrival and a `late` flag.

    A feed's watermark is the maximum event time of its earlier lines minus `max_out_of_order_s`.
    Spark's built-in watermark advances only between micro-batches; this one advances per line, so
    results don't depend on batching. `max_ts_by_feed` holds the maxima from earlier batches.
    """
    valid_lines = lines.filter("valid")
    lines_with_max_ts = with_running(
        valid_lines, ["feed"], ["seq"], greatest_ts=greatest_before(F.col("ts"))
    )
    max_ts = F.col("greatest_ts")
    for feed, ts in (max_ts_by_feed or {}).items():
        max_ts = F.greatest(max_ts, F.when(F.col("feed") == feed, ts))
    watermark = max_ts - max_out_of_order_s
    is_late = (F.col("ts") < watermark).eqNullSafe(True)
    return lines_with_max_ts.withColumns(
        {"watermark_ts": watermark, "late": is_late}
    ).drop("greatest_ts")


def time_reached(
    lines: DataFrame, previous_max_ts: Mapping[str, int]
) -> dict[str, int]:
    """Return each feed's maximum event time across its valid `lines` and `previous_max_ts`."""
    batch_max_ts = lines.filter("valid").groupBy("feed").agg(F.max("ts")).collect()
    return {
        **previous_max_ts,
        **{feed: max(ts, previous_max_ts.get(feed, ts)) for feed, ts in batch_max_ts},
    }


def can_still_pair(deadline: Column, max_ts_by_feed: Mapping[str, int]) -> Column:
    """Check that the opposite feed's maximum event time has not passed `deadline`."""
    other_feed_max_ts = F.when(is_pay(), max_ts_by_feed.get(RECEIPT_FEED, 0)).otherwise(
        max_ts_by_feed.get(ORDER_FEED, 0)
    )
    return other_feed_max_ts <= deadline


def join_within_bounds(
    events: DataFrame, bounds: MatchBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Join each payment to every receipt of its transaction within `bounds` (inclusive).

    Returns `tx_id` and the `pay` and `receipt` structs. The join key includes a time slot, so a
    reused transaction id is spread across partitions and only events close in time are compared.
    """
    if bounds.before + bounds.after < 0:
        raise ValueError(f"no time lies within {bounds}")
    slot_width_s = 4 * (bounds.before + bounds.after + 1)
    ts = F.col("ts")

    def select_side(side: str, slot: Column) -> DataFrame:
        event_struct = F.struct(
            *(name for name in events.columns if name not in ("tx_id", "side"))
        )
        side_events = events.filter(F.col("side") == side)
        return side_events.select("tx_id", slot.alias("slot"), event_struct.alias(side))

    start_slot = slot_start(ts - bounds.before, slot_width_s)
    end_slot = slot_start(ts + bounds.after, slot_width_s)
    payments = select_side(
        PAY, F.explode(F.sequence(start_slot, end_slot, F.lit(slot_width_s)))
    )
    candidate_pairs = tiled_join(
        payments, select_side(RECEIPT, slot_start(ts, slot_width_s)), ["tx_id", "slot"]
    )
    gap = F.col("receipt.ts") - F.col("pay.ts")
    return candidate_pairs.filter(gap.between(-bounds.before, bounds.after)).drop(
        "slot"
    )


def pair_columns() -> list[Column]:
    """Flatten the `pay` and `receipt` structs into the columns stored for pairs and outcomes."""
    return [
        F.col("pay.seq").alias("pay_seq"),
        F.col("pay.user_id").alias("user_id"),
        F.col("pay.ts").alias("pay_ts"),
        F.col("receipt.seq").alias("receipt_seq"),
        F.col("receipt.channel").alias("channel"),
        F.col("receipt.ts").alias("receipt_ts"),
    ]


def sweep_bounds(
    events: DataFrame, candidate_bounds: Sequence[MatchBounds]
) -> DataFrame:
    """Count the events with a counterpart for each of `candidate_bounds`, without building pairs.

    Events are counted per transaction and second. The count within bounds is the difference of two
    running totals, computed over time slots that overlap by the widest bound.
    """
    max_bound_s = max(abs(bound) for bounds in candidate_bounds for bound in bounds)
    slot_width_s = 8 * max_bound_s + 1
    ts = F.col("ts")
    slots = F.sequence(
        slot_start(ts - max_bound_s, slot_width_s),
        slot_start(ts + max_bound_s, slot_width_s),
        F.lit(slot_width_s),
    )
    counts_per_second = (
        events.groupBy("tx_id", "ts")
        .agg(
            F.count_if(is_pay()).alias("pays"), F.count_if(~is_pay()).alias("receipts")
        )
        .withColumn("slot", F.explode(slots))
    )

    def running_total(col_name: str, offset: int) -> Column:
        window = Window.partitionBy("tx_id", "slot").orderBy("ts")
        running_sum = F.sum(col_name).over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(running_sum, F.lit(0))

    counts_in_bounds, reports = {}, []
    for index, (before, after) in enumerate(candidate_bounds):
        receipts_col = f"receipts_{index}"
        pays_col = f"pays_{index}"
        counts_in_bounds[receipts_col] = running_total(
            "receipts", after
        ) - running_total("receipts", -before - 1)
        counts_in_bounds[pays_col] = running_total("pays", before) - running_total(
            "pays", -after - 1
        )
        report = F.struct(
            F.lit(before).alias("before_s"),
            F.lit(after).alias("after_s"),
            total("pays").alias("payments"),
            total(F.when(F.col(receipts_col) >= 1, F.col("pays"))).alias(
                "covered_payments"
            ),
            total(F.when(F.col(receipts_col) >= 2, F.col("pays"))).alias(
                "ambiguous_payments"
            ),
            total(F.when(F.col(pays_col) >= 1, F.col("receipts"))).alias(
                "covered_receipts"
            ),
        )
        reports.append(report)
    return (
        counts_per_second.withColumns(counts_in_bounds)
        .filter(F.col("slot") == slot_start(ts, slot_width_s))
        .agg(F.array(*reports).alias("reports"))
        .select(F.inline("reports"))
    )
