"""Detect whether an event has a follow-up within a time range, without a pairwise range join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.functions.times import slot_start
from tidehouse.operators.joins import skew_join


@dataclass(frozen=True)
class FollowUp:
    """Detects follow-ups with the same `keys` within [`ts` + `earliest`, `ts` + `latest`].

    Time is bucketed into slots as wide as that range, so a range overlaps at most two adjacent
    slots. It contains a follow-up if and only if it contains the last one in the first slot or the
    first one in the second. Two timestamps per slot thus summarise any number of follow-ups.
    """

    keys: Sequence[str]
    earliest: int
    latest: int

    @property
    def width(self) -> int:
        return self.latest - self.earliest + 1

    def slots(self, events: DataFrame, is_follow_up: Column | None = None) -> DataFrame:
        """Aggregate follow-ups per key and slot. Also supports streaming input.

        Events for which `is_follow_up` is false contribute only their lookup slot, which makes a
        streaming aggregation emit its current state for that slot.
        """
        slot = slot_start(F.col("ts"), self.width)
        follow_up_ts = (
            F.col("ts") if is_follow_up is None else F.when(is_follow_up, F.col("ts"))
        )
        target_slots = F.when(
            follow_up_ts.isNull(), F.array(self._asked_slot())
        ).otherwise(F.array(slot, slot - self.width))
        is_in_slot = F.col("time") < F.col("slot") + self.width
        return (
            events.select(
                *self.keys,
                follow_up_ts.alias("time"),
                F.explode(target_slots).alias("slot")
            )
            .groupBy(*self.keys, "slot")
            .agg(
                F.max(F.when(is_in_slot, F.col("time"))).alias("last_inside"),
                F.min(F.when(~is_in_slot, F.col("time"))).alias("first_beyond"),
            )
        )

    def mark(
        self, events: DataFrame, slots: DataFrame, output_column: str
    ) -> DataFrame:
        """Add a boolean `output_column` that is true if `slots` contains a follow-up to the event."""
        has_follow_up = (F.col("last_inside") >= F.col("ts") + self.earliest) | (
            F.col("first_beyond") <= F.col("ts") + self.latest
        )
        events_with_slot = events.withColumn("slot", self._asked_slot())
        return skew_join(events_with_slot, slots, [*self.keys, "slot"]).select(
            *events.columns,
            F.coalesce(has_follow_up, F.lit(False)).alias(output_column)
        )

    def _asked_slot(self) -> Column:
        return slot_start(F.col("ts") + self.earliest, self.width)
