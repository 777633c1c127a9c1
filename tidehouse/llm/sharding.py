"""Sharding with a consistent-hash ring, virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). A key
maps to the next virtual node clockwise, skipping nodes whose shard is full. All keys that map to a
node share the same probe sequence, so overflow can be planned from per-node counts. Each row's
placement is then looked up in the plan by its global rank on the ring.
"""

import math
from collections.abc import Sequence
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.llm.frames import with_global_rank

VIRTUAL_NODES = 256

_NODE_COL = "#node"
_POSITION_COL = "#position"
_PLACEMENT_COL = "#place"


class ShardRange(NamedTuple):
    """A range of consecutive row ranks mapped to consecutive slots in one shard."""

    first_rank: int
    shard: int
    first_slot: int


class HashRing:
    """Virtual nodes in clockwise order. Their positions don't depend on the number of shards."""

    def __init__(self, num_shards: int, virtual_nodes: int = VIRTUAL_NODES):
        if min(num_shards, virtual_nodes) < 1:
            raise ValueError("a ring needs at least one shard and one virtual node")
        nodes = sorted(
            (self._position(shard, replica), shard, replica)
            for shard in range(num_shards)
            for replica in range(virtual_nodes)
        )
        self.shards = num_shards
        self.positions, self.owners, self.replicas = zip(*nodes)

    @staticmethod
    def _position(shard: int, replica: int) -> int:
        digest = blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    def capacities(self, num_rows: int, slack: float) -> list[int]:
        if slack > 0:
            return [math.ceil((1 + slack) * num_rows / self.shards)] * self.shards
        base_size, remainder = divmod(num_rows, self.shards)
        return [base_size + (shard < remainder) for shard in range(self.shards)]

    def plan(self, counts: Sequence[int], slack: float) -> list[ShardRange]:
        """Assign rank ranges to shards, given the per-node key `counts`.

        All keys try their primary node before any overflow is reassigned. A full shard rejects keys
        from its highest-numbered replicas, so mostly the same keys overflow when the ring or the
        corpus changes.
        """
        capacities = self.capacities(sum(counts), slack)
        loads = [0] * self.shards
        pending = sorted(
            zip(range(len(counts)), accumulate(counts, initial=0), counts),
            key=lambda key_range: self.replicas[key_range[0]],
        )
        ranges = []
        while pending:
            overflow = []
            for node, first_rank, count in pending:
                shard = self.owners[node]
                if assigned := min(count, capacities[shard] - loads[shard]):
                    ranges.append(ShardRange(first_rank, shard, loads[shard]))
                    loads[shard] += assigned
                if assigned < count:
                    overflow.append(
                        (
                            (node + 1) % len(counts),
                            first_rank + assigned,
                            count - assigned,
                        )
                    )
            pending = overflow
        return sorted(ranges)


def _next_node(ring: HashRing, position: Column) -> Column:
    nodes = np.array(ring.positions, dtype=np.int64)

    @F.arrow_udf("long")
    def next_node(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(nodes, positions.to_numpy()) % len(nodes))

    return next_node(position)


def _lookup_placement(ranges: Sequence[ShardRange], rank: Column) -> Column:
    first_ranks, shards, first_slots = np.array(ranges, dtype=np.int64).reshape(-1, 3).T

    @F.arrow_udf("struct<shard int, slot long>")
    def lookup_placement(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        range_idx = np.searchsorted(first_ranks, ranks, side="right") - 1
        slots = first_slots[range_idx] + ranks - first_ranks[range_idx]
        return pa.StructArray.from_arrays(
            [shards[range_idx].astype(np.int32), slots], ["shard", "slot"]
        )

    return lookup_placement(rank)


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    slack: float = 0.0,
) -> DataFrame:
    """Add `shard` and `slot` columns. Slots are contiguous from 0 within each shard.

    Without `slack`, shard sizes differ by at most one. With it, a shard may exceed the mean by that
    fraction, and fewer keys overflow their primary node. Null is a valid key. Rows with the same
    key are ordered by the `ties` columns and overflow like distinct keys, so the load bound holds
    regardless of key skew.
    """
    sort_cols = {
        f"#order{index}": F.col(name) for index, name in enumerate((key, *ties))
    }
    hashed = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(key).alias(_POSITION_COL),
        *(column.alias(name) for name, column in sort_cols.items()),
    ).withColumn(_NODE_COL, _next_node(ring, F.col(_POSITION_COL)))
    ranked = with_global_rank(hashed, [_NODE_COL, _POSITION_COL, *sort_cols])

    node_counts = dict(ranked.groupBy(_NODE_COL).count().collect())
    ranges = ring.plan(
        [node_counts.get(node, 0) for node in range(len(ring.owners))], slack
    )
    assigned = ranked.select(
        "row.*", _lookup_placement(ranges, ranked["rank"]).alias(_PLACEMENT_COL)
    )
    return assigned.withColumns(
        {n: F.col(_PLACEMENT_COL)[n] for n in ("shard", "slot")}
    ).drop(_PLACEMENT_COL)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet table partitioned by shard, with consecutive slots in each file."""
    shard_part = F.floor(F.col("slot") / rows_per_file)
    (
        sharded.withColumn("shard_part", shard_part)
        .repartition("shard", "shard_part")
        .sortWithinPartitions("shard", "shard_part", "slot")
        .write.partitionBy("shard", "shard_part")
        .parquet(path)
    )
