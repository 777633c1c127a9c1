"""Best-fit-decreasing bin packing of documents into training sequences, with conflict constraints.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, and pieces are packed by decreasing length. In addition, a sequence holds
at most one piece per duplicate cluster and a limited number per source. Pieces are randomly
partitioned into fixed-size pools, each representative of the corpus and packed independently.
Underfilled bins are then pooled and repacked until the bin count stops decreasing.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidehouse.llm.expressions import (
    identity,
    let,
    text_or_empty,
    remove_white_space,
    words,
)
from tidehouse.llm.frames import with_global_rank
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.storage.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Packing limits: at most `capacity` tokens and `per_source` pieces per source per sequence."""

    capacity: int = 2048
    per_source: int = 2
    pool_size: int = 4096

    def __post_init__(self):
        if min(self.capacity, self.per_source, self.pool_size) < 1:
            raise ValueError(f"all limits must be positive: {self}")


class _Bin(NamedTuple):
    """A bin, ordered by residual capacity. `sources[k]` is a bitmask of sources with > k pieces."""

    residual: int
    number: int
    clusters: int
    sources: tuple[int, ...]

    def with_piece(self, length: int, source_mask: int, cluster_mask: int) -> "_Bin":
        prev_masks = (source_mask, *self.sources)
        sources = tuple(
            mask | (prev & source_mask) for mask, prev in zip(self.sources, prev_masks)
        )
        return _Bin(
            self.residual - length, self.number, self.clusters | cluster_mask, sources
        )


def _assign_bitmasks(values: Iterable[Hashable]) -> Iterator[int]:
    """Map each distinct value to a unique bit. Nulls map to 0, so they never conflict."""
    positions = {}
    return (
        0 if value is None else 1 << positions.setdefault(value, len(positions))
        for value in values
    )


def best_fit(
    lengths: Iterable[int], sources: Iterable, clusters: Iterable, config: PackingConfig
) -> Iterator[tuple[int, int] | tuple[None, None]]:
    """Yield each piece's bin and offset, using the tightest compatible bin or opening a new one."""
    bins, n_bins = [], 0
    for length, source_mask, cluster_mask in zip(
        lengths, _assign_bitmasks(sources), _assign_bitmasks(clusters)
    ):
        if not length:
            yield None, None
            continue
        for index in range(bisect_left(bins, (length,)), len(bins)):
            if not (
                bins[index].sources[-1] & source_mask
                or bins[index].clusters & cluster_mask
            ):
                target_bin = bins.pop(index)
                break
        else:
            target_bin = _Bin(config.capacity, n_bins, 0, (0,) * config.per_source)
            n_bins += 1
        yield target_bin.number, config.capacity - target_bin.residual
        insort(bins, target_bin.with_piece(length, source_mask, cluster_mask))


def _pack_pools(
    pieces: DataFrame, pool_key: Column, config: PackingConfig
) -> DataFrame:
    """Repack each pool of whole bins, reusing its bin IDs, unless that would require more bins."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("rank", "ascending")])
        columns = [pool[name].to_pylist() for name in ("length", "source", "cluster")]
        if (columns[0][0] or 0) > config.capacity:
            raise ValueError(f"a piece of length {columns[0][0]} exceeds the capacity")
        bins, offsets = zip(*best_fit(*columns, config))
        bin_sizes = {
            n: offset + length
            for n, offset, length in zip(bins, offsets, columns[0])
            if length
        }
        bin_ids = dict(enumerate(sorted(set(pool["bin"].to_pylist()))))
        if len(bin_sizes) > len(bin_ids):
            return pool
        assignments = {
            "bin": pa.array(map(bin_ids.get, bins), pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
            "has_room": pa.array(
                n in bin_sizes and bin_sizes[n] < config.capacity for n in bins
            ),
        }
        for name, values in assignments.items():
            pool = pool.drop_columns(name).append_column(name, values)
        return pool

    pooled = pieces.withColumn("pool", pool_key)
    schema = StructType(list(pooled.drop("bin", "offset", "has_room").schema))
    schema.add("bin", "long").add("offset", "long").add("has_room", "boolean")
    return pooled.select(schema.names).groupBy("pool").applyInArrow(pack_pool, schema)


def _repack_underfilled_bins(
    packed: DataFrame, n_pools: int, config: PackingConfig
) -> DataFrame:
    """Repack underfilled bins until a pass uses a single pool or fails to reduce the bin count."""
    has_room = F.col("has_room")
    starts_bin = F.col("offset") == 0
    count_exprs = [
        F.count_if(cond) for cond in (starts_bin, starts_bin & has_room, has_room)
    ]
    completed_dfs, prev_n_bins = [], None
    while n_pools > 1:
        packed = materialize(packed)
        n_bins, n_underfilled_bins, n_remaining_pieces = packed.agg(
            *count_exprs
        ).first()
        if n_bins == prev_n_bins or n_underfilled_bins < 2:
            break
        completed_dfs.append(packed.filter(~has_room))
        n_pools = math.ceil(n_remaining_pieces / config.pool_size)
        prev_n_bins = n_underfilled_bins
        pool_key = F.pmod(F.xxhash64("bin", F.lit(len(completed_dfs))), F.lit(n_pools))
        packed = _pack_pools(packed.filter(has_room), pool_key, config)
    return union_by_name(*completed_dfs, packed)


def pack_pieces(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add `bin` and `offset` to a DataFrame with `length`, `source` and `cluster` columns.

    Lengths may be in any unit, such as BPE tokens, and must not exceed the capacity. Zero-length
    pieces get a null bin. Bin IDs are unique but not contiguous. The result is deterministic and
    independent of input partitioning.
    """
    pieces = pieces.drop("bin", "offset")
    hashed = pieces.select(
        F.struct("*").alias("row"),
        "length",
        "source",
        "cluster",
        F.xxhash64("*").alias("lot"),
    )
    # Start each piece in its own bin so the first pass never runs out of bin IDs.
    initial_bins = with_global_rank(hashed, ["lot"]).withColumns(
        {"bin": F.col("rank"), "offset": F.lit(0).cast("long"), "has_room": F.lit(True)}
    )
    packed = _pack_pools(initial_bins, F.expr(f"rank div {config.pool_size}"), config)
    n_pools = math.ceil(initial_bins.count() / config.pool_size)
    return _repack_underfilled_bins(packed, n_pools, config).select(
        "row.*", "bin", "offset"
    )


def _piece_spans(n_words: Column, capacity: int) -> Column:
    def build_span(start: Column) -> Column:
        length = F.least(n_words - start, F.lit(capacity))
        return F.struct(start.alias("start"), length.alias("length"))

    last_word_index = F.greatest(n_words - 1, F.lit(0))
    return F.transform(
        F.sequence(F.lit(0), last_word_index, F.lit(capacity)), build_span
    )


def _piece_texts(text: Column, capacity: int) -> Column:
    """Split the text into pieces of at most `capacity` words, preserving all whitespace."""

    def build_pieces(tokens: Column) -> Column:
        return F.transform(
            _piece_spans(F.size(tokens), capacity),
            lambda span: F.array_join(
                F.slice(tokens, span["start"] + 1, span["length"]), ""
            ),
        )

    # Every word but the last takes at least two bytes, so short texts can skip the word count.
    fits = (F.octet_length(text) <= 2 * capacity) | (F.size(words(text)) <= capacity)
    words_with_whitespace = F.regexp_extract_all(text, F.lit(r"\s*\S+\s*"), 0)
    return F.when(fits, F.array(text)).otherwise(
        let(words_with_whitespace, build_pieces)
    )


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    cluster: Column | None = None,
) -> DataFrame:
    """Pack documents by word count, returning one row per piece. Requires a `source` column.

    Each row has `bin`, `offset`, `doc_id`, `source`, `cluster`, the piece's `start` and `length`
    within its document, and its `text`. By default, texts that differ only in whitespace form a
    cluster; pass `cluster` to override this. Null sources and clusters never conflict. A document
    with no words yields one row with length 0 and a null bin. Duplicate rows are all kept and
    packed into separate bins.
    """
    text, capacity = text_or_empty(), config.capacity
    pieces = docs.select(
        identity().alias("identity"),
        "source",
        (F.xxhash64(remove_white_space(text)) if cluster is None else cluster).alias(
            "cluster"
        ),
        F.inline(let(F.size(words(text)), partial(_piece_spans, capacity=capacity))),
    )
    texts = (
        docs.select(identity().alias("identity"), text.alias("text"))
        .dropDuplicates(["identity"])
        .select("identity", F.posexplode(_piece_texts(F.col("text"), capacity)))
        .select(
            "identity",
            (F.col("pos") * capacity).alias("start"),
            F.col("col").alias("text"),
        )
    )
    return skew_join(
        pack_pieces(pieces, config), texts, ["identity", "start"], "inner"
    ).select(
        "bin",
        "offset",
        "identity.doc_id",
        "source",
        "cluster",
        "start",
        "length",
        "text",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate to one row per bin, with total `length` and offset-ordered `doc_ids`, `texts`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
    return (
        packed.filter(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(
            F.sum("length").alias("length"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["text"].alias("texts"),
        )
    )
