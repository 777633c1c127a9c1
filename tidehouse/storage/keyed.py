"""Merge-on-read tables: a micro-batch reads only affected partitions and writes only changed rows.

A write adds a delta layer of changed rows and tombstones to each affected partition, and readers
take the latest version of every key. `compact` merges the layers; it is a separate job that may run
concurrently with the stream that writes the table.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.times import HOUR_MS
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.storage.journal import Batch
from tidehouse.storage.tables import Partitions, VersionedTable

# Metadata columns, prefixed to avoid collisions with data columns.
REMOVED = "#removed"
_REVISION = "#revision"
_PART = "#part"
_PART_FOLDER = "in-part"


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows found only in `after`, plus those only in `before` flagged as `REMOVED`."""
    combined = union_by_name(
        after.withColumn(REMOVED, F.lit(False)), before.withColumn(REMOVED, F.lit(True))
    )
    removed_flag = F.when(F.count("*") == 1, F.max(REMOVED)).alias(REMOVED)
    return (
        combined.groupBy(after.columns)
        .agg(removed_flag)
        .filter(F.col(REMOVED).isNotNull())
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join that treats null join keys as equal."""
    join_key = F.struct(*on).alias("#on")
    right_keys = right.select(join_key).distinct()
    return skew_join(left.select("*", join_key), right_keys, ["#on"], how).drop("#on")


class LayeredTable(VersionedTable):
    """A table with one row per key and partition. If `keys` is omitted, uses the stored layout."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        divide_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.keys = list(keys or self.properties()["keys"])
        self._divide_by = list(divide_by if keys else self.properties()["divide_by"])
        # Partition by copies of the columns, so that reads need no partition discovery.
        self._copies = {f"by-{name}": name for name in self._divide_by} | {
            _PART_FOLDER: _PART
        }
        self._partition_by = list(self._copies)
        self._identity = [*self.keys, *self._copies.values()]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        return self._merged(self._layers(partitions)).select(self.columns())

    def layer_count(self) -> int:
        return len(self._folders())

    def compact(self, min_layers: int = 2) -> None:
        """Compact each partition with at least `min_layers` layers, without changing its rows."""
        partition_layers = [
            layers for layers in self._layers(None) if len(layers) >= max(min_layers, 2)
        ]
        if partition_layers:
            self._swap(
                set(chain(*partition_layers)),
                self._write_layer(self._merged(partition_layers)),
            )

    def _matching(
        self, df: DataFrame, on: Sequence[str], partitions: Partitions
    ) -> DataFrame:
        """Look up rows matching `df`, filtering first so that only their versions are merged."""
        partition_layers = self._layers(partitions)
        stored = self._stamped(chain(*partition_layers))
        if not partition_layers:
            return stored.select(self.columns()).limit(0)
        stored = _null_safe_join(stored, df, on, "left_semi")
        if any(len(layers) > 1 for layers in partition_layers):
            stored = self._newest(stored)
        return stored.filter(~F.col(REMOVED)).select(self.columns())

    def _add_layer(
        self, df: DataFrame, part: Column, batch: Batch | None, **properties
    ) -> None:
        if self.has_applied(batch):
            return
        revision = self.properties().get("revision", 0) + 1
        metadata_columns = {
            REMOVED: F.col(REMOVED) if REMOVED in df.columns else F.lit(False),
            _REVISION: F.lit(revision).cast("long"),
            _PART: part.cast("string"),
        }
        new_folders = self._write_layer(df.withColumns(metadata_columns))
        layout = {"revision": revision, "keys": self.keys, "divide_by": self._divide_by}
        self._commit(
            df.drop(REMOVED).schema, (), new_folders, batch, properties | layout
        )

    def _write_layer(self, df: DataFrame) -> list[str]:
        with_partition_columns = df.withColumns(
            {copy: F.col(name) for copy, name in self._copies.items()}
        )
        return self._write(
            with_partition_columns.hint("rebalance", *map(F.col, self._copies))
        )

    def _layers(self, partitions: Partitions | None) -> list[list[str]]:
        """Return the layer folders of each partition, oldest first."""
        by_partition = defaultdict(list)
        for folder in self._folders(partitions):
            by_partition[folder.partition("/")[2]].append(folder)
        return list(by_partition.values())

    def _stamped(self, folders: Iterable[str]) -> DataFrame:
        schema = (
            self._schema()
            .add(REMOVED, "boolean")
            .add(_REVISION, "long")
            .add(_PART, "string")
        )
        return self.spark.read.schema(schema).parquet(*map(self._path_of, folders))

    def _newest(self, versions: DataFrame) -> DataFrame:
        # A delete and an insert in the same revision form an update, so the insert takes precedence.
        latest = F.max_by(F.struct("*"), F.struct(_REVISION, ~F.col(REMOVED)))
        return (
            versions.groupBy(self._identity).agg(latest.alias("#row")).select("#row.*")
        )

    def _merged(self, partition_layers: list[list[str]]) -> DataFrame:
        df = self._stamped(layers[0] for layers in partition_layers if len(layers) == 1)
        if uncompacted := [layers for layers in partition_layers if len(layers) > 1]:
            deltas = self._stamped(chain(*(layers[1:] for layers in uncompacted)))
            base = self._stamped(layers[0] for layers in uncompacted)
            unchanged = _null_safe_join(base, deltas, self._identity, "left_anti")
            df = union_by_name(df, unchanged, self._newest(deltas))
        return df.filter(~F.col(REMOVED))


class KeyedTable(LayeredTable):
    """A table with one row per key, hash-bucketed by all keys or by the subset `bucket_by`.

    The first write fixes the number of `buckets`, which defaults to one per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ):
        super().__init__(spark, path, keys)
        self._bucket_by = list(bucket_by or keys)
        self._first_buckets = buckets or spark.sparkContext.defaultParallelism

    def matching(self, df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows that match `df` on the join keys `on` (all keys by default).

        Buckets are pruned when the join keys include all bucketing columns.
        """
        on = on or self.keys
        buckets = range(self._buckets())
        if self.holds() and set(on) >= set(self._bucket_by):
            buckets = [
                bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
            ]
        return self._matching(df, on, {_PART_FOLDER: buckets})

    def plus_matching(self, df: DataFrame) -> DataFrame:
        """Union `df` with the stored rows that have matching keys."""
        return df.unionByName(self.matching(df)) if self.holds() else df

    def upsert(self, df: DataFrame, batch: Batch | None = None, **properties) -> None:
        """Upsert full rows, which may add new columns, and delete those flagged as `REMOVED`."""
        self._add_layer(
            df, self._bucket(), batch, buckets=self._buckets(), **properties
        )

    def _buckets(self) -> int:
        return self.properties().get("buckets", self._first_buckets)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(self._buckets()))


class DatedTable(LayeredTable):
    """A table of results that late events can revise, partitioned by the periods a row spans.

    The first write fixes the period length. Timestamps are epoch milliseconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        divide_by: Sequence[str] = (),
        period_ms: int = HOUR_MS,
    ):
        super().__init__(spark, path, keys, divide_by)
        self._period_ms = self.properties().get("period_ms", period_ms)

    def near(
        self, df: DataFrame, on: Sequence[str], start_ts: Column, end_ts: Column
    ) -> DataFrame:
        """Return the stored rows matching `df` on the columns `on`, which the key must determine.

        Reads only the partitions that overlap some row's range from `start_ts` to `end_ts`.
        """
        spans = {folder.rpartition("=")[2] for folder in self._folders()}
        query_ranges = (
            df.select(*self._periods(start_ts, end_ts)).distinct().collect()
            if spans
            else []
        )

        def overlaps_query(span: str) -> bool:
            start, end = map(int, span.split("_"))
            return any(
                start <= query_end and query_start <= end
                for query_start, query_end in query_ranges
            )

        return self._matching(
            df, on, {_PART_FOLDER: list(filter(overlaps_query, spans))}
        )

    def revise(
        self,
        changes: DataFrame,
        start_ts: Column,
        end_ts: Column,
        batch: Batch,
        **properties,
    ) -> None:
        """Apply `changes` from `diff_rows`, each of which spans `start_ts` to `end_ts`."""
        span = F.concat_ws("_", *self._periods(start_ts, end_ts))
        self._add_layer(changes, span, batch, period_ms=self._period_ms, **properties)

    def _periods(self, *timestamps: Column) -> list[Column]:
        return [F.floor(ts / self._period_ms) for ts in timestamps]
