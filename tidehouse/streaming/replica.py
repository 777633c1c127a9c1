"""A replica of the source database, maintained from change data capture (CDC) envelopes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.functions.documents import get_string_map
from tidehouse.operators.changes import ROW_KEY, parse_changes
from tidehouse.operators.envelopes import to_changes
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.operators.rejects import accepted, raw_if_rejected, rejected
from tidehouse.operators.sizing import estimate_row_bytes, estimate_sort_partitions
from tidehouse.session import run_concurrently
from tidehouse.sources.topics import Topics
from tidehouse.storage.journal import Batch
from tidehouse.storage.keyed import REMOVED, KeyedTable
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.runner import start_multi_stream_job

CHANGE_TOPIC = "ods_db_changes"
# Rows with more changes than this in one batch are pre-aggregated before the shuffle.
HOT_ROW_CHANGE_THRESHOLD = 4_096


def _explode_to_cells(changes: DataFrame, *extra_entries: Column) -> DataFrame:
    """Explode changes into one row per written cell, plus a null-field marker per row reset."""
    operation = F.col("operation")
    null_string = F.lit(None).cast("string")
    cell_entries = F.when(operation != "delete", F.map_entries("cells"))
    reset_marker = F.when(operation != "update", _entry(null_string, null_string))
    entries = F.concat(
        *(
            F.coalesce(array, F.array())
            for array in (cell_entries, reset_marker, *extra_entries)
        )
    )
    passthrough_columns = changes.drop("operation", "cells", "field", "content").columns
    return changes.select(
        *passthrough_columns, F.inline(entries).alias("field", "content")
    )


def _entry(field: Column, content: Column) -> Column:
    return F.array(F.struct(field.alias("key"), content.alias("value")))


class Replica(KeyedTable):
    """The cells of every source row, each stored with the commit that last wrote it.

    A reset marker (a cell with a null field) records the last commit that replaced or deleted the
    whole row. Only the latest version of each cell is kept, so arrival order doesn't matter.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__(spark, path, [*ROW_KEY, "field"], ROW_KEY, buckets)

    def cells(self) -> DataFrame:
        """Return one row per non-null cell, with the `seq` of the change that set it."""
        return (
            self.read()
            .dropna(subset="content")
            .select(*self.keys, "content", "commit.seq")
        )

    def table(self, name: str) -> DataFrame:
        """Return one source table as rows of `record_id` and a `fields` map of strings."""
        fields = F.map_from_entries(F.collect_list(F.struct("field", "content"))).alias(
            "fields"
        )
        return (
            self.cells()
            .filter(F.col("source_table") == name)
            .groupBy("record_id")
            .agg(fields)
        )

    def apply(self, changes: DataFrame, batch: Batch) -> None:
        """Merge changes that have an `operation`, a commit time `ts` and row data in `cells`."""
        changes = changes.dropna(subset="operation").select(
            *ROW_KEY, F.struct("ts", "seq").alias("commit"), "operation", "cells"
        )
        self.create(
            _explode_to_cells(changes).select(*self.keys, "content", "commit").schema
        )
        hot_keys = materialize(
            changes.groupBy(*ROW_KEY)
            .count()
            .filter(F.col("count") > HOT_ROW_CHANGE_THRESHOLD)
        )
        versions = union_by_name(
            self.matching(changes, ROW_KEY).withColumn(
                "stored", F.struct("content", "commit")
            ),
            skew_join(changes, hot_keys, ROW_KEY, "left_anti"),
            self._latest(
                _explode_to_cells(skew_join(changes, hot_keys, ROW_KEY, "left_semi"))
            ),
        )
        self.upsert(self._changed_cells(versions), batch)

    def _latest(self, versions: DataFrame, *extra_aggs: Column) -> DataFrame:
        return versions.groupBy(self.keys).agg(
            F.max_by("content", "commit").alias("content"),
            F.max("commit").alias("commit"),
            *extra_aggs,
        )

    def _changed_cells(self, versions: DataFrame) -> DataFrame:
        """Return the cells that differ from `stored`, marked `REMOVED` if a reset superseded them.

        All steps reuse a single shuffle by row key. It also co-locates a row's cells, so their
        shared key and commit compress well. `versions` holds single cells or whole changes, which
        are exploded only after the shuffle.
        """
        cell_text = F.array_join(F.map_values("cells"), "")
        row_bytes = F.nvl2(
            "cells",
            estimate_row_bytes(cell_text, F.size("cells") + 1),
            estimate_row_bytes("content"),
        )
        repartitioned_df = versions.repartition(
            estimate_sort_partitions(versions, row_bytes), *ROW_KEY
        )
        single_cell = F.when(
            F.isnull("operation"), _entry(F.col("field"), F.col("content"))
        )
        latest_df = self._latest(
            _explode_to_cells(repartitioned_df, single_cell),
            F.max("stored").alias("stored"),
        )
        commit, stored = F.col("commit"), F.col("stored")
        last_reset_commit = F.max(F.when(F.isnull("field"), commit)).over(
            Window.partitionBy(*ROW_KEY)
        )
        is_changed = ~stored.eqNullSafe(F.struct("content", "commit"))
        return (
            latest_df.withColumn(
                REMOVED, F.coalesce(commit < last_reset_commit, F.lit(False))
            )
            .filter(F.when(F.col(REMOVED), stored.isNotNull()).otherwise(is_changed))
            .drop("stored")
        )


def start_envelope_replica(
    envelopes: DataFrame,
    topics: Topics,
    replica: Replica,
    quarantine: AppendTable,
    checkpoint: str,
    *,
    topic: str = CHANGE_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish CDC envelopes as plain change records for routing, and apply them to `replica`.

    A row's changes are ordered by commit time (nulls first), then by arrival.
    An insert replaces the row, a delete removes it, and an update sets only the fields it contains.
    """

    def process_batch(batch: Batch, changes: DataFrame) -> None:
        messages = accepted(changes).select(
            F.lit(topic).alias("topic"), "seq", "payload"
        )
        run_concurrently(
            changes.sparkSession,
            lambda: replica.apply(accepted(changes), batch),
            lambda: topics.publish(messages, batch),
            lambda: quarantine.append(rejected(changes, "envelopes"), batch),
        )

    raw_changes = to_changes(envelopes).withColumnRenamed("reason", "flaw")
    missing_key_reason = F.when(F.col("reason").isNotNull(), "no_table").when(
        F.isnull("record_id"), "no_id"
    )
    changes = (
        parse_changes(raw_changes)
        .withColumn("reason", F.coalesce("flaw", missing_key_reason))
        .select(
            *(
                "seq",
                *ROW_KEY,
                "operation",
                "ts",
                "payload",
                "reason",
                raw_if_rejected("raw"),
            ),
            get_string_map("data").alias("cells"),
        )
    )
    return start_multi_stream_job(process_batch, checkpoint, interval, changes=changes)
