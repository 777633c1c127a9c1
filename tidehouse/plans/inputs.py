"""Shared readers that load and parse archive tables for the queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.times import DAY_MS, SECOND_MS
from tidehouse.operators.changes import parse_changes, records, parse_valid_changes
from tidehouse.operators.logs import page_views, parse_logs, parse_valid_logs
from tidehouse.operators.payments import parse_feeds, payment_events
from tidehouse.operators.routing import dimension_writes, with_rule_at_arrival
from tidehouse.operators.rules import build_rule_history, build_rule_versions
from tidehouse.sources.archive import STORED_DIMENSIONS, read_table, stream_table
from tidehouse.storage.dimension_store import DimensionStore
from tidehouse.storage.scratch import materialize, scratch_path

# An archive is replayed in a single batch, so its time-partitioned tables don't need short periods.
REPLAY_PERIOD_MS = DAY_MS


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_logs(read_table(spark, data_dir, "app_logs"))


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views(read_table(spark, data_dir, "app_logs"))


def read_changes(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    return parse_valid_changes(read_table(spark, data_dir, "db_changes"), *tables)


def read_records(
    spark: SparkSession, data_dir: str, table: str, *fields: str | Column
) -> DataFrame:
    return records(read_changes(spark, data_dir, table), *fields)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both raw topics, adding `feed`, `valid`, `arrival_ms` and, if valid, `lag_ms`."""

    def read_feed(
        feed: str, parse: Callable[[DataFrame], DataFrame], unit_ms: int
    ) -> DataFrame:
        is_valid = F.col("reason").isNull()
        arrival_ms = F.unix_millis("arrived_at")
        return parse(read_table(spark, data_dir, feed)).select(
            F.lit(feed).alias("feed"),
            "seq",
            "payload",
            is_valid.alias("valid"),
            arrival_ms.alias("arrival_ms"),
            F.when(is_valid, arrival_ms - F.col("ts") * unit_ms).alias("lag_ms"),
        )

    return read_feed("app_logs", parse_logs, 1).union(
        read_feed("db_changes", parse_changes, SECOND_MS)
    )


def read_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rule_history(
        read_table(spark, data_dir, "route_rules"),
        read_table(spark, data_dir, "rule_changes"),
    )


def read_rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rule_versions(read_rule_history(spark, data_dir))


def read_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid changes, each with the routing `rule` in effect when it arrived."""
    return with_rule_at_arrival(
        read_changes(spark, data_dir), read_rule_versions(spark, data_dir)
    )


def read_writes(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read the writes routed to the given dimension tables."""
    messages = read_table(spark, data_dir, "db_changes")
    return dimension_writes(
        messages, materialize(read_rule_versions(spark, data_dir)), *tables
    )


def read_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = (read_table(spark, data_dir, name) for name in ("order_log", "receipt_log"))
    return parse_feeds(*feeds).drop("line")


def read_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_events(read_payment_lines(spark, data_dir))


def stream_payment_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "order_log"), stream_table(
        spark, data_dir, "receipt_log"
    )


def create_seeded_store(
    spark: SparkSession, data_dir: str, *names: str
) -> DimensionStore:
    """Create a dimension store seeded with the named stored dimensions (all by default)."""
    store = DimensionStore(spark, scratch_path(spark))
    store.seed(
        {name: read_table(spark, data_dir, name) for name in names or STORED_DIMENSIONS}
    )
    return store
