"""Live routing rule sources, with the same schemas as the archive's two rule tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.operators.envelopes import parse_cdc_envelopes
from tidehouse.sources.archive import RULE_SCHEMA, RULE_FIELDS
from tidehouse.storage.tables import VersionedTable


def get_or_create_snapshot(rules: DataFrame, path: str) -> DataFrame:
    """Return the initial snapshot of the rule table, saving it to `path` on the first read.

    The change history starts from this snapshot, so a restart must not take a newer one. If there
    is no `seq` column, rows are numbered in read order.
    """
    snapshot = VersionedTable(rules.sparkSession, path)
    if not snapshot.exists():
        fields = [F.col(name).cast("string").alias(name) for name in RULE_FIELDS]
        seq = (
            F.col("seq") if "seq" in rules.columns else F.monotonically_increasing_id()
        )
        snapshot.replace(rules.select(seq.alias("seq"), *fields))
    return snapshot.read()


def read_jdbc_snapshot(
    spark: SparkSession, url: str, table: str, path: str, **properties
) -> DataFrame:
    """Get or create the snapshot over JDBC. Requires the database's driver on the classpath."""
    return get_or_create_snapshot(
        spark.read.jdbc(url, table, properties=properties), path
    )


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse rule changes from a topic of Debezium JSON messages.

    Invalid envelopes get the op `unreadable`, which neither upserts nor deletes a rule.
    """
    commit_ts = F.coalesce(
        F.timestamp_micros("source.ts_us"), F.timestamp_millis("source.ts_ms")
    )
    return parse_cdc_envelopes(messages, f"struct<{RULE_SCHEMA}>").select(
        "seq",
        F.coalesce(commit_ts, "arrived_at").alias("committed_at"),
        F.coalesce("op", F.lit("unreadable")).alias("op"),
        F.struct("source.db", F.col("source.table").alias("tbl")).alias("origin"),
        F.col("before").alias("before_rule"),
        F.col("after").alias("after_rule"),
    )
