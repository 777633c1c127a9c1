"""Batch jobs that ingest raw feeds into typed tables and quarantine all rejected records."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.documents import document, get_variant_map, to_json
from tidehouse.functions.json_numbers import contains_long_number, restore_text_numbers
from tidehouse.functions.texts import join_sorted_names
from tidehouse.operators.changes import parse_changes
from tidehouse.operators.envelopes import normalize_rule_feed
from tidehouse.operators.logs import parse_logs
from tidehouse.operators.payments import (
    ORDER_FEED,
    ORDER_FIELDS,
    RECEIPT_FEED,
    RECEIPT_FIELDS,
    parse_orders,
    parse_receipts,
)
from tidehouse.operators.rejects import accepted, raw_if_rejected, rejected
from tidehouse.session import run_concurrently
from tidehouse.sources.archive import RULE_SCHEMA
from tidehouse.sources.topics import Topics
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import VersionedTable

KNOWN_LOG_KEYS = ("common", "ts", "start", "page", "displays")
RULE_TOPIC = "ods_rule_feed"
RULE_MESSAGE_SCHEMA = (
    f"database string, table string, type string, data struct<{RULE_SCHEMA}>"
)


class LandedFeed:
    """A feed's typed table and its quarantine, written in one pass and replaced together."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, ["part"])

    def load(self, parsed: DataFrame, raw_col: str, *typed_cols: str) -> None:
        """Write `typed_cols` for accepted rows and the text in `raw_col` for rejected rows."""
        is_accepted = F.col("reason").isNull()
        self._table.replace(
            parsed.select(
                "seq",
                "reason",
                raw_if_rejected(raw_col),
                *(F.when(is_accepted, F.col(name)).alias(name) for name in typed_cols),
                F.when(is_accepted, "typed").otherwise("quarantine").alias("part"),
            )
        )

    def everything(self) -> DataFrame:
        return self._table.read().drop("part")

    def typed(self) -> DataFrame:
        return self._table.read({"part": ["typed"]}).drop("part", "reason", "raw")

    def quarantine(self) -> DataFrame:
        return self._table.read({"part": ["quarantine"]}).select("seq", "reason", "raw")


def _lossless_document_columns() -> dict[str, Column]:
    """Build the variant `doc`, plus `exact_json` for rows where it rounds a number over 38 digits."""
    is_lossy = contains_long_number(F.col("doc").cast("string"))
    exact_json = to_json(document())
    doc = F.when(is_lossy, F.parse_json(exact_json)).otherwise(document())
    return {"doc": doc, "exact_json": F.when(is_lossy, exact_json)}


def ingest_logs(messages: DataFrame, target: LandedFeed) -> None:
    """Ingest behaviour logs. `doc` preserves all fields and their JSON types, even unknown ones."""

    def decode_display(display: Column) -> Column:
        fields = (
            restore_text_numbers(display[name]).alias(name) for name in ("item", "kind")
        )
        return F.when(display.isNotNull(), F.struct(*fields))

    unknown_keys = F.array_except(
        F.map_keys(get_variant_map("")), F.lit(list(KNOWN_LOG_KEYS))
    )
    logs = parse_logs(messages).withColumns(
        {
            "extra_keys": join_sorted_names(unknown_keys),
            "displays": F.transform("displays", decode_display),
            **_lossless_document_columns(),
        }
    )
    typed_cols = [
        name for name in logs.columns if name not in ("seq", "payload", "reason")
    ]
    target.load(logs, "payload", *typed_cols)


def ingest_changes(messages: DataFrame, target: LandedFeed) -> None:
    """Ingest database changes. `doc` preserves the entire message."""
    typed_cols = (
        "arrived_at",
        "source_table",
        "operation",
        "ts",
        "record_id",
        "doc",
        "exact_json",
    )
    target.load(
        parse_changes(messages).withColumns(_lossless_document_columns()),
        "payload",
        *typed_cols,
    )


def ingest_payments(
    orders: DataFrame, receipts: DataFrame, path: str
) -> dict[str, LandedFeed]:
    """Ingest order and receipt lines from `read_lines` into one table per feed."""
    feeds = {
        ORDER_FEED: (parse_orders(orders), ORDER_FIELDS),
        RECEIPT_FEED: (parse_receipts(receipts), RECEIPT_FIELDS),
    }
    targets = {
        feed: LandedFeed(orders.sparkSession, f"{path}/{feed}") for feed in feeds
    }

    def load_feed(feed: str) -> None:
        lines, fields = feeds[feed]
        with_event_time = lines.withColumn("event_time", F.timestamp_seconds("ts"))
        targets[feed].load(with_event_time, "line", *fields, "event_time")

    run_concurrently(orders.sparkSession, *(partial(load_feed, feed) for feed in feeds))
    return targets


def publish_rule_feed(
    snapshot: DataFrame,
    changes: DataFrame,
    topics: Topics,
    quarantine: VersionedTable,
    *,
    topic: str = RULE_TOPIC,
) -> None:
    """Publish the full rule snapshot, then its changes, as JSON matching `RULE_MESSAGE_SCHEMA`.

    A rerun replaces the previously published messages.
    """
    feed = materialize(normalize_rule_feed(snapshot, changes))
    message = F.struct("db_name", "table_name", "change_type", "image").cast(
        f"struct<{RULE_MESSAGE_SCHEMA}>"
    )
    payload = F.to_json(message, {"ignoreNullFields": "false"}).alias("payload")
    messages = accepted(feed).select(
        F.lit(topic).alias("topic"), "phase", "seq", payload
    )
    for phase in ("snapshot", "change"):
        topics.replace(
            messages.filter(F.col("phase") == phase).orderBy("seq"), f"{topic}-{phase}"
        )
    quarantine.replace(rejected(feed, "rule_changes"))
