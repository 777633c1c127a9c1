"""Register a JSON topic as a typed SQL view and write streams to table or topic sinks."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.functions.documents import text, with_document
from tidehouse.functions.texts import (
    as_count,
    as_integer,
    as_millis,
    as_money,
    as_seconds,
)
from tidehouse.sources.topics import Topics
from tidehouse.storage.journal import Journal
from tidehouse.streaming.runner import start_query, start_single_pass

COLUMN_PARSERS = {
    "text": lambda value: value,
    "millis": as_millis,
    "seconds": as_seconds,
    "count": as_count,
    "integer": as_integer,
    "money": as_money,
}


def subscribe_from_latest(
    messages: DataFrame, checkpoint: str, now: datetime | None = None
) -> DataFrame:
    """Subscribe from the end of a topic, skipping messages the broker received before `now`.

    The start timestamp is persisted on first use and reused on restart, so messages that arrived
    while the job was stopped aren't skipped.
    """
    journal = Journal(messages.sparkSession, f"{checkpoint}/subscription")
    if not journal.state():
        journal.commit({"since": (now or datetime.now(timezone.utc)).isoformat()})
    start_time = datetime.fromisoformat(journal.state()["since"])
    return messages.filter(F.col("arrived_at") >= start_time)


def register_topic_table(
    messages: DataFrame, view_name: str, schema: Mapping[str, tuple[str, str]]
) -> None:
    """Register a topic's JSON objects as the temporary view `view_name`.

    `schema` maps each column name to a field path and a `COLUMN_PARSERS` key; `seq` and
    `arrived_at` are always included. Missing or invalid fields become null, and payloads that
    aren't JSON objects are dropped.
    """
    columns = [
        COLUMN_PARSERS[type_name](text(path)).alias(column)
        for column, (path, type_name) in schema.items()
    ]
    parsed = with_document(messages).filter(F.col("doc").isNotNull())
    parsed.select("seq", "arrived_at", *columns).createOrReplaceTempView(view_name)


def start_table_sink(
    df: DataFrame, path: str, checkpoint: str, *, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, using Spark's built-in file sink."""
    writer = df.writeStream.format("parquet").option("path", path)
    return start_query(df.sparkSession, writer, checkpoint, interval)


def start_topic_sink(
    messages: DataFrame,
    topics: Topics,
    topic: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a stream with `seq` and `payload` columns to a single topic."""
    records = messages.select(F.lit(topic).alias("topic"), "seq", "payload")
    return start_single_pass(topics.publish, checkpoint, interval, records)
