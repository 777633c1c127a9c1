"""Kafka and file-backed topics of text messages. Jobs can publish to either backend.

Jobs require input that is totally ordered by arrival (`seq`), which file-backed topics provide.
Brokers order records only within a partition, so jobs consume their topics through
`streaming.topic_archive`.
"""

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.sources.archive import MESSAGE_SCHEMA
from tidehouse.storage.journal import Batch
from tidehouse.storage.tables import AppendTable

RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, value binary"
)


class Topics(Protocol):
    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Publish each row's `payload` to the topic in its `topic` column."""

    def replace(self, messages: DataFrame, series: str) -> None:
        """Publish `messages`, superseding those last published under the same `series`."""


class Broker(Protocol):
    def subscribe(
        self, topics: Collection[str], group: str, limit: int | None, **options
    ) -> DataFrame:
        """Stream `RECORD_SCHEMA` rows from the earliest offsets, in batches of at most `limit`."""


class FolderTopics:
    """Topics stored in one table partitioned by topic. Each batch is published exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, path, ["topic"])

    def stream(self, topic: str, **options) -> DataFrame:
        """Read a topic as a stream of `seq`, `arrived_at` and `payload`."""
        return self.table.stream(MESSAGE_SCHEMA, f"topic={topic}", **options)

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        self.table.append(
            messages.withColumn("arrived_at", F.current_timestamp()), batch
        )

    def replace(self, messages: DataFrame, series: str) -> None:
        self.table.replace(
            messages.withColumn("arrived_at", F.current_timestamp()), series
        )

    def read(self, *topics: str) -> DataFrame:
        """Read all messages published to `topics`, or to every topic if none are given."""
        messages = self.table.read()
        return messages.filter(F.col("topic").isin(*topics)) if topics else messages


class RecordFolder:
    """A source of broker records exported as Parquet files, read oldest file first."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)

    def subscribe(
        self, topics: Collection[str], group: str, limit: int | None, **options
    ) -> DataFrame:
        """Stream at most `limit` files per micro-batch. The consumer `group` is ignored."""
        reader = self._spark.readStream.schema(RECORD_SCHEMA).options(**options)
        reader = reader.option("maxFilesPerTrigger", limit) if limit else reader
        return reader.parquet(self._path).filter(F.col("topic").isin(*topics))


class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    The connector provides at-least-once delivery, so each record includes its origin in headers
    that consumers can use to deduplicate replayed batches.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, **options):
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def subscribe(
        self, topics: Collection[str], group: str, limit: int | None, **options
    ) -> DataFrame:
        subscription = {"subscribe": ",".join(topics), "kafka.group.id": group}
        subscription |= {"maxOffsetsPerTrigger": limit} if limit else {}
        reader_options = (
            {"startingOffsets": "earliest"} | self._options | options | subscription
        )
        return self._spark.readStream.format("kafka").options(**reader_options).load()

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> None:
        to_kafka_records(messages).write.format("kafka").options(**self._options).save()

    def replace(self, messages: DataFrame, series: str) -> None:
        """Publish a new version. Kafka is append-only, so consumers find the latest by headers."""
        self.publish(
            messages.withColumns({"series": F.lit(series), "edition": F.now()})
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert to keyless Kafka records. Columns other than `topic` and `payload` become headers."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in ("topic", "payload")
    ]
    value = F.col("payload").cast("binary")
    return messages.select(
        "topic", value.alias("value"), F.array(*headers).alias("headers")
    )
