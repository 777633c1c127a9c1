"""Archive a broker's partitioned topics in a total order that other jobs can replay.

A message's *replay time* is the running maximum of the broker timestamps in its partition. A topic
is sorted by replay time, then partition, then offset, which follows broker time while preserving
the order within each partition. The position in that order becomes `seq`.

Payloads make up nearly all of a topic's bytes, so messages are range-partitioned into even chunks
without them. A payload is shuffled only when it is written to the archive or the buffer. Larger
batches produce more chunks, so that each task can sort its data in memory.
"""

from collections.abc import Mapping
from copy import deepcopy
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidehouse.functions.aggregates import total
from tidehouse.operators.sequences import greatest_before, with_running
from tidehouse.operators.sizing import estimate_row_bytes, estimate_sort_partitions
from tidehouse.session import run_concurrently
from tidehouse.sources.topics import Broker, FolderTopics
from tidehouse.storage.journal import Batch, Journal
from tidehouse.storage.scratch import materialize, scratch_path, scratch_scope
from tidehouse.storage.tables import VersionedTable
from tidehouse.streaming.runner import start_single_pass

_PARTITION_KEY = ["topic", "partition_id"]
_MESSAGE_KEY = [*_PARTITION_KEY, "msg_offset"]
_MESSAGE_COLUMNS = [*_MESSAGE_KEY, "arrived_at", "payload"]
_REPLAY_ORDER = ["replay_time", "partition_id", "msg_offset"]
_BLOCK_BITS = 14
_COMPRESSION = "zstd"
_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_OFFSETS_SCHEMA = (
    "consumer_group string, topic string, partition_id int, next_offset long"
)


def _lookup_topic_progress(
    progress: Mapping[str, dict], field: str, data_type: str = "long"
) -> Column:
    values = {
        topic: F.lit(topic_state[field]).cast(data_type)
        for topic, topic_state in progress.items()
    }
    return F.coalesce(
        *(F.when(F.col("topic") == topic, value) for topic, value in values.items())
    )


def _compute_replay_times(messages: DataFrame, message_time: Column) -> DataFrame:
    """Compute the running maximum of `message_time` per partition, using blocks of offsets."""
    block_keys = [*_PARTITION_KEY, "block"]
    time_col = F.col("replay_time")
    message_times = messages.select(
        *_MESSAGE_KEY,
        message_time.alias("replay_time"),
        F.shiftright("msg_offset", _BLOCK_BITS).alias("block"),
    )
    block_max_df = message_times.groupBy(block_keys).agg(F.max(time_col).alias("peak"))
    preceding_max_df = with_running(
        block_max_df, _PARTITION_KEY, ["block"], before=greatest_before(F.col("peak"))
    )
    block_running_max = F.max(time_col).over(
        Window.partitionBy(block_keys).orderBy("msg_offset")
    )
    replay_time = F.greatest("before", block_running_max).alias("replay_time")
    return message_times.join(preceding_max_df, block_keys).select(
        *_MESSAGE_KEY, replay_time
    )


def _compute_offset_ranges(
    replay_times: DataFrame, is_due: Column, num_tasks: int
) -> DataFrame:
    """Range-partition messages by replay order and return the offset ranges in each chunk.

    Replay times never decrease within a topic partition, so its offsets in a chunk form one range,
    split only at batch or `due` boundaries. Every task gets the same number of chunks.
    """
    num_chunks = num_tasks * ceil(
        int(replay_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / num_tasks
    )
    chunked_df = replay_times.repartitionByRange(
        num_chunks, "topic", *_REPLAY_ORDER
    ).withColumns({"chunk": F.spark_partition_id(), "due": is_due})
    return materialize(
        chunked_df.groupBy(*_PARTITION_KEY, "taken_in", "chunk", "due").agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min("replay_time").alias("first_time"),
            F.count("*").alias("length"),
        )
    )


def _select_replay_messages(
    messages: DataFrame, ranges: DataFrame, num_tasks: int
) -> DataFrame:
    """Return messages in the offset `ranges`, with `replay_time` and a 1-based `place` per topic."""
    topic_window = Window.partitionBy("topic").orderBy("chunk")
    preceding_count = F.sum("length").over(
        topic_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    ranges = ranges.withColumn("ahead", F.coalesce(preceding_count, F.lit(0)))
    join_keys = [*_PARTITION_KEY, "taken_in"]
    range_window = Window.partitionBy("chunk", *join_keys).orderBy("msg_offset")
    chunk_window = Window.partitionBy("topic", "chunk").orderBy(_REPLAY_ORDER)
    running_max_time = F.max(F.unix_micros("arrived_at")).over(range_window)
    return (
        messages.join(F.broadcast(ranges), join_keys)
        .filter(
            F.col("msg_offset").between(F.col("first_offset"), F.col("last_offset"))
        )
        .repartitionById(num_tasks, "chunk")
        .withColumn("replay_time", F.greatest("first_time", running_max_time))
        .withColumn("place", F.col("ahead") + F.row_number().over(chunk_window))
    )


class TopicArchiver:
    """Copies `topics`, a mapping of topic name to partition count, from a broker into `archive`.

    With a batch limit, partitions advance at different rates. A message is then buffered until
    every partition of its topic has passed its replay time, or until the backlog is drained.
    """

    def __init__(
        self,
        broker: Broker,
        topics: Mapping[str, int],
        group: str,
        archive: FolderTopics,
        checkpoint: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = archive.table.spark
        self._broker = broker
        self._topics = topics
        self._group = group
        self._archive = archive
        self._checkpoint = checkpoint
        self._options = options or {}
        self._held = VersionedTable(
            self._spark, f"{checkpoint}/held", ["taken_in"], _COMPRESSION
        )
        self._drains = Journal(self._spark, f"{checkpoint}/drains")

    def drain(self, batch_limit: int | None = None) -> None:
        """Archive all currently available messages, in batches of at most `batch_limit`."""
        self._start(batch_limit, None).awaitTermination()
        if self._held.holds():
            writer_id, batch_id = self._held.properties()["last_batch"]
            self._drains.commit({"batch": [f"{writer_id}-drained", batch_id]})
            self._finish_drain()

    def follow(self, interval: str) -> StreamingQuery:
        """Archive continuously. Each batch reads all new messages, so no buffering is needed."""
        return self._start(None, interval)

    def next_offsets(self) -> DataFrame:
        """Return the consumer group's next offset for each partition."""
        rows = [
            (self._group, topic, partition, offset)
            for topic, topic_state in self._progress().items()
            for partition, offset in enumerate(topic_state["offsets"])
        ]
        return self._spark.createDataFrame(rows, _OFFSETS_SCHEMA)

    def _progress(self) -> dict[str, dict]:
        """Return each topic's archive position and per-partition next offsets and replay times."""
        initial_progress = {
            topic: {
                "offsets": [0] * num_partitions,
                "clocks": [_EARLIEST] * num_partitions,
                "seq": 0,
                "due": _EARLIEST,
            }
            for topic, num_partitions in self._topics.items()
        }
        return initial_progress | deepcopy(self._held.properties().get("progress", {}))

    def _start(self, batch_limit: int | None, interval: str | None) -> StreamingQuery:
        def process_batch(messages: DataFrame, batch: Batch) -> None:
            if not self._held.has_applied(batch):
                self._take(self._fetched(messages), batch, in_full=not batch_limit)

        self._finish_drain()
        messages = self._broker.subscribe(
            self._topics, self._group, batch_limit, **self._options
        ).select(
            "topic",
            F.col("partition").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
        )
        return start_single_pass(process_batch, self._checkpoint, interval, messages)

    def _fetched(self, messages: DataFrame) -> DataFrame:
        """Materialize a batch in the job's own session, so that the broker is read only once."""
        path = scratch_path(self._spark)
        messages.write.parquet(path, compression=_COMPRESSION)
        return self._spark.read.schema(messages.schema).parquet(path)

    def _take(self, messages: DataFrame, batch: Batch, in_full: bool) -> None:
        progress = self._progress()
        batch_columns = {"taken_in": F.lit(batch.number)}
        previous_time = F.get(
            _lookup_topic_progress(progress, "clocks", "array<long>"),
            F.col("partition_id"),
        )
        message_time = F.greatest(F.unix_micros("arrived_at"), previous_time)
        replay_times = _compute_replay_times(messages, message_time)

        partition_ends = messages.groupBy(_PARTITION_KEY).agg(
            F.max("msg_offset") + 1, F.max(message_time)
        )
        for topic, partition, next_offset, max_time in partition_ends.collect():
            topic_state = progress[topic]
            num_new_partitions = partition + 1 - len(topic_state["offsets"])
            topic_state["offsets"] += [0] * num_new_partitions
            topic_state["clocks"] += [_EARLIEST] * num_new_partitions
            topic_state["offsets"][partition], topic_state["clocks"][partition] = (
                next_offset,
                max_time,
            )
        for topic_state in progress.values():
            topic_state["due"] = _LATEST if in_full else min(topic_state["clocks"])
        self._release(
            messages.withColumns(batch_columns),
            replay_times.withColumns(batch_columns),
            progress,
            batch,
        )

    def _finish_drain(self) -> None:
        """Flush all buffered messages if a drain was recorded in the journal but not completed."""
        if (drain_state := self._drains.state()) and not self._held.has_applied(
            Batch(*drain_state["batch"])
        ):
            progress = {
                topic: topic_state | {"due": _LATEST}
                for topic, topic_state in self._progress().items()
            }
            empty_df = self._held.read().limit(0)
            with scratch_scope(self._spark):
                self._release(
                    empty_df, empty_df, progress, Batch(*drain_state["batch"])
                )

    def _release(
        self,
        new_df: DataFrame,
        replay_times: DataFrame,
        progress: dict[str, dict],
        batch: Batch,
    ) -> None:
        """Archive messages before each topic's `due` watermark, and buffer the rest of `new_df`.

        `replay_times` holds the replay times of the new messages.
        """
        replay_time, is_due, pending_df = F.col("replay_time"), F.col("due"), new_df
        if self._held.holds():
            buffered_df = self._held.read().filter(
                replay_time >= _lookup_topic_progress(self._progress(), "due")
            )
            pending_df = new_df.unionByName(buffered_df.select(new_df.columns))
            replay_times = replay_times.unionByName(
                buffered_df.select(replay_times.columns)
            )
        num_tasks = estimate_sort_partitions(pending_df, estimate_row_bytes("payload"))
        ranges = _compute_offset_ranges(
            replay_times,
            replay_time < _lookup_topic_progress(progress, "due"),
            num_tasks,
        )

        def write_archive() -> None:
            seq = _lookup_topic_progress(progress, "seq") + F.col("place")
            due_df = _select_replay_messages(
                pending_df, ranges.filter(is_due), num_tasks
            ).select(seq.alias("seq"), *_MESSAGE_COLUMNS)
            self._archive.table.append(due_df, batch, _COMPRESSION)

        counts_df = ranges.groupBy("topic", "taken_in").agg(
            total(F.when(is_due, F.col("length"))).alias("released"),
            total(F.when(~is_due, F.col("length"))).alias("held"),
        )
        counts, _ = run_concurrently(self._spark, counts_df.collect, write_archive)
        for count_row in counts:
            progress[count_row.topic]["seq"] += count_row.released
        # An earlier batch's buffer partition is never rewritten, only dropped once fully archived.
        flushed_batch_ids = {row.taken_in for row in counts} - {
            row.taken_in for row in counts if row.held
        }
        remaining_df = _select_replay_messages(
            new_df, ranges.filter(~is_due), num_tasks
        ).select(*_MESSAGE_COLUMNS, "replay_time", "taken_in")
        self._held.replace(
            remaining_df,
            batch,
            {"taken_in": flushed_batch_ids},
            progress=progress,
            last_batch=batch,
        )
