"""Helpers for running streaming jobs as checkpointed micro-batches with keyed state.

Per-key state is expressed as an ordinary streaming aggregation. Spark keeps it in the state store
and combines it on the map side, so a hot key's rows are never shuffled to a single task. In update
mode an aggregation emits the current value of every key present in a micro-batch. Those values
are passed to the job's handler together with the batch's rows, and the handler joins the two.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidehouse.operators.joins import union_by_name
from tidehouse.session import is_local
from tidehouse.storage.journal import Batch
from tidehouse.storage.scratch import materialize_partitions, scratch_scope

# State that never expires must be stored on disk. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every `interval`. If unset, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    default_conf = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each partition opens its own state store, and the default of 200 is excessive locally.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, default_conf[key])
    try:
        return (
            writer.option("checkpointLocation", f"{checkpoint}/query")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_single_pass(
    handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    interval: str | None,
    stream: DataFrame,
) -> StreamingQuery:
    """Call `handler(df, batch)` per micro-batch of a stateless stream; it should read `df` once."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch_df, Batch(query_id, batch_id))

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_query(spark, writer, checkpoint, interval)


def start_multi_stream_job(
    handler: Callable[..., None],
    checkpoint: str,
    interval: str | None,
    **streams: DataFrame,
) -> StreamingQuery:
    """Call `handler(batch, **frames)` per micro-batch, with one DataFrame per named stream.

    The DataFrames are materialized once in the shared folder. The handler reads them through the
    job's own session, because a stateful query disables adaptive execution in its cloned session.
    """
    spark = next(iter(streams.values())).sparkSession

    def unpack_batch(batch_df: DataFrame, batch: Batch) -> None:
        stream_dfs = materialize_partitions(spark, batch_df, "stream", list(streams))
        handler(
            batch, **{name: df.select(f"{name}.*") for name, df in stream_dfs.items()}
        )

    tagged_streams = [
        df.select(F.lit(name).alias("stream"), F.struct("*").alias(name))
        for name, df in streams.items()
    ]
    return start_single_pass(
        unpack_batch, checkpoint, interval, union_by_name(*tagged_streams)
    )


def share_via_shuffle(stream: DataFrame) -> DataFrame:
    """Add a shuffle so that query branches can reuse an expensive stream, such as parsed JSON.

    Spark reuses a shuffle that branches have in common. Packing the rows stops each branch from
    pushing its own filters and projections below that shuffle, which would prevent exchange reuse.
    """
    packed_df = stream.select(F.array(F.struct("*")).alias("packed"))
    # With a plain `inline`, Spark would add an empty-array check that recomputes each row.
    return packed_df.repartition(F.col("packed")[0]["seq"]).select(
        F.inline_outer("packed")
    )


def track_min_seq_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Track the lowest `seq` seen for each key.

    A row is its key's first occurrence if its `seq` is in the result. `dropDuplicates` is avoided:
    it keeps an arbitrary duplicate within a micro-batch and shuffles all of a key's rows to one task.
    """
    return df.groupBy(*keys).agg(F.min("seq").alias("seq"))
