"""Readers for the archive: a directory with one Parquet table per raw feed, rule feed and dimension.

Feeds record their arrival order in `seq`. Order-dependent results use this column, never Spark's
nondeterministic read order. All named queries read through this module with the caller's session,
so the required session settings are applied here.
"""

from pyspark.sql import DataFrame, SparkSession

from tidehouse.session import apply_required_settings
from tidehouse.storage.files import Location

RULE_FIELDS = (
    "source_table",
    "operate_type",
    "sink_type",
    "sink_table",
    "sink_columns",
    "sink_pk",
    "sink_extend",
)
RULE_SCHEMA = ", ".join(f"{name} string" for name in RULE_FIELDS)
MESSAGE_SCHEMA = "seq bigint, arrived_at timestamp, payload string"
LINE_SCHEMA = "seq bigint, line string"
FEED_SCHEMAS = {
    "app_logs": MESSAGE_SCHEMA,
    "db_changes": MESSAGE_SCHEMA,
    "order_log": LINE_SCHEMA,
    "receipt_log": LINE_SCHEMA,
    "route_rules": f"seq bigint, {RULE_SCHEMA}",
    "rule_changes": (
        "seq bigint, committed_at timestamp, op string, origin struct<db string, tbl string>, "
        f"before_rule struct<{RULE_SCHEMA}>, after_rule struct<{RULE_SCHEMA}>"
    ),
}
STORED_DIMENSIONS = ("dim_user", "dim_sku", "dim_category", "dim_area")

_SMALL_TOPIC_BYTES = 32 << 20
_MIN_TASK_BYTES = 256 << 10
_TASKS_PER_CORE = 3


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small topic so that JSON parsing isn't limited to one or two cores."""
    if "payload" not in df.columns:
        return df
    size = Location(df.sparkSession, path).size()
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_tasks, "seq")
        if num_tasks > 1 and size < _SMALL_TOPIC_BYTES
        else df
    )


def repartition_evenly(messages: DataFrame) -> DataFrame:
    """Repartition a topic of any size before processing that costs far more than a shuffle.

    A scan can't split a Parquet row group, so a few large row groups would leave most cores idle.
    """
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(_TASKS_PER_CORE * num_cores, "seq")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table. Feeds have fixed schemas; dimension schemas are inferred."""
    path = f"{data_dir}/{name}.parquet"
    if name not in FEED_SCHEMAS:
        return spark.read.parquet(path)
    apply_required_settings(spark)
    return _repartition_if_small(
        spark.read.schema(FEED_SCHEMAS[name]).parquet(path), path
    )


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its full inferred schema, for jobs that copy it."""
    apply_required_settings(spark)
    path = f"{data_dir}/{name}.parquet"
    return _repartition_if_small(spark.read.parquet(path), path)


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Stream a feed: existing files form the first micro-batch, followed by each new file.

    Rows may be unordered within a micro-batch, but later files must have higher `seq` values.
    """
    apply_required_settings(spark)
    reader = spark.readStream.schema(FEED_SCHEMAS[name]).options(**options)
    # Use a glob so that the path can be either a single file or a directory.
    return _repartition_if_small(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), f"{data_dir}/{name}.parquet"
    )
