"""Intermediate results stored in the cluster's shared folder, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidehouse.session import configured, is_local
from tidehouse.storage.files import Location, ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RELEASE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_scoped_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder := configured_dir or spark.sparkContext.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_scratch_folder(spark: SparkSession) -> ScratchFolder:
    folder = ScratchFolder(spark, get_shared_folder(spark))
    folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the block when it exits, rather than at application exit."""
    folder = ScratchFolder(spark, _get_scratch_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    folder = _scoped_folder.get() or _get_scratch_folder(spark)
    return f"{folder.path}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    Besides truncating the lineage, this enables column pruning for each reader and gives the
    planner an actual size for deciding whether to broadcast the table.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step computation and keep only its result on disk.

    Each step's shuffle files are deleted as soon as that step is written, rather than at the next
    garbage collection. Intermediate scratch tables are deleted once the result is written.
    """
    path = scratch_path(spark)
    with scratch_scope(spark), configured(spark, _RELEASE_SHUFFLE_FILES):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IterationMaterializer:
    """Materializes each iteration to a scratch table, then deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = scratch_path(spark)
        self._current = None

    def advance(self, df: DataFrame) -> DataFrame:
        previous, self._current = self._current, ScratchFolder(
            self._spark, self._parent
        )
        path = f"{self._current.path}/rows"
        df.write.parquet(path)
        if previous:
            previous.remove()
        return self._spark.read.schema(df.schema).parquet(path)


def materialize_partitions(
    spark: SparkSession, df: DataFrame, column: str, values: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize `df` partitioned by `column` and return a DataFrame for each of `values`."""
    root = Location(spark, scratch_path(spark))
    # Allow more open writers than needed; otherwise each task first sorts by the partition column.
    with configured(df.sparkSession, {_OPEN_FILES_SETTING: str(len(values) + 1)}):
        df.write.parquet(root.path, partitionBy=column)
    schema = df.drop(column).schema

    def read_partition(folder: Location) -> DataFrame:
        return spark.read.schema(schema).parquet(
            *([folder.path] if folder.exists() else [])
        )

    return {value: read_partition(root / f"{column}={value}") for value in values}
