"""Parquet tables with atomic writes that are idempotent across micro-batch retries.

Plain Parquet has no transactions and no MERGE. Here every write goes to a new folder and is
committed by a single rename, so nothing is overwritten in place or deleted.
"""

from collections.abc import Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidehouse.storage.files import Location
from tidehouse.storage.journal import Batch, Journal

Partitions = Mapping[str, Collection]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_SUFFIX = "-edition"


class AppendTable:
    """An append-only table with one folder per batch.

    Any Parquet reader can read it, but would also see the versions that `replace` has superseded.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self._partition_by = list(partition_by)
        self._schema_file = self.folder / "_schema.json"

    def append(
        self, df: DataFrame, batch: Batch | None = None, compression: str | None = None
    ) -> None:
        """Append `df`, unless this batch has already been written."""
        batch_name = f"{batch.writer}-{batch.number:010d}" if batch else str(uuid4())
        target = self.folder / f"batch={batch_name}"
        if target.exists():
            return
        staging = self.folder / f"_draft-{uuid4().hex}"
        df.write.parquet(
            staging.path, partitionBy=self._partition_by, compression=compression
        )
        if not self._schema_file.exists():
            self._schema_file.write_json(df.schema.jsonValue())
        staging.publish_as(target)

    def replace(self, df: DataFrame, series: str) -> None:
        """Append `df` as the next version of `series`, atomically superseding earlier versions."""
        next_version = len(self.folder.matching(f"batch={series}{_VERSION_SUFFIX}-*"))
        self.append(df, Batch(series + _VERSION_SUFFIX, next_version))

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self._schema_file.read_json())
        df = self.spark.read.schema(schema).parquet(self.folder.path)
        return self._without_superseded(df).select(schema.names)

    def stream(self, schema: str, partition: str, **options) -> DataFrame:
        """Stream one partition, given as `column=value`, reading complete batches in order."""
        reader = self.spark.readStream.schema(schema).options(**options)
        return self._without_superseded(
            reader.parquet(f"{self.folder.path}/batch=*/{partition}")
        )

    def _without_superseded(self, df: DataFrame) -> DataFrame:
        versions = self.folder.matching(f"batch=*{_VERSION_SUFFIX}-*")
        latest = {name.rpartition("-")[0]: name for name in versions}
        if superseded := set(versions) - set(latest.values()):
            batch_folder = F.regexp_extract(
                "_metadata.file_path", ".*/(batch=[^/]*)/", 1
            )
            return df.filter(~batch_folder.isin(*superseded))
        return df


class VersionedTable:
    """A table that is overwritten in full or by partition. A journal tracks its active folders.

    Partitions are given as `{column: values}`; the values must not need escaping in a path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ):
        self.spark = spark
        self._data = Location(spark, f"{path}/data")
        self._journal = Journal(spark, f"{path}/journal")
        self._partition_by = list(partition_by)
        self._compression = compression

    def exists(self) -> bool:
        return bool(self._journal.state())

    def has_applied(self, batch: Batch | None) -> bool:
        return self._journal.has_applied(batch)

    def properties(self) -> dict:
        return self._journal.state().get("properties", {})

    def columns(self) -> list[str]:
        return self._schema().names

    def create(self, schema: StructType, **properties) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(schema, (), [], None, properties)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the latest committed snapshot of the table or of the given partitions."""
        return self._scan(self._folders(partitions), self._schema())

    def holds(self, partitions: Partitions | None = None) -> bool:
        """Return whether anything has been written to the table or to the given partitions."""
        return bool(self._folders(partitions))

    def plus(self, df: DataFrame) -> DataFrame:
        """Union `df` with the stored rows, if there are any."""
        return df.unionByName(self.read().select(df.columns)) if self.holds() else df

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        partitions: Partitions | None = None,
        **properties,
    ) -> None:
        """Overwrite the table, or only `partitions`, and update `properties` in the same commit."""
        if self.has_applied(batch):
            return
        replaced = set(self._folders(partitions))
        self._commit(df.schema, replaced, self._write(df), batch, properties)

    def obsolete_folders(self) -> list[str]:
        """List the unreferenced folders that a retention job may delete.

        Deletion is safe only while no write is in progress and no old version is being read.
        """
        active = set(self._folders())
        return [
            self._path_of(name) for name in self._written("*") if name not in active
        ]

    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been committed to {self._data.path}")
        return StructType.fromJson(self._journal.state()["schema"])

    def _folders(self, partitions: Partitions | None = None) -> list[str]:
        folders = self._journal.state().get("folders", [])
        for column, values in (partitions or {}).items():
            names = {
                f"{column}={_NULL_PARTITION if value is None else value}"
                for value in values
            }
            folders = [
                folder for folder in folders if names.intersection(folder.split("/"))
            ]
        return folders

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if folders and self._partition_by:
            reader = reader.option("basePath", self._data.path)
        return reader.parquet(*map(self._path_of, folders)).select(schema.names)

    def _path_of(self, folder: str) -> str:
        return f"{self._data.path}/{folder}"

    def _written(self, write_id: str) -> list[str]:
        levels = [
            f"write={write_id}",
            *(f"{column}=*" for column in self._partition_by),
        ]
        return self._data.matching("/".join(levels))

    def _write(self, df: DataFrame) -> list[str]:
        write_id = str(uuid4())
        path = f"{self._data.path}/write={write_id}"
        df.write.parquet(
            path, partitionBy=self._partition_by, compression=self._compression
        )
        return self._written(write_id)

    def _commit(
        self,
        schema: StructType,
        removed: Collection[str],
        added: list[str],
        batch: Batch | None,
        properties: dict,
    ) -> None:
        def update_state(state: dict) -> dict:
            retained = [
                folder for folder in state.get("folders", []) if folder not in removed
            ]
            return {
                "schema": schema.jsonValue(),
                "folders": retained + added,
                "properties": state.get("properties", {}) | properties,
            }

        self._journal.update(update_state, batch)

    def _swap(self, removed: Collection[str], added: list[str]) -> None:
        """Replace folders with rewrites of the same rows, ordering the rewrites as the oldest."""

        def update_state(state: dict) -> dict:
            retained = [folder for folder in state["folders"] if folder not in removed]
            if len(retained) + len(removed) != len(state["folders"]):
                raise RuntimeError(
                    f"another job has rewritten {self._data.path} meanwhile"
                )
            return state | {"folders": added + retained}

        self._journal.update(update_state)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the versioned table at `path` with `df` and read it back."""
    table = VersionedTable(df.sparkSession, path, partition_by)
    table.replace(df)
    return table.read()
