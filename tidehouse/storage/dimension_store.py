"""Dimension store: a directory of keyed, all-string tables updated from routed CDC events."""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidehouse.operators.dimensions import DELETED, KEY, apply_writes
from tidehouse.operators.joins import union_by_name
from tidehouse.session import run_concurrently
from tidehouse.storage.files import Location
from tidehouse.storage.journal import Batch
from tidehouse.storage.keyed import REMOVED, KeyedTable

_CATALOGUE_SCHEMA = "dim_table string, column_name string, ordinal int, data_type string, is_key boolean"


def column_name(field: str) -> str:
    """Return the column name for a field, percent-encoding characters outside `[a-z0-9_]`.

    Field names come from routing rules, and Spark resolves column names case-insensitively, so
    `Title` and `title` would otherwise collide.
    """
    return re.sub("[^a-z0-9_]", lambda match: "%" + match[0].encode().hex("%"), field)


class DimensionStore:
    """Dimension tables accessed by name. Each row stores its key in `KEY` alongside its fields."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self._buckets = buckets
        self._folder = Location(spark, path)
        self._tables: dict[str, KeyedTable] = {}

    def _table(self, name: str) -> KeyedTable:
        if not re.fullmatch("[a-z0-9_]+", name):
            raise ValueError(f"not a dimension table name: {name!r}")
        if name not in self._tables:
            path = f"{self._folder.path}/{name}"
            self._tables[name] = KeyedTable(
                self.spark, path, [KEY], buckets=self._buckets
            )
        return self._tables[name]

    def names(self) -> list[str]:
        table_dirs = [
            journal.split("/")[0] for journal in self._folder.matching("*/journal")
        ]
        return [name for name in table_dirs if self._table(name).exists()]

    def key_column(self, name: str) -> str | None:
        """Return a table's declared key column, or None if a write created the table implicitly."""
        return self._table(name).properties().get("key_column")

    def fields(self, name: str) -> list[str]:
        return [
            unquote(column) for column in self._table(name).columns() if column != KEY
        ]

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self._table(name).read()

    def rows_for(self, name: str, df: DataFrame, foreign_key: str) -> DataFrame:
        """Look up the rows referenced by `df[foreign_key]`, reading only the matching buckets."""
        return self._table(name).matching(df.select(F.col(foreign_key).alias(KEY)))

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, without internal columns, for use with `query_dimensions`."""
        return {name: self.read(name).drop(KEY) for name in self.names()}

    def describe(self) -> DataFrame:
        """Return the store's catalogue, with one row per column of each table."""
        columns = [
            (name, field, ordinal, "string", field == self.key_column(name))
            for name in self.names()
            for ordinal, field in enumerate(self.fields(name), start=1)
        ]
        return self.spark.createDataFrame(columns, _CATALOGUE_SCHEMA)

    def cells(self) -> DataFrame:
        """Unpivot all tables into one row per non-empty cell."""

        def unpivot_table(name: str) -> DataFrame:
            fields = self.fields(name)
            field_map = F.map_from_arrays(
                F.lit(fields), F.array(*map(column_name, fields))
            )
            return self.read(name).select(
                F.lit(name).alias("dim_table"),
                F.col(KEY).alias("row_key"),
                F.explode(field_map).alias("field", "content"),
            )

        return union_by_name(*map(unpivot_table, self.names())).filter(
            F.col("content") != ""
        )

    def create(self, name: str, fields: Sequence[str], key_column: str | None) -> None:
        """Create an empty table if it doesn't already exist."""
        columns = [KEY, *map(column_name, fields)]
        schema = StructType([StructField(column, StringType()) for column in columns])
        self._table(name).create(schema, key_column=key_column)

    def seed(self, dimensions: Mapping[str, DataFrame], key_column: str = "id") -> None:
        """Run the initial load for tables that don't exist yet."""

        def seed_table(name: str) -> None:
            df = dimensions[name]
            columns = [
                df[field].cast("string").alias(column_name(field))
                for field in df.columns
            ]
            keyed_df = df.select(df[key_column].cast("string").alias(KEY), *columns)
            self._table(name).upsert(keyed_df, key_column=key_column)

        missing_tables = [name for name in dimensions if not self._table(name).exists()]
        run_concurrently(
            self.spark, *(partial(seed_table, name) for name in missing_tables)
        )

    def merge(
        self, writes: DataFrame, batch: Batch | None = None, apply_deletes: bool = False
    ) -> None:
        """Merge dimension writes, creating tables and adding columns as needed.

        Each table is updated atomically. `writes` is scanned once per table, so it should be cached
        or materialized. Only table and field names are collected to the driver, and these are
        bounded by the routing rules.
        """

        def merge_table(name: str, updated_fields: list[str]) -> None:
            self.create(name, updated_fields, None)
            columns = {
                field: column_name(field)
                for field in [*self.fields(name), *updated_fields]
            }
            updates = writes.filter(F.col("sink_table") == name)
            merged = apply_writes(
                self.rows_for(name, updates, "row_key"), updates, columns, apply_deletes
            )
            self._table(name).upsert(merged.withColumnRenamed(DELETED, REMOVED), batch)

        table_fields = (
            writes.select("sink_table", F.explode(F.map_keys("cells")).alias("field"))
            .groupBy("sink_table")
            .agg(F.sort_array(F.collect_set("field")))
        )
        run_concurrently(
            self.spark, *(partial(merge_table, *row) for row in table_fields.collect())
        )
