"""Lookups, upserts and point-in-time reads for dimension tables with all-string columns.

Writes are partial updates: an omitted field keeps its value, and a null or empty field is
cleared.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidehouse.functions.texts import null_if_empty
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.operators.sequences import (
    first_per_key,
    greatest_before,
    least_after,
    sum_before,
    with_running,
)

# Internal columns, prefixed to avoid collisions with field names.
KEY = "#key"
DELETED = "#deleted"


def lookup_by_id(
    facts: DataFrame,
    dimension: DataFrame,
    foreign_key: str,
    *columns: str | Column,
    key: str = "id",
) -> DataFrame:
    """Add `columns` from the dimension row whose `key` matches `foreign_key`; null if unmatched."""
    return skew_join(
        facts, dimension.select(F.col(key).alias(foreign_key), *columns), [foreign_key]
    )


def lookup_by_columns(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str], key: str = "id"
) -> DataFrame:
    """Left join facts to the dimension on `join_keys`, using the match with the smallest `key`."""
    return skew_join(facts, first_per_key(dimension, join_keys, key), join_keys)


def query_dimensions(
    spark: SparkSession,
    dimensions: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, object] | Sequence[object] | None,
    schema: str,
) -> DataFrame:
    """Register dimensions as temp views, run parameterised SQL and cast the result to `schema`.

    Raises an error if the statement is invalid or the result is missing a column of the schema.
    """
    for name, dimension in dimensions.items():
        dimension.createOrReplaceTempView(name)
    typed_columns = [
        F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
    ]
    return spark.sql(statement, args=parameters).select(*typed_columns)


def written_cell(field: str) -> Column:
    """Return a write's value for `field` as a (`seq`, `text`) struct; null if it omits the field."""
    cell = F.struct(
        "seq", null_if_empty(F.try_element_at("cells", F.lit(field))).alias("text")
    )
    return F.when(F.map_contains_key("cells", field), cell)


def apply_writes(
    existing: DataFrame,
    writes: DataFrame,
    column_mapping: Mapping[str, str],
    apply_deletes: bool = False,
) -> DataFrame:
    """Upsert `writes` and return the affected rows with `KEY`, `DELETED` and the mapped columns.

    `column_mapping` maps each field to its column, and `existing` holds the rows' prior state by
    `KEY`. Writes are first reduced to the latest value of each field, so the join sees one row per
    key. A delete is treated as a normal write, but with `apply_deletes` it clears all prior values.
    """
    is_delete = (F.col("operation") == "delete") & F.lit(apply_deletes)
    updates = writes.groupBy(F.col("row_key").alias(KEY)).agg(
        F.max_by(is_delete, "seq").alias(DELETED),
        F.max(F.when(is_delete, F.col("seq"))).alias("#wiped"),
        *(
            F.max(written_cell(field)).alias(f"#new {name}")
            for field, name in column_mapping.items()
        ),
    )
    never_deleted = F.col("#wiped").isNull()

    def merge_column(name: str) -> Column:
        new = F.col(f"#new {name}")
        old = F.col(name) if name in existing.columns else F.lit(None)
        use_new_value = new.isNotNull() & (
            never_deleted | (new["seq"] > F.col("#wiped"))
        )
        return F.when(use_new_value, new["text"]).when(never_deleted, old).alias(name)

    return updates.join(existing, KEY, "left").select(
        KEY, DELETED, *map(merge_column, column_mapping.values())
    )


def _with_prior_row(
    events: DataFrame,
    existing: DataFrame,
    fields: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `found` and the dimension row's `fields` as of just before each event.

    Events with `cells` are writes. Existing rows are treated as writes with a null `seq`.
    """
    cells = F.map_from_arrays(F.lit(list(fields)), F.array(*fields))
    timeline = union_by_name(
        events, existing.select(F.col(KEY).alias("row_key"), cells.alias("cells"))
    )
    with_prior_state = with_running(
        timeline,
        ["row_key"],
        order_by,
        found=greatest_before(F.col("cells").isNotNull()),
        **{field: greatest_before(written_cell(field)) for field in fields},
    )
    field_values = {field: F.col(field)["text"] for field in fields}
    return with_prior_state.withColumns(
        {"found": F.col("found").eqNullSafe(True), **field_values}
    )


def lookup_as_of(
    facts: DataFrame,
    foreign_key: str,
    existing: DataFrame,
    writes: DataFrame,
    fields: Sequence[str],
) -> DataFrame:
    """Add `found` and dimension `fields` as of each fact, applying only writes with a lower `seq`."""
    events = union_by_name(
        facts.withColumns({"row_key": F.col(foreign_key), "writes": F.lit(False)}),
        writes.select("row_key", "seq", "cells", F.lit(True).alias("writes")),
    )
    enriched = _with_prior_row(events, existing, fields, ["seq", "writes"])
    return enriched.filter(~F.col("writes")).select(*facts.columns, "found", *fields)


def build_version_history(
    existing: DataFrame, writes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, with a version per write that adds a row or changes `fields`."""
    events = writes.select("row_key", "seq", "arrived_at", "cells")
    new_values = {
        field: F.nvl2(written_cell(field), written_cell(field)["text"], field)
        for field in fields
    }
    is_unchanged = F.array(*new_values.values()) == F.array(*fields)
    versions = (
        _with_prior_row(events, existing, fields, ["seq"])
        .filter(~(F.col("found") & is_unchanged))
        .withColumns(new_values)
        .select("row_key", "seq", "arrived_at", *fields)
    )
    return with_running(
        versions,
        ["row_key"],
        ["seq"],
        earlier=sum_before(F.lit(1)),
        following=least_after(F.struct("seq", "arrived_at")),
    ).select(
        "row_key",
        (F.col("earlier") + 1).cast("int").alias("version"),
        *fields,
        F.col("seq").alias("from_seq"),
        F.col("arrived_at").alias("valid_from"),
        F.col("following.arrived_at").alias("valid_to"),
    )
