"""Dimension audits: missing or late-arriving keys, and values left stale by routing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.documents import get_string_map
from tidehouse.functions.texts import null_if_empty
from tidehouse.operators.changes import data, is_row_change, records
from tidehouse.operators.dimensions import written_cell
from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.plans.inputs import read_changes, read_writes
from tidehouse.sources.archive import STORED_DIMENSIONS, read_table

# Maps each dimension to the source table and foreign key that reference it.
REFERENCES = {
    "dim_user": ("order_info", "user_id"),
    "dim_area": ("order_info", "area_id"),
    "dim_coupon": ("order_info", "coupon_code"),
    "dim_sku": ("order_detail", "sku_id"),
}
USER_FIELDS = ("nick", "email", "tier", "area_id")


def dim_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys referenced by facts before they existed, and when they arrived, if ever."""
    foreign_keys = [
        F.struct(
            F.lit(dimension).alias("dim_table"),
            F.when(F.col("source_table") == table, data(field)).alias("row_key"),
        )
        for dimension, (table, field) in REFERENCES.items()
    ]
    facts = read_changes(spark, data_dir, *{table for table, _ in REFERENCES.values()})
    referenced_keys = (
        records(facts, F.array(*foreign_keys).alias("references"))
        .select("seq", F.inline("references"))
        .filter(F.col("row_key") != "")
    )
    join_keys = ["dim_table", "row_key"]
    stored_keys = [
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("dim_table"), F.col("id").alias("row_key")
        )
        for name in REFERENCES
        if name in STORED_DIMENSIONS
    ]
    writes = read_writes(spark, data_dir, *REFERENCES).withColumnRenamed(
        "sink_table", "dim_table"
    )
    known_keys = (
        union_by_name(writes.select(*join_keys, "seq"), *stored_keys)
        .groupBy(join_keys)
        .agg(
            F.min("seq").alias("filled_seq"),
            F.bool_or(F.col("seq").isNull()).alias("stored"),
        )
    )
    key_existed = F.col("stored") | (F.col("filled_seq") < F.col("seq"))
    return (
        skew_join(referenced_keys, known_keys, join_keys)
        .filter(~key_existed.eqNullSafe(True))
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("missed_records"),
            F.min("seq").alias("first_missed_seq"),
            F.min("filled_seq").alias("filled_seq"),
        )
    )


def dim_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user dimension cells that differ from the latest source value."""

    def get_latest_cells(df: DataFrame, alias: str) -> DataFrame:
        cells = (F.max(written_cell(field)).alias(field) for field in USER_FIELDS)
        return df.groupBy(F.col("row_key").alias("id")).agg(
            F.struct(*cells).alias(alias)
        )

    def build_comparison(field: str) -> Column:
        source_cell = F.col("sent")[field]
        routed_cell = F.col("routed")[field]
        return F.struct(
            F.lit(field).alias("field"),
            source_cell["seq"].alias("source_seq"),
            source_cell["text"].alias("source_text"),
            F.nvl2(routed_cell, routed_cell["text"], null_if_empty(F.col(field))).alias(
                "dim_text"
            ),
        )

    source_changes = (
        read_changes(spark, data_dir, "user_info")
        .filter(is_row_change())
        .select(
            F.col("record_id").alias("row_key"),
            "seq",
            get_string_map("data").alias("cells"),
        )
    )
    writes = read_writes(spark, data_dir, "dim_user")
    return (
        get_latest_cells(source_changes, "sent")
        .join(get_latest_cells(writes, "routed"), "id", "left")
        .join(read_table(spark, data_dir, "dim_user"), "id", "left")
        .select(
            F.col("id").alias("user_id"),
            F.inline(F.array(*map(build_comparison, USER_FIELDS))),
        )
        .filter(F.col("source_seq").isNotNull())
        .filter(~F.col("source_text").eqNullSafe(F.col("dim_text")))
    )
