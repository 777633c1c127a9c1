"""Routing audits: unrouted changes, dropped columns and gaps in the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import total
from tidehouse.functions.documents import get_string_map
from tidehouse.jobs.backfill import write_change_audit
from tidehouse.operators.changes import find_gaps
from tidehouse.operators.routing import (
    kept_names,
    with_current_rule,
    with_rule_at_arrival,
)
from tidehouse.plans.inputs import read_changes, read_routed, read_rule_versions
from tidehouse.sources.archive import read_table
from tidehouse.storage.scratch import scratch_path


def change_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database change's target sink, or the reason it was not routed."""
    messages = read_table(spark, data_dir, "db_changes")
    audit = write_change_audit(
        messages, read_rule_versions(spark, data_dir), scratch_path(spark)
    )
    return audit.drop("raw", "output")


def column_whitelist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per route how often each column was kept, silently dropped, or whitelisted but absent."""
    route_keys = ["source_table", "operation", "sink_table"]
    row = get_string_map("data")
    field_set_counts = (
        read_routed(spark, data_dir)
        .filter(F.col("rule.usable"))
        .select(
            "source_table",
            "operation",
            "rule.sink_table",
            "rule.listed",
            row.alias("row"),
        )
        .groupBy(
            *route_keys,
            "listed",
            F.map_keys("row").alias("present"),
            F.map_keys(F.map_filter("row", lambda _, value: value.isNull())).alias(
                "null_valued"
            ),
        )
        .count()
    )
    is_whitelisted, is_present, is_null = (
        F.array_contains(col_name, F.col("field"))
        for col_name in ("listed", "present", "null_valued")
    )

    def count_changes_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return (
        field_set_counts.withColumn(
            "field", F.explode(F.array_union("present", "listed"))
        )
        .groupBy(*route_keys, "field")
        .agg(
            count_changes_if(is_present & is_whitelisted).alias("kept"),
            count_changes_if(is_null & is_whitelisted).alias("kept_null"),
            count_changes_if(~is_whitelisted).alias("dropped"),
            count_changes_if(~is_present).alias("missing"),
        )
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size a backfill by counting changes whose sink or columns differ under the current rules."""

    def get_sink_name(rule_col: str) -> Column:
        name = F.concat_ws(":", f"{rule_col}.sink_type", f"{rule_col}.sink_table")
        return F.when(F.col(f"{rule_col}.usable"), name).otherwise("none")

    versions = read_rule_versions(spark, data_dir)
    routed_at_arrival = with_rule_at_arrival(
        read_changes(spark, data_dir), versions, "then"
    )
    columns_differ = (
        F.col("then.usable")
        & (F.col("then.listed") != F.col("now.listed"))
        & (kept_names("then") != kept_names("now"))
    )
    return (
        with_current_rule(routed_at_arrival, versions, "now")
        .withColumns(
            {"then_sink": get_sink_name("then"), "now_sink": get_sink_name("now")}
        )
        .filter((F.col("then_sink") != F.col("now_sink")) | columns_differ)
        .groupBy("source_table", "operation", "then_sink", "now_sink")
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("record_id").alias("record_ids"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def change_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost or out-of-order changes: updates whose old value differs from the last seen."""
    return find_gaps(read_changes(spark, data_dir))
