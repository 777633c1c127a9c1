"""App log audits: incorrect new-visitor flags, schema drift and launch failures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import total
from tidehouse.functions.documents import (
    is_object,
    prefilter_by_keywords,
    text,
    with_document,
)
from tidehouse.functions.texts import as_count
from tidehouse.operators.joins import union_by_name
from tidehouse.operators.logs import (
    is_flagged_new,
    is_falsely_flagged_new,
    parse_valid_logs,
    with_first_day,
)
from tidehouse.operators.sequences import sum_after, sum_before, with_running
from tidehouse.operators.shapes import profile_field_types
from tidehouse.plans.inputs import read_logs
from tidehouse.sources.archive import read_table
from tidehouse.storage.scratch import materialize


def new_visitor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new-visitor flags cleared by the repair step, per day and app version."""
    daily_counts = (
        read_logs(spark, data_dir)
        .filter(is_flagged_new())
        .groupBy("mid", "day", "version", "is_new")
        .agg(F.min("seq").alias("seq"), F.count("*").alias("claims"))
    )
    is_backdated = F.col("day") < F.col("first_day")
    return (
        with_first_day(daily_counts)
        .groupBy("day", "version")
        .agg(
            total("claims").alias("claims"),
            total(F.when(is_falsely_flagged_new(), F.col("claims"))).alias(
                "cleared_claims"
            ),
            total(F.when(is_backdated, F.col("claims"))).alias("backdated_claims"),
            F.count("*").alias("claiming_devices"),
            F.count_if(~is_falsely_flagged_new()).alias("new_devices"),
        )
        .withColumn("cleared_share", F.col("cleared_claims") / F.col("claims"))
    )


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log field path and JSON type, with its frequency and first and last seen times."""
    return profile_field_types(with_document(read_table(spark, data_dir, "app_logs")))


def app_start_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report launches, failures and exact launch time percentiles per day and app version.

    Percentiles come from a cumulative histogram, so no task has to hold all of a group's values.
    """
    group_keys = ["day", "version"]
    starts = materialize(
        parse_valid_logs(
            prefilter_by_keywords(read_table(spark, data_dir, "app_logs"), "start")
        )
        .filter(F.col("is_start") & F.col("ts").isNotNull())
        .select(
            *group_keys,
            "mid",
            is_object("err").alias("failed"),
            as_count(text("start.load_ms")).alias("load_ms"),
        )
    )
    counts = starts.groupBy(group_keys).agg(
        F.count("*").alias("starts"),
        F.count_distinct("mid").alias("devices"),
        F.count_if("failed").alias("failed_starts"),
        F.count("load_ms").alias("timed_starts"),
    )
    histogram = starts.dropna(subset="load_ms").groupBy(*group_keys, "load_ms").count()
    num_equal = F.col("count")
    num_faster = F.col("faster")
    cumulative = with_running(
        histogram,
        group_keys,
        ["load_ms"],
        faster=sum_before(num_equal),
        slower=sum_after(num_equal),
    )

    def load_ms_at_or_above(percentile: int) -> Column:
        meets_rank = 100 * (num_faster + num_equal) >= percentile * (
            num_faster + num_equal + F.col("slower")
        )
        return F.when(meets_rank, F.col("load_ms"))

    percentile_candidates = cumulative.select(
        *group_keys,
        load_ms_at_or_above(50).alias("median_load_ms"),
        load_ms_at_or_above(95).alias("p95_load_ms"),
    )
    metrics = union_by_name(counts, percentile_candidates)
    return metrics.groupBy(group_keys).agg(
        *(F.min(name).alias(name) for name in metrics.columns[2:])
    )
