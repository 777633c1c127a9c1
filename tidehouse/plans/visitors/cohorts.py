"""New-visitor cohort analysis: retention, conversion and device identity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import first_non_null
from tidehouse.functions.texts import null_if_empty
from tidehouse.functions.times import DAY_MS, SECOND_MS
from tidehouse.operators.follow_ups import FollowUp
from tidehouse.operators.graphs import connected_components
from tidehouse.operators.joins import skew_join
from tidehouse.operators.logs import is_flagged_new, with_first_day
from tidehouse.plans.inputs import read_logs, read_records
from tidehouse.storage.scratch import materialize

FIRST_ORDER = FollowUp(["user_id"], earliest=0, latest=7 * DAY_MS - 1)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by day offset for each daily cohort of new devices."""
    daily_activity = (
        read_logs(spark, data_dir)
        .dropna(subset="ts")
        .groupBy("mid", "day")
        .agg(F.min(F.when(is_flagged_new(), F.col("seq"))).alias("seq"))
        .withColumn("is_new", F.nvl2("seq", F.lit("1"), F.lit("0")))
    )
    cohort_size = F.max("active_devices").over(Window.partitionBy("cohort_day"))
    return (
        with_first_day(daily_activity)
        .filter(F.col("day") >= F.col("first_day"))
        .groupBy(
            F.col("first_day").alias("cohort_day"),
            F.datediff("day", "first_day").alias("day_offset"),
        )
        .agg(F.count("*").alias("active_devices"))
        .select(
            "cohort_day",
            "day_offset",
            cohort_size.alias("cohort_devices"),
            "active_devices",
        )
        .withColumn("retention", F.col("active_devices") / F.col("cohort_devices"))
    )


def new_visitor_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new devices that log in and order within a week, by day and acquisition channel."""
    acquisition = F.min_by(
        F.struct("day", "channel", "ts"), F.when(is_flagged_new(), F.col("seq"))
    )
    new_devices = (
        read_logs(spark, data_dir)
        .groupBy("mid")
        .agg(acquisition.alias("claim"), first_non_null("uid").alias("user_id"))
        .dropna(subset="claim")
        .select("claim.*", "user_id")
    )
    orders = (
        read_records(spark, data_dir, "order_info", "user_id")
        .select("user_id", (F.col("ts") * SECOND_MS).alias("ts"))
        .dropna()
    )
    return (
        FIRST_ORDER.mark(new_devices, FIRST_ORDER.slots(orders), "converted")
        .groupBy(F.col("day").alias("cohort_day"), "channel")
        .agg(
            F.count("*").alias("new_devices"),
            F.count("user_id").alias("known_devices"),
            F.count_if("converted").alias("converted_devices"),
        )
        .withColumn("conversion", F.col("converted_devices") / F.col("new_devices"))
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to an identity group of devices transitively linked by logins.

    Each device is represented by its minimum user ID, so the connected components graph has only
    users as nodes and only shared devices as edges.
    """
    logins = materialize(
        read_logs(spark, data_dir)
        .groupBy("mid", null_if_empty(F.col("uid")).alias("uid"))
        .agg(F.min(F.when(is_flagged_new(), F.struct("seq", "day"))).alias("claim"))
    )
    devices = logins.groupBy("mid").agg(
        F.min("uid").alias("node"), F.min("claim").alias("claim")
    )
    roots = connected_components(
        skew_join(logins, devices.drop("claim"), ["mid"]), "uid", "node"
    )
    root = F.coalesce("root", "node")
    group = F.struct(
        root.alias("root"), F.when(root.isNull(), F.col("mid")).alias("lone_device")
    )
    device_groups = materialize(
        skew_join(devices, roots, ["node"]).select("mid", "claim", group.alias("group"))
    )
    group_stats = (
        device_groups.groupBy("group")
        .agg(
            F.min("mid").alias("group_id"),
            F.count("*").alias("group_devices"),
            F.min("claim")["day"].alias("group_first_day"),
        )
        .withColumn("root", F.col("group.root"))
    )
    user_count = F.coalesce("count", F.lit(0)) + F.col("root").isNotNull().cast(
        "bigint"
    )
    groups_with_counts = skew_join(group_stats, roots.groupBy("root").count(), ["root"])
    return skew_join(device_groups, groups_with_counts, ["group"]).select(
        "mid",
        "group_id",
        "group_devices",
        user_count.alias("group_users"),
        "group_first_day",
    )
