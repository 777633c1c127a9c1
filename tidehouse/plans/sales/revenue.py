"""Revenue by brand, product, area and category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import money_total, total
from tidehouse.functions.documents import text, with_document
from tidehouse.functions.texts import as_count, as_money, null_if_empty
from tidehouse.functions.times import date_from_seconds
from tidehouse.operators.changes import data, line_amount, records
from tidehouse.operators.dimensions import KEY, lookup_by_id
from tidehouse.operators.graphs import find_ancestors
from tidehouse.operators.joins import union_by_name
from tidehouse.operators.logs import is_detail_view
from tidehouse.operators.sequences import first_per_key
from tidehouse.plans.inputs import read_changes, read_records, read_views
from tidehouse.plans.routing.delivery import route_archive
from tidehouse.sources.archive import read_table
from tidehouse.sources.topics import FolderTopics
from tidehouse.storage.dimension_store import DimensionStore

LINE_TOPICS = ("dwd_order_detail",)
ORDER_TOPICS = ("dwd_order", "dwd_order_v2")


def _deduplicate_by_id(messages: DataFrame, *fields: str) -> DataFrame:
    columns = [text(name).alias(name) for name in ("id", *fields)]
    facts = with_document(messages).select("seq", *columns)
    return first_per_key(facts.filter(F.col("id") != ""), ["id"])


def compute_brand_revenue(topics: FolderTopics, store: DimensionStore) -> DataFrame:
    """Compute revenue by brand and customer tier using only the routing job's sinks."""
    lines = _deduplicate_by_id(
        topics.read(*LINE_TOPICS), "order_id", "sku_id", "quantity", "unit_price"
    )
    orders = _deduplicate_by_id(topics.read(*ORDER_TOPICS), "user_id")
    lines = lookup_by_id(lines, orders, "order_id", "user_id")
    lines = lookup_by_id(lines, store.read("dim_sku"), "sku_id", "brand", key=KEY)
    lines = lookup_by_id(lines, store.read("dim_user"), "user_id", "tier", key=KEY)
    return lines.groupBy(
        *(null_if_empty(F.col(name)).alias(name) for name in ("brand", "tier"))
    ).agg(
        F.count("*").alias("order_lines"),
        F.count_distinct("order_id").alias("orders"),
        total(as_count(F.col("quantity"))).alias("units"),
        money_total(line_amount(F.col("quantity"), F.col("unit_price"))).alias(
            "revenue"
        ),
    )


def routed_brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job and compute revenue by brand and customer tier from its output."""
    return compute_brand_revenue(*route_archive(spark, data_dir))


def sku_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily funnel metrics per product: impressions, views, cart adds, sales and refunds."""
    group_keys = ["day", "sku_id"]
    viewed_item = F.array(F.when(is_detail_view(), F.col("item")))
    items = F.concat(viewed_item, F.coalesce("displays.item", F.array()))
    traffic_metrics = (
        read_views(spark, data_dir)
        .select("day", F.posexplode(items).alias("pos", "sku_id"))
        .groupBy(group_keys)
        .agg(
            F.count_if(F.col("pos") > 0).alias("impressions"),
            F.count_if(F.col("pos") == 0).alias("detail_views"),
        )
    )

    def value_if_table(table: str, value: Column) -> Column:
        return F.when(F.col("source_table") == table, value)

    quantity = F.col("quantity")
    changes = read_changes(spark, data_dir, "cart_info", "order_detail", "refund_info")
    sales_metrics = (
        records(changes, "sku_id", "order_id", "quantity", "unit_price", "amount")
        .groupBy(date_from_seconds(F.col("ts")).alias("day"), "sku_id")
        .agg(
            F.count(value_if_table("cart_info", F.lit(1))).alias("cart_adds"),
            F.count_distinct(value_if_table("order_detail", F.col("order_id"))).alias(
                "orders"
            ),
            F.sum(value_if_table("order_detail", as_count(quantity))).alias("units"),
            F.sum(
                value_if_table(
                    "order_detail", line_amount(quantity, F.col("unit_price"))
                )
            ).alias("revenue"),
            F.sum(value_if_table("refund_info", as_money(F.col("amount")))).alias(
                "refunded"
            ),
        )
    )
    count_cols = ("impressions", "detail_views", "cart_adds", "orders", "units")
    amount_cols = ("revenue", "refunded")
    daily_metrics = (
        union_by_name(traffic_metrics, sales_metrics)
        .dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(
            *(total(name).alias(name) for name in count_cols),
            *(money_total(name).alias(name) for name in amount_cols),
        )
    )
    enriched = lookup_by_id(
        daily_metrics, read_table(spark, data_dir, "dim_sku"), "sku_id", "brand"
    )
    return enriched.select(*group_keys, "brand", *count_cols, *amount_cols)


def area_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily orders, buyers and revenue by city, with province and overall totals."""
    orders = read_records(spark, data_dir, "order_info", "user_id", "area_id", "total")
    areas = read_table(spark, data_dir, "dim_area")
    grouping_sets = [["day", "province", "city"], ["day", "province"], ["day"]]
    grain = (
        F.when(F.grouping("province") == 1, "all")
        .when(F.grouping("city") == 1, "province")
        .otherwise("city")
    )
    return (
        lookup_by_id(orders.dropna(subset="ts"), areas, "area_id", "province", "city")
        .withColumns(
            {"day": date_from_seconds(F.col("ts")), "total": as_money(F.col("total"))}
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            F.count("*").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
            money_total("total").alias("revenue"),
        )
        .select("day", "grain", "province", "city", "orders", "buyers", "revenue")
    )


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue over a category tree of any depth, tolerating missing parents and cycles."""
    amount = line_amount(data("quantity"), data("unit_price")).alias("amount")
    product_totals = (
        read_records(spark, data_dir, "order_detail", "sku_id", amount)
        .groupBy("sku_id")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("revenue"))
    )
    category_totals = (
        lookup_by_id(
            product_totals,
            read_table(spark, data_dir, "dim_sku"),
            "sku_id",
            "category_id",
        )
        .groupBy(F.col("category_id").alias("node"))
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    )
    categories = read_table(spark, data_dir, "dim_category")
    ancestors = find_ancestors(categories, "id", "parent_id")
    roots = categories.filter(F.col("parent_id").isNull()).select(
        F.col("id").alias("ancestor")
    )
    category_roots = ancestors.join(roots, "ancestor").select(
        "node", "ancestor", "steps"
    )
    subtree_totals = (
        ancestors.join(category_totals, "node", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            total(F.when(F.col("steps") == 0, F.col("lines"))).alias("own_lines"),
            total("lines").alias("tree_lines"),
            money_total("revenue").alias("tree_revenue"),
        )
    )
    return category_roots.toDF("category_id", "root_id", "depth").join(
        subtree_totals, "category_id", "right"
    )
