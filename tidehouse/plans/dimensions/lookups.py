"""Dimension lookups: by SQL, by id, by composite key, and as of each fact's arrival."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.operators.dimensions import (
    lookup_by_columns,
    lookup_by_id,
    query_dimensions,
)
from tidehouse.plans.inputs import read_records, read_rule_history, create_seeded_store
from tidehouse.sources.archive import read_table, stream_table
from tidehouse.storage.scratch import scratch_path
from tidehouse.storage.tables import AppendTable
from tidehouse.streaming.routing import start_point_in_time_enrichment

PRODUCTS_BY_MIN_PRICE_SQL = r"""
SELECT sku.id AS sku_id, sku.title, sku.brand, sku.price,
       category.title AS category_title, parent.title AS parent_title
FROM dim_sku AS sku
LEFT JOIN dim_category AS category ON category.id = sku.category_id
LEFT JOIN dim_category AS parent ON parent.id = category.parent_id
WHERE sku.price RLIKE r'\A-?[0-9]{1,9}(\.[0-9]{1,2})?\z'
  AND try_cast(sku.price AS DECIMAL(18, 2)) >= :min_price
"""
PRODUCT_LISTING_SCHEMA = (
    "sku_id string, title string, brand string, price decimal(18,2), "
    "category_title string, parent_title string"
)


def dim_sql_scan(
    spark: SparkSession, data_dir: str, min_price: Decimal | int = 100
) -> DataFrame:
    """Query the dimensions with SQL for products that cost at least `min_price`."""
    dimensions = {
        name: read_table(spark, data_dir, name) for name in ("dim_sku", "dim_category")
    }
    parameters = {"min_price": min_price}
    return query_dimensions(
        spark, dimensions, PRODUCTS_BY_MIN_PRICE_SQL, parameters, PRODUCT_LISTING_SCHEMA
    )


def dim_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to the stored product dimension on SKU id."""
    order_lines = read_records(spark, data_dir, "order_detail", "order_id", "sku_id")
    attributes = ("title", "brand", "category_id", "price")
    products = read_table(spark, data_dir, "dim_sku")
    return lookup_by_id(order_lines, products, "sku_id", "id", *attributes).select(
        F.col("record_id").alias("detail_id"),
        "order_id",
        "sku_id",
        F.col("id").isNotNull().alias("found"),
        *attributes,
    )


def dim_lookup_by_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join wishlist items to the stored product dimension on exact brand and model."""
    wishlist_items = read_records(spark, data_dir, "wish_info", "brand", "model")
    products = read_table(spark, data_dir, "dim_sku").drop("category_id", "price")
    return lookup_by_columns(wishlist_items, products, ["brand", "model"]).select(
        F.col("record_id").alias("wish_id"),
        "brand",
        "model",
        F.col("id").alias("sku_id"),
        "title",
        "colour",
    )


def dim_fresh_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed order lines with point-in-time product data from the same change stream."""
    work_dir = scratch_path(spark)
    enriched = AppendTable(spark, f"{work_dir}/lines")
    start_point_in_time_enrichment(
        stream_table(spark, data_dir, "db_changes"),
        partial(read_rule_history, spark, data_dir),
        create_seeded_store(spark, data_dir, "dim_sku"),
        enriched,
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return (
        enriched.read()
        .select(F.col("record_id").alias("detail_id"), "*")
        .drop("record_id")
    )
