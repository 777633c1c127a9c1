"""Frequent item pair mining that avoids a full self-join of each basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidehouse.operators.joins import TILE_SIZE, skew_join, tiled_join
from tidehouse.storage.scratch import materialize


def find_frequent_pairs(
    basket_items: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find item pairs that co-occur in at least two baskets. Results are exact for any basket size.

    `basket_items` must contain distinct (`basket`, `item`) rows. Returns `item_a` and `item_b` (the
    smaller first), their co-occurrence count `baskets`, and the per-item counts `baskets_a` and
    `baskets_b`.

    This is an overlap join with a prefix filter. Of two shared baskets, the smaller can't be the
    largest basket of either item, so each item is excluded from its largest basket during candidate
    generation. The largest basket overall and items bought only once thus generate no candidates.
    The one shared basket that this may miss, the smaller of the two items' largest baskets, is
    looked up afterwards. The rest of each basket is joined in tiles of about `tile_size` items.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    with_basket_size = materialize(
        skew_join(basket_items, basket_sizes, ["basket"], "inner")
    )
    item_stats = with_basket_size.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.max(F.struct("size", "basket")).alias("largest"),
    )
    prefixes = materialize(
        skew_join(with_basket_size, item_stats, ["item"], "inner")
        .filter(F.col("basket") != F.col("largest.basket"))
        .select("basket", F.struct("item", "baskets", "largest").alias("member"))
    )
    left, right = (prefixes.withColumnRenamed("member", name) for name in "ab")
    a_is_lower = F.col("a.largest") <= F.col("b.largest")
    candidates = (
        tiled_join(left, right, ["basket"], tile_size)
        .filter(F.col("a.item") < F.col("b.item"))
        .groupBy(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            F.col("a.baskets").alias("baskets_a"),
            F.col("b.baskets").alias("baskets_b"),
            F.least("a.largest", "b.largest")["basket"].alias("basket"),
            F.when(a_is_lower, F.col("b.item"))
            .otherwise(F.col("a.item"))
            .alias("item"),
        )
        .count()
    )
    with_excluded_basket = skew_join(
        candidates, basket_items.withColumn("hidden", F.lit(1)), ["basket", "item"]
    )
    support_count = F.col("count") + F.coalesce("hidden", F.lit(0))
    return with_excluded_basket.filter(support_count >= 2).select(
        "item_a", "item_b", support_count.alias("baskets"), "baskets_a", "baskets_b"
    )
