"""Recommend products that a device hasn't viewed yet.

A product's score is its popularity (the share of devices that viewed it) plus the stronger of two
personalised signals: how often devices navigate between it and a product that this device viewed,
or its number of impressions on this device.

The top unseen products are computed exactly, without a cross join of devices and products. A
device that viewed n products needs at most the top n + k entries of any ranked list for k
recommendations, and reads related products beyond the first tier only if they could change its
result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidehouse.operators.joins import skew_join, union_by_name
from tidehouse.operators.logs import impressions, is_detail_view
from tidehouse.operators.sequences import (
    greatest_before,
    sum_before,
    top_per_key,
    with_running,
)
from tidehouse.session import run_concurrently
from tidehouse.storage.scratch import materialize

PRIOR_DEVICES = 10
WEIGHT_PER_IMPRESSION = 0.06

_FIRST_TIER_SIZE = 4


def _tier(rank: Column) -> Column:
    """Return the tier of a rank. Tiers double in size, so reading a long list takes few join keys."""
    return F.greatest(F.ceil(F.log2(rank)), F.lit(_FIRST_TIER_SIZE))


def _assign_tiers(scored_items: DataFrame) -> DataFrame:
    """Rank the items of each `anchor` by descending `score` and assign each a `tier`."""
    with_sort_key = scored_items.withColumn("order", -F.col("score"))
    ranked = with_running(
        with_sort_key, ["anchor"], ["order", "item"], above=sum_before(F.lit(1))
    )
    return ranked.select(
        "anchor", "item", "score", _tier(F.col("above") + 1).alias("tier")
    )


def _fetch_candidates(requests: DataFrame, tiered_items: DataFrame) -> DataFrame:
    """Return the scored products for each `anchor` and `tier` that a device requests."""
    return skew_join(requests, tiered_items, ["anchor", "tier"], "inner").select(
        "mid", "item", "score"
    )


def _score_related_products(product_views: DataFrame, products: DataFrame) -> DataFrame:
    """Score the products viewed immediately before or after each `anchor` product."""
    previous = greatest_before(F.struct("ts", "seq", "item"))
    transitions = with_running(
        product_views, ["mid"], ["ts", "seq"], previous=previous
    ).filter(F.col("previous.item") != F.col("item"))
    symmetric_pairs = F.array(
        F.struct(F.col("previous.item").alias("anchor"), "item"),
        F.struct(F.col("item").alias("anchor"), "previous.item"),
    )
    pair_counts = (
        transitions.select("mid", F.inline(symmetric_pairs))
        .groupBy("anchor", "item")
        .agg(F.count_distinct("mid").alias("together"))
    )
    anchors = products.select(F.col("item").alias("anchor"), "devices")
    score = F.col("together") / (F.col("devices") + PRIOR_DEVICES) + F.col("share")
    pair_stats = skew_join(
        skew_join(pair_counts, anchors, ["anchor"]), products.drop("devices"), ["item"]
    )
    return pair_stats.select("anchor", "item", score.alias("score"))


class Recommender:
    """Uses page views to recommend `top_k` products to each device that has viewed a product."""

    def __init__(self, views: DataFrame, top_k: int = 10):
        self._views, self._places = views, top_k
        self._opened = views.filter(is_detail_view()).select("mid", "ts", "seq", "item")
        self._seen = materialize(self._opened.select("mid", "item").distinct())
        last_tier = _tier(F.count("*") + top_k).alias("last_tier")
        self._devices = self._seen.groupBy("mid").agg(last_tier)
        share = F.count("*") / self._devices.agg(F.count("*")).scalar()
        self._products = materialize(
            self._seen.groupBy("item").agg(
                F.count("*").alias("devices"), share.alias("share")
            )
        )

    def recommend(self) -> DataFrame:
        """Return `mid`, `place`, `item` and `score`, ranked per device by descending score."""
        popular, related = run_concurrently(
            self._views.sparkSession,
            self._popular,
            lambda: materialize(
                _assign_tiers(_score_related_products(self._opened, self._products))
            ),
        )
        anchors = self._seen.withColumnRenamed("item", "anchor")
        first_tier_candidates = _fetch_candidates(
            anchors.withColumn("tier", F.lit(_FIRST_TIER_SIZE)), related
        )
        initial_top_k = materialize(
            self._best_unseen(popular, self._shown(), first_tier_candidates)
        )

        kth_ranked = initial_top_k.filter(F.col("place") == self._places)
        thresholds = self._devices.join(
            kth_ranked.select("mid", "score"), "mid", "left"
        )
        remaining_tiers = related.filter(F.col("tier") > _FIRST_TIER_SIZE)
        tier_max_scores = remaining_tiers.groupBy("anchor", "tier").agg(
            F.max("score").alias("best")
        )
        tiers_to_fetch = (
            skew_join(
                skew_join(anchors, tier_max_scores, ["anchor"], "inner"),
                thresholds,
                ["mid"],
            )
            .filter(F.col("tier") <= F.col("last_tier"))
            .filter(F.col("best") >= F.coalesce("score", F.lit(0)))
            .select("mid", "anchor", "tier")
        )
        return self._best_unseen(
            initial_top_k, _fetch_candidates(tiers_to_fetch, remaining_tiers)
        )

    def baseline(self) -> DataFrame:
        """Like `recommend`, but rank unseen products by popularity alone."""
        return self._best_unseen(self._popular())

    def _popular(self) -> DataFrame:
        global_anchor = F.lit("").alias("anchor")
        ranking = _assign_tiers(
            self._products.select(global_anchor, "item", F.col("share").alias("score"))
        )
        tiers = F.explode(F.sequence(F.lit(_FIRST_TIER_SIZE), "last_tier")).alias(
            "tier"
        )
        return _fetch_candidates(
            self._devices.select("mid", global_anchor, tiers), ranking
        )

    def _shown(self) -> DataFrame:
        impression_counts = (
            impressions(self._views, "mid").groupBy("mid", "item").count()
        )
        eligible_counts = skew_join(
            impression_counts, self._devices, ["mid"], "left_semi"
        )
        score = (F.col("count") * WEIGHT_PER_IMPRESSION + F.col("share")).alias("score")
        return skew_join(eligible_counts, self._products, ["item"], "inner").select(
            "mid", "item", score
        )

    def _best_unseen(self, *candidates: DataFrame) -> DataFrame:
        scored = (
            union_by_name(*candidates)
            .groupBy("mid", "item")
            .agg(F.max("score").alias("score"))
        )
        unseen = scored.join(self._seen, ["mid", "item"], "left_anti")
        return top_per_key(unseen, ["mid"], [F.desc("score"), "item"], self._places)


def count_hits(recommendations: DataFrame, later_views: DataFrame) -> int:
    """Count the devices that later viewed at least one of their recommended products."""
    product_views = later_views.filter(is_detail_view()).select("mid", "item")
    hits = recommendations.join(product_views.distinct(), ["mid", "item"], "left_semi")
    return hits.select("mid").distinct().count()
