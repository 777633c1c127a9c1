"""Click-through rate (CTR) prediction from an impression's placement and product.

The model is fitted from counts in one pass. CTR is estimated at increasingly fine placement levels,
each shrunk towards its parent, so rare or unseen placements fall back to a coarser estimate. The
odds are then scaled by the product's smoothed ratio of clicks over expected clicks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidehouse.functions.aggregates import total
from tidehouse.operators.joins import skew_join
from tidehouse.storage.scratch import materialize
from tidehouse.storage.tables import VersionedTable

# Rate column and grouping keys for each placement level, from coarsest to finest.
PLACEMENTS = {
    "position_rate": ("pos",),
    "kind_rate": ("pos", "kind"),
    "page_rate": ("pos", "kind", "page_id"),
}
MAX_PRIOR_IMPRESSIONS = 1_000
PRIOR_CLICKS = 20


def _with_estimate(
    df: DataFrame, model_df: DataFrame, estimate_col: str, *keys: str
) -> DataFrame:
    """Add `estimate_col` from a model table using a null-safe join on `keys`."""
    join_key = F.struct(*keys).alias("key")
    estimates = model_df.groupBy(join_key).agg(F.max(estimate_col).alias(estimate_col))
    return skew_join(df.select("*", join_key), estimates, ["key"]).drop("key")


def _estimate_prior_weight(
    placements: DataFrame, keys: tuple[str, ...], prior: Column
) -> float:
    """Estimate the prior's weight in impressions, which grows as group rates approach the prior.

    Uses the method of moments, subtracting sampling variance from the observed variance.
    """
    num_impressions = F.col("shown")
    rate = F.col("rate")
    groups = placements.groupBy(*keys).agg(
        F.sum("shown").alias("shown"),
        F.sum("clicks").alias("clicks"),
        F.max(prior).alias("rate"),
    )
    excess_variance = (F.col("clicks") - num_impressions * rate) ** 2 / (
        rate * (1 - rate)
    ) - num_impressions
    (overdispersion,) = groups.agg(
        F.sum(excess_variance) / F.sum(num_impressions**2)
    ).first()
    return 1 + 1 / max(overdispersion or 0, 1 / MAX_PRIOR_IMPRESSIONS)


def with_baseline(impressions: DataFrame, training: DataFrame) -> DataFrame:
    """Add `baseline`, the smoothed training CTR for the same kind and position."""
    rate = (F.count_if("clicked") + 1) / (F.count("*") + 2)
    rates = training.groupBy("pos", "kind").agg(rate.alias("baseline"))
    return _with_estimate(impressions, rates, "baseline", "pos", "kind").fillna(
        0.5, "baseline"
    )


def log_loss(probability_col: str) -> Column:
    """Compute the mean log loss of `probability_col` against `clicked`."""
    probability = F.col(probability_col)
    return -F.avg(
        F.ln(F.when(F.col("clicked"), probability).otherwise(1 - probability))
    )


class ClickModel:
    """A CTR model persisted at `path`, so it can be fitted once and reused in later sessions."""

    def __init__(self, spark: SparkSession, path: str):
        self._placements = VersionedTable(spark, f"{path}/placements")
        self._products = VersionedTable(spark, f"{path}/products")

    def fit(self, impressions: DataFrame) -> None:
        """Fit the model on impressions with `page_id`, `kind`, `pos`, `item` and `clicked`."""
        placement_keys = PLACEMENTS["page_rate"]
        counts = materialize(
            impressions.groupBy(*placement_keys, "item").agg(
                F.count("*").alias("shown"), F.count_if("clicked").alias("clicks")
            )
        )
        sums = [total(name).alias(name) for name in ("shown", "clicks")]
        num_impressions, num_clicks = counts.agg(*sums).first()
        overall_rate = (num_clicks + 1) / (num_impressions + 2)
        placements = materialize(counts.groupBy(*placement_keys).agg(*sums))
        prior = F.lit(overall_rate)
        for rate_col, keys in PLACEMENTS.items():
            weight = _estimate_prior_weight(placements, keys, prior)
            window = Window.partitionBy(*keys)
            clicks, trials = (
                F.sum(count_col).over(window) for count_col in ("clicks", "shown")
            )
            placements = placements.withColumn(
                rate_col, (clicks + weight * prior) / (trials + weight)
            )
            prior = F.col(rate_col)
        self._placements.replace(placements, rate=overall_rate)

        expected_clicks = F.sum(F.col("rate") * F.col("shown"))
        lift = (F.sum("clicks") + PRIOR_CLICKS) / (expected_clicks + PRIOR_CLICKS)
        self._products.replace(
            self._with_rate(counts).groupBy("item").agg(lift.alias("appeal"))
        )

    def score(self, impressions: DataFrame) -> DataFrame:
        """Add the predicted click `probability`, which lies strictly between 0 and 1."""
        enriched = self._with_rate(impressions)
        enriched = _with_estimate(enriched, self._products.read(), "appeal", "item")
        odds = F.col("rate") / (1 - F.col("rate")) * F.coalesce("appeal", F.lit(1.0))
        return enriched.select(
            *impressions.columns, (odds / (1 + odds)).alias("probability")
        )

    def _with_rate(self, impressions: DataFrame) -> DataFrame:
        placements = self._placements.read()
        for rate_col, keys in PLACEMENTS.items():
            impressions = _with_estimate(impressions, placements, rate_col, *keys)
        overall_rate = F.lit(self._placements.properties()["rate"])
        return impressions.withColumn(
            "rate", F.coalesce(*reversed(PLACEMENTS), overall_rate)
        )
