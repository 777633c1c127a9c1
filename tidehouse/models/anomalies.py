"""Anomaly detection on hourly feed metrics.

All functions work on hourly counts. Baselines are derived from medians so they are robust to
outliers, and residuals are scaled to account for the sampling noise of small counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidehouse.functions.times import DAY_MS, HOUR_MS

ALERT_SCORE = 4.0

# 90% of a normal distribution lies within 1.645 standard deviations. Using the median would give
# a scale of zero for sparse feeds, where most hours are expected to be empty.
_SCALE_QUANTILE = 0.9
_SCALE_Z_SCORE = 1.645


def fill_missing_hours(hourly: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing `hour` (epoch ms) in the active range of a `feed`.

    Outlier hours far outside that range come from incorrect clocks. Their rows are kept but not
    marked `running`, and the gap between them and the active range is not filled.
    """
    hour = F.col("hour")
    feed_window = Window.partitionBy("feed")
    q1, q3 = (
        F.percentile("hour", quantile).over(feed_window) for quantile in (0.25, 0.75)
    )
    margin = 3 * (q3 - q1)
    active_hours = (
        hourly.withColumn("plausible", hour.between(q1 - margin, q3 + margin))
        .filter("plausible")
        .groupBy("feed")
        .agg(F.sequence(F.min(hour), F.max(hour), F.lit(HOUR_MS)).alias("hours"))
        .select("feed", F.explode("hours").alias("hour"), F.lit(True).alias("running"))
    )
    return active_hours.join(hourly, ["feed", "hour"], "full").fillna(0).fillna(False)


def _standardise_residuals(df: DataFrame, metric: str, residual: Column) -> DataFrame:
    """Divide residuals by a robust per-feed scale estimate, floored at 1 (pure sampling noise)."""
    residual_quantile = F.percentile(
        F.when(F.col("running"), F.abs("residual")), _SCALE_QUANTILE
    )
    scale = residual_quantile.over(Window.partitionBy("feed")) / _SCALE_Z_SCORE
    return df.withColumn("residual", residual).select(
        "feed",
        F.lit(metric).alias("metric"),
        F.timestamp_millis("hour").alias("hour_start"),
        F.col("observed").cast("double"),
        "expected",
        (F.col("residual") / F.greatest(scale, F.lit(1.0))).alias("score"),
    )


def score_volume(hourly: DataFrame, count_col: str) -> DataFrame:
    """Score each hour's `count_col` against the feed's median for that time of day."""
    time_of_day_window = Window.partitionBy(
        "feed", "running", F.pmod("hour", F.lit(DAY_MS))
    )
    baseline = F.when(
        F.col("running"), F.median(count_col).over(time_of_day_window)
    ).otherwise(0)
    df = hourly.withColumns({"observed": F.col(count_col), "expected": baseline})
    # The Anscombe transform stabilises the variance of counts at approximately 1.
    residual = 2 * (
        F.sqrt(F.col("observed") + 3 / 8) - F.sqrt(F.col("expected") + 3 / 8)
    )
    return _standardise_residuals(df, "volume", residual)


def _binomial_residual(successes: Column, trials: Column, rate: Column) -> Column:
    def deviance(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, 2 * observed * F.ln(observed / expected)).otherwise(
            0
        )

    total_deviance = deviance(successes, trials * rate) + deviance(
        trials - successes, trials * (1 - rate)
    )
    return F.signum(successes - trials * rate) * F.sqrt(F.abs(total_deviance))


def score_rate(
    hourly: DataFrame, metric: str, numerator_col: str, denominator_col: str
) -> DataFrame:
    """Score each hour's rate against the feed's pooled rate over non-anomalous hours."""
    successes = F.col(numerator_col)
    trials = F.col(denominator_col)
    feed_window = Window.partitionBy("feed")

    def pooled_rate(condition: Column) -> Column:
        success_sum, trial_sum = (
            F.sum(F.when(condition, value).otherwise(0)).over(feed_window)
            for value in (successes, trials)
        )
        return (success_sum + 0.5) / (trial_sum + 1)

    median_rate = F.median((successes + 0.5) / (trials + 1)).over(feed_window)
    df = (
        hourly.filter(trials > 0)
        .withColumn(
            "normal", _binomial_residual(successes, trials, median_rate) < ALERT_SCORE
        )
        .withColumns(
            {"observed": successes / trials, "expected": pooled_rate(F.col("normal"))}
        )
    )
    return _standardise_residuals(
        df, metric, _binomial_residual(successes, trials, F.col("expected"))
    )


def select_alerts(scores: DataFrame, threshold: float = ALERT_SCORE) -> DataFrame:
    """Return the hours with anomalously high or low volumes, or anomalously high rates."""
    score = F.col("score")
    is_anomalous = (score >= threshold) | (
        (F.col("metric") == "volume") & (score <= -threshold)
    )
    direction = F.when(score > 0, "high").otherwise("low")
    return scores.filter(is_anomalous).withColumn("direction", direction)
