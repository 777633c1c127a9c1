"""Behavioural segmentation of devices using k-means on standardised browsing features."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidehouse.session import run_concurrently
from tidehouse.storage.journal import Journal


def aggregate_browsing_features(views: DataFrame) -> DataFrame:
    """Compute each device's page view count, mean dwell time, and search and cart view shares."""

    def page_share(page_id: str) -> Column:
        return (F.count_if(F.col("page_id") == page_id) / F.count("*")).alias(
            f"{page_id}_share"
        )

    return views.groupBy("mid").agg(
        F.count("*").alias("page_views"),
        F.coalesce(F.avg("stay_ms"), F.lit(0.0)).alias("mean_stay_ms"),
        page_share("search"),
        page_share("cart"),
    )


def _features() -> list[Column]:
    return [
        F.log1p("page_views"),
        F.log1p("mean_stay_ms"),
        F.col("search_share"),
        F.col("cart_share"),
    ]


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(_features(), means, stddevs)
    ]


@dataclass(frozen=True)
class Segments:
    """Feature scaling parameters and the cluster centres in the standardised feature space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, device_features: DataFrame, num_segments: int = 4, num_runs: int = 4
    ) -> "Segments":
        """Keep the best of several k-means runs, since one can converge to a poor local optimum."""
        device_count, means, stddevs = device_features.agg(
            F.count("*"),
            F.array(*map(F.avg, _features())),
            F.array(*map(F.stddev_pop, _features())),
        ).first()
        if not device_count:
            return cls(means, stddevs, [[0.0] * len(means)])
        feature_vector = array_to_vector(
            F.array(*_standardise_features(means, stddevs))
        )
        training_data = device_features.select(feature_vector.alias("features"))

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(
                training_data
            )

        models = run_concurrently(
            device_features.sparkSession,
            *(partial(fit_kmeans, seed) for seed in range(num_runs)),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            means,
            stddevs,
            sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        return cls(**Journal(spark, path).state())

    def save(self, spark: SparkSession, path: str) -> None:
        Journal(spark, path).commit(asdict(self))

    def assign(self, device_features: DataFrame) -> DataFrame:
        """Add `segment`, the 0-based index of the nearest cluster centre."""
        scaled_features = _standardise_features(self.means, self.deviations)

        def squared_distance(centre: list[float]) -> Column:
            return sum(
                (feature - value) ** 2
                for feature, value in zip(scaled_features, centre)
            )

        distances = F.array(*map(squared_distance, self.centres))
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return device_features.withColumn("segment", nearest_index.cast("int"))
