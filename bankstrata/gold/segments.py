"""Behavioural customer segmentation using k-means clustering."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankstrata.lake import Lake
from bankstrata.sources.literals import create_literal_df
from bankstrata.sources.scratch import materialize
from bankstrata.sources.table import Table

FEATURES = ("log_count", "mean_log_amount", "atm_share")
NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 6

MODEL_SCHEMA = "segment int, centre array<double>, scale array<double>"


def build_customer_features(transactions: DataFrame) -> DataFrame:
    """Compute the log transaction count, mean log amount and ATM share for each customer."""
    return transactions.groupBy("customer_id").agg(
        F.log(F.count("*")).alias("log_count"),
        F.avg(F.log("amount")).alias("mean_log_amount"),
        F.avg(F.col("transaction_type").eqNullSafe("ATM").cast("double")).alias(
            "atm_share"
        ),
    )


@dataclass(frozen=True)
class Segmentation:
    """A k-means model: unit-variance scaling factors and centroids in the scaled feature space."""

    scale: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, features_df: DataFrame, num_segments: int = NUM_SEGMENTS
    ) -> "Segmentation":
        """Fit the model on the output of `build_customer_features`.

        The input is scanned many times. Constant features are ignored.
        """
        stddevs = features_df.agg(*(F.stddev_pop(name) for name in FEATURES)).first()
        scale = [1 / stddev if stddev and stddev > 1e-12 else 0.0 for stddev in stddevs]
        if not any(scale):
            return cls(scale, [[0.0] * len(FEATURES)])
        vectors_df = features_df.select(
            array_to_vector(F.array(*_scale_features(scale))).alias("features")
        )

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(
                vectors_df
            )

        in_same_job_group = inheritable_thread_target(features_df.sparkSession)
        with ThreadPoolExecutor(NUM_INITIALIZATIONS) as pool:
            futures = [
                pool.submit(in_same_job_group(fit_kmeans), seed)
                for seed in range(NUM_INITIALIZATIONS)
            ]
        best_model = min(
            (future.result() for future in futures),
            key=lambda model: model.summary.trainingCost,
        )
        return cls(
            scale, sorted(centre.tolist() for centre in best_model.clusterCenters())
        )

    @classmethod
    def load(cls, lake: Lake) -> "Segmentation":
        rows = sorted(_get_model_table(lake).read().collect())
        return cls(rows[0].scale, [row.centre for row in rows])

    def save(self, lake: Lake) -> None:
        records = (
            {"segment": segment, "centre": centre, "scale": self.scale}
            for segment, centre in enumerate(self.centres)
        )
        _get_model_table(lake).replace(
            create_literal_df(lake.spark, records, MODEL_SCHEMA).coalesce(1)
        )

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add the nearest centroid's index as `segment` to `build_customer_features` output."""
        scaled_features = _scale_features(self.scale)
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centre))
                for centre in self.centres
            )
        )
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return features_df.withColumn("segment", nearest_index.cast("int"))


def segment_customers(
    lake: Lake, transactions: DataFrame, reuse_model: bool = False
) -> DataFrame:
    """Assign each customer a segment, fitting and saving a new model unless `reuse_model` is set."""
    if reuse_model:
        return Segmentation.load(lake).assign(build_customer_features(transactions))
    features_df = materialize(build_customer_features(transactions))
    model = Segmentation.fit(features_df)
    model.save(lake)
    return model.assign(features_df)


def _scale_features(scale: Sequence[float]) -> list[Column]:
    return [F.col(name) * factor for name, factor in zip(FEATURES, scale)]


def _get_model_table(lake: Lake) -> Table:
    return lake.table("models/segments")
