"""Cluster visitors by browsing and shopping activity."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.session import run_concurrently
from clickstar.sources.scratch import materialize, materialize_and_count

MEASURES = ("views", "active_days", "products", "cart_adds")


def visitor_measures(fact: DataFrame) -> DataFrame:
    """Count views, active days, distinct products and add-to-cart events per visitor."""
    return (
        fact.dropna(subset="ip_address")
        .groupBy("ip_address")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct(F.to_date("event_ts")).alias("active_days"),
            F.count_distinct("product_key").alias("products"),
            F.count_if(F.col("collection") == "cart_add").alias("cart_adds"),
        )
    )


def segment_visitors(
    fact: DataFrame, num_segments: int = 5, num_runs: int = 6
) -> DataFrame:
    """Assign each visitor a `segment` using k-means on log-transformed measures.

    Segments are numbered from least to most active. Visitors with identical measures are aggregated
    into one weighted point. K-means only finds a local optimum, so the lowest-cost model out of
    `num_runs` is used.
    """
    visitors = materialize(visitor_measures(fact), "visitor-measures")
    grouped = visitors.groupBy(*MEASURES).count()
    # Seeded centroid initialisation depends on row order, so sort for reproducibility.
    points, num_points = materialize_and_count(
        grouped.sortWithinPartitions(*MEASURES), "visitor-points"
    )
    if not num_points:
        return visitors.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*map(F.log1p, MEASURES)))
    train_df = points.select(features.alias("features"), "count")

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=50, tol=0.01
        ).fit(train_df)

    models = run_concurrently(
        fact.sparkSession, {seed: partial(fit, seed) for seed in range(num_runs)}
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    sort_keys = [
        (float(centroid.sum()), i)
        for i, centroid in enumerate(best_model.clusterCenters())
    ]
    segment_ids = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
    clustered = best_model.transform(visitors.withColumn("features", features))
    return clustered.select(
        *visitors.columns, segment_ids[F.col("prediction")].alias("segment")
    )
