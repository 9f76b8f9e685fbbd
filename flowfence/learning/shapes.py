"""Compute and cluster detectors' daily traffic patterns."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from flowfence.operators.selection import filter_valid_readings
from flowfence.plans.scratch import materialize
from flowfence.schemas import READINGS_SCHEMA
from flowfence.sources.tables import Table, read_table

HOURS = 24


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Compute each detector's ``shape``: its 24 hourly mean counts, normalised to sum to 1.

    Detectors with a missing hour or only zero counts are excluded.
    """
    return (
        filter_valid_readings(readings)
        .groupBy("detector_id", expr("hour(starttime) AS hour"))
        .agg(expr("avg(vehicle_count) AS mean"))
        .groupBy("detector_id")
        .agg(expr("sort_array(collect_list(struct(hour, mean))).mean AS means"))
        .where(f"size(means) = {HOURS} AND array_max(means) > 0")
        .selectExpr("*", "aggregate(means, 0D, (total, mean) -> total + mean) AS total")
        .selectExpr("detector_id", "transform(means, mean -> mean / total) AS shape")
    )


def assign_clusters(shapes: DataFrame, clusters: int, restarts: int) -> DataFrame:
    """Add ``cluster`` from the best of several k-means runs, to avoid poor local optima."""
    if clusters < 2 or shapes.isEmpty():
        return shapes.withColumn("cluster", lit(0))
    vectors = shapes.withColumn("features", array_to_vector("shape"))

    @inheritable_thread_target(shapes.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=clusters, seed=seed, initSteps=3, predictionCol="cluster").fit(
            vectors
        )

    with ThreadPoolExecutor(restarts) as pool:
        best_model = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(vectors).drop("features")


def learn_daily_shapes(
    spark: SparkSession, source: str, target: str, clusters: int = 4, restarts: int = 6
) -> DataFrame:
    """Cluster detectors by daily pattern and store the centroids.

    Returns each detector's ``cluster_id`` (the lowest detector id in its cluster) and its
    ``distance`` to the centroid.
    """
    shapes = materialize(
        compute_daily_shapes(read_table(spark, source, READINGS_SCHEMA))
    )
    assignments = assign_clusters(shapes, clusters, restarts)
    centroid_sql = ", ".join(f"avg(shape[{hour}])" for hour in range(HOURS))
    centroids = Table(spark, target).replace(
        assignments.groupBy("cluster").agg(
            expr("min(detector_id) AS cluster_id"),
            expr("count(*) AS detectors"),
            expr(f"array({centroid_sql}) AS mean_shape"),
        )
    )
    squared_diffs = (
        "zip_with(shape, mean_shape, (own, mean) -> (own - mean) * (own - mean))"
    )
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "detector_id",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)) AS distance",
    )
