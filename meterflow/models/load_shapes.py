"""K-means clustering of daily load shapes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import hour_of_day
from meterflow.operators.joins import join_lookup
from meterflow.session import cached, materialize
from meterflow.sources.readings import (
    filter_valid_with_meter_id,
    filter_plausible_readings,
)

HOURS = range(24)


def compute_load_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's ``level_kwh`` and ``shape`` (24 hourly means normalised by that level).

    Meters with a missing hour of the day or no consumption are excluded.
    """
    hourly_means = (
        filter_plausible_readings(filter_valid_with_meter_id(readings))
        .groupBy("meter_id", hour_of_day("event_time").alias("hour"))
        .agg(F.avg("consumption_kwh").alias("kwh"))
    )
    return (
        hourly_means.groupBy("meter_id")
        .agg(
            F.avg("kwh").alias("level_kwh"),
            F.sort_array(F.collect_list(F.struct("hour", "kwh")))["kwh"].alias("day"),
        )
        .filter((F.size("day") == len(HOURS)) & (F.col("level_kwh") > 0))
        .withColumn("shape", F.transform("day", lambda kwh: kwh / F.col("level_kwh")))
        .drop("day")
    )


def cluster_load_shapes(
    readings: DataFrame, shapes_path: str, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Cluster meters by load shape and write the centroids to a new Parquet directory.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is used.
    """
    assignments = _assign_clusters(
        materialize(compute_load_shapes(readings)), n_clusters, n_init
    )
    centroids = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("n_meters"),
        F.array(*(F.avg(F.col("shape")[hour]) for hour in HOURS)).alias("centre"),
    )
    centroids.write.parquet(shapes_path)
    saved_centroids = readings.sparkSession.read.schema(centroids.schema).parquet(
        shapes_path
    )

    squared_distance = sum(
        (F.col("shape")[hour] - F.col("centre")[hour]) ** 2 for hour in HOURS
    )
    return join_lookup(assignments, saved_centroids, ["cluster_id"]).select(
        "meter_id",
        "level_kwh",
        "cluster_id",
        F.sqrt(squared_distance).alias("distance"),
    )


def _assign_clusters(shapes: DataFrame, n_clusters: int, n_init: int) -> DataFrame:
    if shapes.isEmpty():
        return shapes.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(k=n_clusters, predictionCol="cluster_id", maxIter=100, tol=1e-6)
    with cached(shapes.withColumn("features", array_to_vector("shape"))) as features_df:
        models = [kmeans.setSeed(seed).fit(features_df) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
