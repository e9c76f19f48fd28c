"""K-means clustering of stations by their normalized diurnal PM2.5 profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.clock import HOURS_PER_DAY, hour_of_day
from motevault.scratch import materialize

# A single k-means run often ends with an outlier in its own cluster.
_NUM_RESTARTS = 5
# K-means always converges, so run each restart with no effective iteration limit.
_UNLIMITED = 2**31 - 1


def build_station_profiles(hourly: DataFrame) -> DataFrame:
    """Return each station's ``mean_pm25`` and a ``profile`` of 24 hourly means normalized by it."""
    return (
        hourly.groupBy("station", hour_of_day("hour_start").alias("hour"))
        .agg(F.expr("avg(pm25) AS pm25"))
        .groupBy("station")
        .agg(
            F.expr("avg(pm25) AS mean_pm25"),
            F.expr("sort_array(collect_list(struct(hour, pm25))).pm25 AS means"),
        )
        .filter(f"size(means) = {HOURS_PER_DAY} AND mean_pm25 > 0")
        .selectExpr(
            "station",
            "mean_pm25",
            "transform(means, mean -> mean / mean_pm25) AS profile",
        )
    )


def cluster_profiles(
    hourly: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each station's ``cluster_id`` and its profile's ``distance`` from the centroid."""
    assignments = _assign_clusters(
        materialize(build_station_profiles(hourly)), num_clusters, seed
    )
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    centroids = assignments.groupBy("cluster_id").agg(
        F.expr(f"array({means_sql}) AS centre")
    )
    squared_diffs_sql = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "station",
        "mean_pm25",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))

    points = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=_UNLIMITED,
        predictionCol="cluster_id",
    )
    models = [
        kmeans.setSeed(seed + restart).fit(points) for restart in range(_NUM_RESTARTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
