"""Cluster chips by the shape of their daily temperature cycle (e.g. offices, homes, cellars)."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.models.repeatable import to_feature_vector, repartition_deterministically
from barolake.operators.local_time import with_local_time
from barolake.operators.readings import CHIP_KEY, filter_plausible

HOURS_PER_DAY = 24


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build a mean-centred profile of hourly averages for chips with data in all 24 local hours."""
    return (
        with_local_time(filter_plausible(readings))
        .groupBy("chip_id", "local_hour")
        .agg(F.avg("temp_c").alias("avg_c"))
        .groupBy("chip_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("local_hour", "avg_c"))).alias(
                "hours"
            ),
            F.avg("avg_c").alias("level"),
        )
        .filter(F.array_size("hours") == HOURS_PER_DAY)
        .withColumn(
            "profile", F.transform("hours", lambda hour: hour["avg_c"] - F.col("level"))
        )
        .select("chip_id", "profile")
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add each profile's k-means ``cluster``. ``profiles`` is scanned multiple times."""
    row_count = profiles.count()
    if row_count == 0:
        return profiles.withColumn("cluster", F.lit(0)).limit(0)
    vectors = profiles.withColumn("features", to_feature_vector(F.col("profile")))
    estimator = KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
    return (
        estimator.fit(repartition_deterministically(vectors, CHIP_KEY, row_count))
        .transform(vectors)
        .drop("features")
    )


def cluster_profiles(members: DataFrame) -> DataFrame:
    """Compute each cluster's size and centroid (``mean_profile``)."""
    hourly_means = [F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    return members.groupBy("cluster").agg(
        F.count("*").alias("chips"), F.array(*hourly_means).alias("mean_profile")
    )


def describe_cluster_members(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each chip's amplitude, cluster and Euclidean distance to its cluster centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) * (value - mean)
    )
    return members.join(centroids, "cluster").select(
        "chip_id",
        (F.array_max("profile") - F.array_min("profile")).alias("amplitude"),
        "cluster",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
