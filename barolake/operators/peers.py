"""Compare each chip's pressure with its peers in the same city, without a pairwise self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import event_hour
from barolake.operators.joins import join_skewed
from barolake.operators.quantiles import exact_median
from barolake.operators.readings import CITY_KEY, filter_plausible
from barolake.sources.scratch import materialize


def compute_city_hour_pressures(readings: DataFrame) -> DataFrame:
    """Compute each chip's mean pressure per ``cell``, a null-safe struct key of city and hour."""
    return (
        filter_plausible(readings)
        .filter(F.col("city") != "")
        .groupBy("chip_id", *CITY_KEY, event_hour())
        .agg(F.avg("pressure").alias("avg_pressure"))
        .select(
            "chip_id", F.struct(*CITY_KEY, "hour_start").alias("cell"), "avg_pressure"
        )
    )


def detect_city_peer_deviations(
    readings: DataFrame, threshold: float = 3.000001, min_chips: int = 3
) -> DataFrame:
    """Find hours when a chip's mean pressure was more than ``threshold`` from its city's median."""
    observations = materialize(compute_city_hour_pressures(readings))
    city_medians = (
        exact_median(observations, ["cell"], "avg_pressure")
        .withColumnsRenamed({"median": "city_median", "count": "chips"})
        .filter(F.col("chips") >= min_chips)
    )
    return (
        join_skewed(observations, city_medians, ["cell"])
        .withColumn("deviation", F.col("avg_pressure") - F.col("city_median"))
        .filter(F.abs("deviation") > threshold)
        .select(
            "chip_id", "cell.*", "chips", "avg_pressure", "city_median", "deviation"
        )
    )


def fit_pressure_offsets(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate a constant offset per chip using the model pressure = cell baseline + chip offset.

    Baselines and offsets are fitted by alternating least squares. All iterations share one query
    plan, so the observations are shuffled once by cell and once by chip and then reused; only the
    baselines and offsets are reshuffled.
    """
    hourly_df = materialize(compute_city_hour_pressures(readings))
    multi_chip_cells = hourly_df.groupBy("cell").count().filter(F.col("count") >= 2)
    observations = materialize(
        join_skewed(hourly_df, multi_chip_cells, ["cell"], "left_semi")
    )

    pressure = F.col("avg_pressure")
    offsets = observations.groupBy("chip_id").agg(
        F.count("*").alias("cells"), F.lit(0.0).alias("offset_hpa")
    )
    for _ in range(iterations):
        baselines = (
            observations.join(offsets, "chip_id")
            .groupBy("cell")
            .agg(F.avg(pressure - F.col("offset_hpa")).alias("level"))
        )
        offsets = (
            join_skewed(observations, baselines, ["cell"])
            .groupBy("chip_id")
            .agg(
                F.count("*").alias("cells"),
                F.avg(pressure - F.col("level")).alias("offset_hpa"),
            )
        )
    return offsets
