"""Approximate reports whose memory usage does not grow with fleet size."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import sketches
from barolake.sources.snapshot import SENSOR_READINGS
from barolake.sources.tables import Lake


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily temperature and pressure percentiles per country, to validate thresholds."""
    return sketches.estimate_measure_percentiles(SENSOR_READINGS.read(spark, data_dir))


def approx_active_chips(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Save hourly sketches, and use them to estimate active chips and IPs per hour and day."""
    hourly_sketches = sketches.build_hourly_activity_sketches(
        SENSOR_READINGS.read(spark, data_dir)
    )
    sketch_table = Lake.at(spark, base).save("hourly_activity", hourly_sketches)
    return sketches.estimate_active_chips(sketch_table.read())


def approx_chatty_chips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: chips that send roughly 1% or more of all readings."""
    return sketches.find_heavy_hitter_chips(SENSOR_READINGS.read(spark, data_dir))
