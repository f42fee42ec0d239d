"""Averages and rollups of readings by time window and location."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    to_duration_string,
    event_date,
    floor_time,
)
from barolake.functions.columns import alias_columns
from barolake.functions.measures import averaged_measures, finite_or_null
from barolake.functions.rules import is_out_of_band
from barolake.operators.detector import (
    OTHER_MEASURES,
    Rules,
    apply_rules,
    with_previous_reading,
)
from barolake.operators.local_time import with_local_time
from barolake.operators.readings import CITY_KEY, filter_plausible
from barolake.schemas import MEANS

# Each grain is an integer multiple of the previous one.
GRAINS = {"5min": FIVE_MINUTES, "hour": HOUR, "day": DAY}


def window_averages(
    readings: DataFrame,
    window_duration: timedelta = FIVE_MINUTES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count and the four means per epoch-aligned window, for a batch or stream.

    Rows with a null timestamp are dropped. Means ignore nulls and propagate NaN.
    """
    window = F.window("event_timestamp", to_duration_string(window_duration))
    measures = averaged_measures()
    return (
        readings.groupBy(*keys, window)
        .agg(
            F.count("*").alias("readings"),
            *[F.avg(v).alias(name) for name, v in measures.items()],
        )
        .select(
            *keys,
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "readings",
            *measures,
        )
    )


def compute_clean_window_averages(
    readings: DataFrame,
    window_duration: timedelta = FIVE_MINUTES,
    rules: Rules | None = None,
) -> DataFrame:
    """Compute each window's anomaly count and fleet-wide means of finite, non-anomalous values."""
    # Copy the raw measures before the detector fills missing values with 0.
    raw_measures = dict(
        zip(MEANS.names, ("temp_c", "temp_f", "altitude", "pressure"), strict=True)
    )
    lagged = with_previous_reading(readings, OTHER_MEASURES).select(
        "*", *alias_columns(raw_measures)
    )
    is_normal = ~F.col("is_anomaly")
    means = [
        F.avg(F.when(is_normal, finite_or_null(name))).alias(name)
        for name in MEANS.names
    ]
    return (
        apply_rules(lagged, rules)
        .filter(F.isnotnull("event_timestamp"))
        .groupBy(floor_time("event_timestamp", window_duration).alias("window_start"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if("is_anomaly").alias("anomalies"),
            *means,
        )
    )


def roll_up_by_time(readings: DataFrame) -> DataFrame:
    """Summarise each chip at every grain. Each grain aggregates the previous one, not raw rows."""
    timestamped_temp = F.struct("event_timestamp", "temp_c")
    rollup = filter_plausible(readings).select(
        "chip_id",
        F.col("event_timestamp").alias("bucket_start"),
        F.lit(1).alias("readings"),
        F.col("temp_c").alias("sum_c"),
        F.col("pressure").alias("sum_pressure"),
        F.col("temp_c").alias("min_c"),
        F.col("temp_c").alias("max_c"),
        timestamped_temp.alias("first"),
        timestamped_temp.alias("last"),
    )
    rollups = []
    for grain, duration in GRAINS.items():
        bucket = floor_time("bucket_start", duration).alias("bucket_start")
        rollup = rollup.groupBy("chip_id", bucket).agg(
            *[
                F.sum(name).alias(name)
                for name in ("readings", "sum_c", "sum_pressure")
            ],
            *[F.min(name).alias(name) for name in ("min_c", "first")],
            *[F.max(name).alias(name) for name in ("max_c", "last")],
        )
        rollups.append(rollup.withColumn("grain", F.lit(grain)))
    return reduce(DataFrame.unionByName, rollups).select(
        "chip_id",
        "grain",
        "bucket_start",
        "readings",
        (F.col("sum_c") / F.col("readings")).alias("avg_c"),
        "min_c",
        "max_c",
        F.col("first.temp_c").alias("first_c"),
        F.col("last.temp_c").alias("last_c"),
        (F.col("sum_pressure") / F.col("readings")).alias("avg_pressure"),
    )


def roll_up_by_location(readings: DataFrame) -> DataFrame:
    """Compute daily climate summaries by city, region and country, and for the whole fleet.

    Readings are pre-aggregated to one row per chip, city and day, so the four grouping sets and
    the exact distinct chip count only expand that much smaller table.
    """
    per_chip = (
        filter_plausible(readings)
        .groupBy(event_date(), *CITY_KEY, "chip_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum("temp_c").alias("sum_c"),
            F.sum("pressure").alias("sum_pressure"),
            F.count_if(is_out_of_band()).alias("outside"),
        )
    )
    level = (
        F.when(F.grouping("city") == 0, "city")
        .when(F.grouping("region") == 0, "region")
        .when(F.grouping("country") == 0, "country")
        .otherwise("all")
    )
    grouping_sets = [
        ["event_date", *CITY_KEY[:depth]] for depth in range(len(CITY_KEY) + 1)
    ]
    totals = per_chip.groupingSets(grouping_sets, "event_date", *CITY_KEY).agg(
        level.alias("level"),
        F.sum("rows").alias("readings"),
        F.count_distinct("chip_id").alias("chips"),
        (F.sum("sum_c") / F.sum("rows")).alias("avg_c"),
        (F.sum("sum_pressure") / F.sum("rows")).alias("avg_pressure"),
        F.sum("outside").alias("out_of_band"),
    )
    return totals.select(
        "event_date",
        "level",
        *CITY_KEY,
        "readings",
        "chips",
        "avg_c",
        "avg_pressure",
        "out_of_band",
    )


def compute_local_hour_profile(readings: DataFrame) -> DataFrame:
    """Summarise temperature by country and sensor-local hour, split by weekday and weekend."""
    return (
        with_local_time(filter_plausible(readings))
        .groupBy("country", "is_weekend", "local_hour")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temp_c").alias("avg_c"),
            F.min("temp_c").alias("min_c"),
            F.max("temp_c").alias("max_c"),
        )
    )
