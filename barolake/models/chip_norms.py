"""Per-chip baselines: linear trends and learned alert bands."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import DAY, timestamp_literal, to_micros, micros_between
from barolake.functions.rules import DEFAULT_LIMITS, Limits, is_out_of_band
from barolake.operators.joins import join_skewed
from barolake.operators.quantiles import exact_percentiles
from barolake.operators.readings import CHIP_KEY, filter_plausible

# Maps each bound of a learned band to the measure and percentile that define it.
BAND_PERCENTILES = {
    "temp_min": ("temp_c", 1),
    "temp_max": ("temp_c", 99),
    "pressure_min": ("pressure", 1),
    "pressure_max": ("pressure", 99),
}


def fit_chip_trends(
    readings: DataFrame, as_of: datetime, lookback: timedelta = 30 * DAY
) -> DataFrame:
    """Fit least-squares trends per chip over the ``lookback`` period before ``as_of``.

    Returns temperature and pressure slopes per day, and the fitted Celsius temperature at ``as_of``.
    """
    event_time = F.col("event_timestamp")
    offset_days = micros_between(timestamp_literal(as_of), event_time) / to_micros(DAY)

    def slope(measure: str) -> Column:
        return F.when(F.min(measure) == F.max(measure), 0.0).otherwise(
            F.regr_slope(measure, offset_days)
        )

    return (
        filter_plausible(readings)
        .filter(
            (event_time >= timestamp_literal(as_of - lookback))
            & (event_time < timestamp_literal(as_of))
        )
        .groupBy("chip_id")
        .agg(
            F.count("*").alias("readings"),
            slope("temp_c").alias("c_per_day"),
            slope("pressure").alias("hpa_per_day"),
            (F.avg("temp_c") - slope("temp_c") * F.avg(offset_days)).alias("fitted_c"),
            (F.min(event_time) < F.max(event_time)).alias("has_two_times"),
        )
        .filter("has_two_times")
        .drop("has_two_times")
    )


def learn_bands(
    history: DataFrame, min_rows: int = 100, defaults: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Learn each chip's bands from its plausible readings, using ``defaults`` below ``min_rows``."""
    train_rows = F.col("temp_c_count")
    bands = [
        F.when(train_rows >= min_rows, F.col(name))
        .otherwise(getattr(defaults, name))
        .alias(name)
        for name in BAND_PERCENTILES
    ]
    percentiles = exact_percentiles(
        filter_plausible(history), CHIP_KEY, BAND_PERCENTILES
    )
    return percentiles.select("chip_id", train_rows.alias("train_rows"), *bands)


def compare_bands(
    bands: DataFrame, readings: DataFrame, defaults: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the alerts raised by the learned and default bands for each chip in either input."""
    fallback = {name: getattr(defaults, name) for name in BAND_PERCENTILES}
    learned_limits = Limits(
        **{name: F.coalesce(name, F.lit(value)) for name, value in fallback.items()}
    )
    alert_counts = (
        join_skewed(filter_plausible(readings), bands, CHIP_KEY, "left")
        .groupBy("chip_id")
        .agg(
            F.count("*").alias("test_rows"),
            F.count_if(is_out_of_band(learned_limits)).alias("learned_alerts"),
            F.count_if(is_out_of_band(defaults)).alias("default_alerts"),
        )
    )
    return (
        bands.join(alert_counts, "chip_id", "full")
        .fillna(fallback)
        .fillna(0)
        .select(
            "chip_id",
            "train_rows",
            "test_rows",
            *fallback,
            "learned_alerts",
            "default_alerts"
        )
    )
