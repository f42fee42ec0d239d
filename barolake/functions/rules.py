"""Anomaly detection rules. Each is a named condition, so callers can add or remove rules."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from barolake.functions.measures import celsius, is_in_sensor_range


@dataclass(frozen=True)
class Limits:
    """Inclusive thresholds for normal indoor conditions, in Celsius and hPa.

    Each limit is either a constant or a column of per-row thresholds.
    """

    temp_min: float | Column = 18.0
    temp_max: float | Column = 23.0
    pressure_min: float | Column = 1005.0
    pressure_max: float | Column = 1018.0
    temp_jump: float | Column = 3.0
    pressure_jump: float | Column = 15.0


DEFAULT_LIMITS = Limits()

# The standard rules that depend on the previous reading.
JUMP_RULES = ("temperature_jump", "pressure_jump")


def temperature_jump(limits: Limits) -> Column:
    """Check whether the temperature change since the previous reading exceeds the limit."""
    return F.abs("temp_change_rate") > limits.temp_jump


def pressure_jump(limits: Limits) -> Column:
    """Check whether the pressure change since the previous reading exceeds the limit."""
    return F.abs("pressure_change_rate") > limits.pressure_jump


def temperature_band(limits: Limits) -> Column:
    """Check whether the temperature is outside its normal range."""
    return ~F.col("temp_c").between(limits.temp_min, limits.temp_max)


def pressure_band(limits: Limits) -> Column:
    """Check whether the pressure is outside its normal range."""
    return ~F.col("pressure").between(limits.pressure_min, limits.pressure_max)


def anomaly_rules(limits: Limits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return the seven standard rules over the detector's features, where missing values are 0."""
    temp_c = F.col("temp_c")
    pressure = F.col("pressure")
    return {
        "temperature_jump": temperature_jump(limits),
        "pressure_jump": pressure_jump(limits),
        "temperature_band": temperature_band(limits),
        "pressure_band": pressure_band(limits),
        "impossible_value": ~is_in_sensor_range(temp_c, pressure),
        "zero_value": (temp_c == 0) | (pressure == 0),
        "negative_value": F.least(temp_c, pressure) < 0,
    }


def is_out_of_band(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Check whether temperature or pressure is null, NaN or outside its normal range."""
    temp_in_band = celsius().between(limits.temp_min, limits.temp_max)
    pressure_in_band = F.col("pressure").between(
        limits.pressure_min, limits.pressure_max
    )
    return ~F.coalesce(temp_in_band & pressure_in_band, F.lit(False))
