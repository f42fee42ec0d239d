"""Column accessors and validity checks for sensor measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barolake.functions.columns import ColumnOrName, column

# Valid output ranges of a working sensor, in Celsius and hPa.
VALID_CELSIUS_RANGE = (-50.0, 100.0)
VALID_PRESSURE_RANGE = (800.0, 1200.0)

# Running sums are centred on this typical value to keep them small and numerically stable.
ROOM_CELSIUS = 20.0


def celsius() -> Column:
    """Return the Celsius value (``temperature[0]``), or null if missing."""
    return F.get("temperature", 0)


def fahrenheit() -> Column:
    """Return the Fahrenheit value (``temperature[1]``), or null if missing."""
    return F.get("temperature", 1)


def averaged_measures() -> dict[str, Column]:
    """Return the four measurements averaged per window, keyed by output column name."""
    return {
        "avg_c": celsius(),
        "avg_f": fahrenheit(),
        "avg_altitude": F.col("altitude"),
        "avg_pressure": F.col("pressure"),
    }


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), column(value))


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def has_reading_key() -> Column:
    """Check that ``chip_id`` and ``event_timestamp`` are both non-null."""
    return F.isnotnull("chip_id") & F.isnotnull("event_timestamp")


def is_in_sensor_range(temp_c: Column, pressure: Column) -> Column:
    """Check that temperature and pressure are both within the sensor's valid range."""
    return temp_c.between(*VALID_CELSIUS_RANGE) & pressure.between(
        *VALID_PRESSURE_RANGE
    )


def is_plausible() -> Column:
    """Check that a reading is in sensor range and not 0 Celsius, which failed sensors report."""
    temp_c = celsius()
    return is_in_sensor_range(temp_c, F.col("pressure")) & (temp_c != 0)


def has_unit_mismatch(tolerance: float = 0.025) -> Column:
    """Check whether reported Fahrenheit differs from converted Celsius by more than ``tolerance``.

    The result is null unless both values are finite.
    """
    return (
        F.abs(finite_or_null(fahrenheit()) - (1.8 * finite_or_null(celsius()) + 32))
        > tolerance
    )
