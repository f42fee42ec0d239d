"""Base views of the silver table, shared by the other operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import event_hour
from barolake.functions.measures import (
    celsius,
    fahrenheit,
    has_reading_key,
    is_plausible,
)

CHIP_KEY = ("chip_id",)
TIME_ORDER = ("event_timestamp",)
READING_KEY = (*CHIP_KEY, *TIME_ORDER)

# Break timestamp ties by the measured values so that results are deterministic.
READING_ORDER = ("event_timestamp", "temp_c", "pressure")

# City names are not globally unique, so the key also includes country and region.
CITY_KEY = ("country", "region", "city")


def split_temperature(readings: DataFrame) -> DataFrame:
    """Add ``temp_c`` and ``temp_f``, keeping the source ``temperature`` array."""
    return readings.withColumns({"temp_c": celsius(), "temp_f": fahrenheit()})


def flatten_temperature(readings: DataFrame) -> DataFrame:
    """Replace ``temperature`` with ``temp_c`` and ``temp_f`` for sinks without array support."""
    cols = readings.columns
    idx = cols.index("temperature")
    return split_temperature(readings).select(
        *cols[:idx], "temp_c", "temp_f", *cols[idx + 1 :]
    )


def select_climate_columns(readings: DataFrame) -> DataFrame:
    """Select chip, time, temperature and pressure for steps where Spark cannot prune columns."""
    return readings.select("chip_id", "event_timestamp", "temperature", "pressure")


def filter_identified(readings: DataFrame) -> DataFrame:
    """Return readings that have a chip ID and an event timestamp."""
    return readings.filter(has_reading_key())


def filter_plausible(readings: DataFrame) -> DataFrame:
    """Return identified readings with plausible sensor values, adding ``temp_c``."""
    return readings.filter(has_reading_key() & is_plausible()).withColumn(
        "temp_c", celsius()
    )


def compute_hourly_celsius(readings: DataFrame) -> DataFrame:
    """Compute the mean Celsius value (``avg_c``) of plausible readings per chip and UTC hour."""
    return (
        filter_plausible(readings)
        .groupBy("chip_id", event_hour())
        .agg(F.avg("temp_c").alias("avg_c"))
    )
