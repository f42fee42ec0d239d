"""Derive local time from each reading's time zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barolake.functions.clock import hour_of_day, utc_date

# IANA time zone names that Spark supports but Java does not list.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def get_timezone_names(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names supported by the session's JVM."""
    zone_ids = spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    names = spark._jvm.java.lang.String.join(",", zone_ids).split(",")
    return [
        *(name for name in names if not name.startswith("SystemV/")),
        *_FIXED_OFFSET_ZONES,
    ]


def with_local_time(readings: DataFrame) -> DataFrame:
    """Add ``local_hour`` and ``is_weekend``, dropping readings without a known ``timezone``."""
    zones_sql = ", ".join(
        f"'{name}'" for name in get_timezone_names(readings.sparkSession)
    )
    local_timestamp = F.from_utc_timestamp("event_timestamp", F.col("timezone"))
    return (
        readings.filter(f"timezone IN ({zones_sql})")
        .withColumn("_wall_clock", local_timestamp)
        .withColumn("local_hour", hour_of_day("_wall_clock"))
        .withColumn("is_weekend", F.weekday(utc_date("_wall_clock")) >= 5)
        .drop("_wall_clock")
    )
