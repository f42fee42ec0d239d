"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barolake.functions.columns import ColumnOrName

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_duration_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Reject naive datetimes, which would use the system time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return F.lit(dt)


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the timestamp's epoch-aligned period (negative before 1970)."""
    return F.call_function(
        "div", _floor_micros(timestamp, period), F.lit(to_micros(period))
    )


def floor_time(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return F.timestamp_micros(_floor_micros(timestamp, period))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def event_hour() -> Column:
    """Return ``event_timestamp`` truncated to the UTC hour, aliased as ``hour_start``."""
    return floor_time("event_timestamp", HOUR).alias("hour_start")


def event_date() -> Column:
    """Return the UTC date of ``event_timestamp``, aliased as ``event_date``."""
    return utc_date("event_timestamp").alias("event_date")


def _floor_micros(timestamp: ColumnOrName, period: timedelta) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
