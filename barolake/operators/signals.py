"""Irregular time series operators: resampling, time weighting, pressure tendency and smoothing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
    utc_date,
)
from barolake.functions.columns import explode_rows
from barolake.functions.rules import DEFAULT_LIMITS, Limits
from barolake.operators.readings import TIME_ORDER, CHIP_KEY, filter_plausible
from barolake.operators.series import Series, running_max, running_min, running_sum

# After this many half-lives a weight underflows to 0 in double precision, while half this
# exponent, positive or negative, is still well within range.
HALF_LIVES_PER_ERA = 1200


def resample_interpolate(
    readings: DataFrame, step: timedelta = FIVE_MINUTES, max_gap: timedelta = HOUR
) -> DataFrame:
    """Resample each chip to a regular grid, interpolating linearly over gaps up to ``max_gap``."""
    points = Series.of_points(
        filter_plausible(readings),
        CHIP_KEY,
        TIME_ORDER,
        temp_c=F.avg("temp_c"),
        pressure=F.avg("pressure"),
    )
    segments = points.with_previous(
        prev_timestamp="event_timestamp", prev_temp_c="temp_c", prev_pressure="pressure"
    ).rows

    # A point emits the grid times in (previous, current], or after a long gap at most its own time.
    gap_micros = micros_between("prev_timestamp", "event_timestamp")
    just_before = shift_timestamp("event_timestamp", -timedelta.resolution)
    lower_bound = F.when(
        gap_micros <= to_micros(max_gap), F.col("prev_timestamp")
    ).otherwise(just_before)
    first_tick = period_index(lower_bound, step) + 1
    last_tick = period_index("event_timestamp", step)
    grid_df = (
        segments.filter(first_tick <= last_tick)
        .withColumn("tick", F.explode(F.sequence(first_tick, last_tick)))
        .withColumn("grid_time", F.timestamp_micros(F.col("tick") * to_micros(step)))
        .withColumn("interpolated", F.col("grid_time") != F.col("event_timestamp"))
    )

    def interpolate(name: str) -> Column:
        start, end = F.col(f"prev_{name}"), F.col(name)
        interpolated = start + (end - start) * (
            micros_between("prev_timestamp", "grid_time") / gap_micros
        )
        return F.when(F.col("interpolated"), interpolated).otherwise(end).alias(name)

    return grid_df.select(
        "chip_id",
        "grid_time",
        interpolate("temp_c"),
        interpolate("pressure"),
        "interpolated",
    )


def time_weighted_daily(
    readings: DataFrame, max_hold: timedelta = HOUR, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute daily time-weighted mean Celsius and time out of band from forward-filled values."""
    if max_hold > DAY:
        raise ValueError("a value can hold for at most a day")
    df = filter_plausible(readings).withColumn("age", -F.unix_micros("event_timestamp"))
    latest_first = Series.of_points(df, CHIP_KEY, ["age"], temp_c=F.max("temp_c"))
    start = F.timestamp_micros(-F.col("age"))
    end = F.least(
        F.timestamp_micros(-F.col("next_age")), shift_timestamp(start, max_hold)
    )
    midnight = shift_timestamp(floor_time(start, DAY), DAY)
    intervals = latest_first.with_previous(next_age="age").rows.select(
        "chip_id",
        "temp_c",
        explode_rows(
            {
                "event_date": utc_date(start),
                "held": micros_between(start, F.least(end, midnight)),
            },
            {"event_date": utc_date(midnight), "held": micros_between(midnight, end)},
        ),
    )
    duration_micros = F.col("held")
    temp_c = F.col("temp_c")

    def sum_seconds(condition: Column) -> Column:
        return F.sum(F.when(condition, duration_micros).otherwise(0)) / to_micros(
            SECOND
        )

    return (
        intervals.filter(duration_micros > 0)
        .groupBy("chip_id", "event_date")
        .agg(
            sum_seconds(F.lit(True)).alias("covered_seconds"),
            sum_seconds(temp_c < limits.temp_min).alias("cold_seconds"),
            sum_seconds(temp_c > limits.temp_max).alias("warm_seconds"),
            (F.sum(temp_c * duration_micros) / F.sum(duration_micros)).alias("avg_c"),
        )
    )


def pressure_tendency(
    readings: DataFrame, span: timedelta = 3 * HOUR, tolerance: timedelta = HOUR
) -> DataFrame:
    """Compute each timestamp's pressure change since the latest reading at least ``span`` earlier.

    That reading may be older by up to ``tolerance``. This is an as-of join: each timestamp adds a
    probe row to the series ``span`` earlier, which matches the latest reading at or before it.
    """
    event_time = F.col("event_timestamp")
    events = filter_plausible(readings).select(
        "chip_id",
        "pressure",
        explode_rows(
            {"event_timestamp": event_time, "asks": F.lit(False)},
            {
                "event_timestamp": shift_timestamp(event_time, -span),
                "asks": F.lit(True),
            },
        ),
    )
    points = Series.of_points(
        events, CHIP_KEY, ["event_timestamp", "asks"], pressure=F.max("pressure")
    )
    observation = F.when(~F.col("asks"), F.struct("event_timestamp", "pressure"))
    probes = points.with_running(latest=running_max(observation)).rows.filter("asks")
    is_within_tolerance = micros_between(
        "latest.event_timestamp", event_time
    ) <= to_micros(tolerance)
    asof_match = F.when(is_within_tolerance, F.col("latest"))
    return probes.select(
        "chip_id",
        shift_timestamp(event_time, span).alias("event_timestamp"),
        "pressure",
        asof_match["event_timestamp"].alias("earlier_timestamp"),
        (F.col("pressure") - asof_match["pressure"]).alias("change_3h"),
    )


def smoothed_temperature(
    readings: DataFrame, half_life: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute each chip's exponentially weighted moving average with the given ``half_life``.

    The recurrence s = w * s' + (1 - w) * x unrolls into a running sum of (1 - w) * x * 2^t, divided
    by 2^t, with t in half-lives. To avoid overflow, t is measured within long time buckets (eras).
    Each point also contributes to the next era; its weight in any later one underflows to 0.
    """
    era_length = HALF_LIVES_PER_ERA * half_life
    event_era = period_index("event_timestamp", era_length)
    era_midpoint = F.col("era") * to_micros(era_length) + to_micros(era_length / 2)
    scale = F.pow(
        2.0, (F.unix_micros("event_timestamp") - era_midpoint) / to_micros(half_life)
    )
    decay = F.pow(
        0.5, micros_between("prev_timestamp", "event_timestamp") / to_micros(half_life)
    )
    alpha = 1 - F.coalesce(decay, F.lit(0.0))

    running_stats = (
        Series.of_points(
            filter_plausible(readings), CHIP_KEY, TIME_ORDER, temp_c=F.avg("temp_c")
        )
        .with_previous(prev_timestamp="event_timestamp")
        .transform(
            lambda df: df.withColumn(
                "era", F.explode(F.array(event_era, event_era + 1))
            )
        )
        .with_running(
            "era",
            total=running_sum(alpha * F.col("temp_c") * scale),
            lowest=running_min("temp_c"),
            highest=running_max("temp_c"),
        )
    )
    # Clamp the average so that floating-point error cannot push it outside the range of its inputs.
    smoothed = F.least(F.greatest(F.col("total") / scale, "lowest"), "highest")
    return running_stats.rows.filter(F.col("era") == event_era).select(
        "chip_id", "event_timestamp", "temp_c", smoothed.alias("smoothed_c")
    )
