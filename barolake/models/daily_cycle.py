"""Per-chip daily temperature seasonality, for forecasting without recent readings.

The model is a table with one row per chip. ``cycle`` holds the median of the chip's hourly means
for each UTC hour of the day, which makes it robust to a faulty day. ``mean_c`` is the chip's
overall mean.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barolake.functions.clock import (
    DAY,
    HOUR,
    event_hour,
    hour_of_day,
    timestamp_literal,
    to_micros,
    shift_timestamp,
)
from barolake.functions.columns import ColumnOrName
from barolake.operators.joins import join_skewed
from barolake.operators.readings import CHIP_KEY, filter_plausible
from barolake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema

CHIP_HOUR_SCHEMA = schema(
    chip_id=STRING, hour_start=TIMESTAMP, readings=LONG, sum_c=DOUBLE
)
CYCLE_SCHEMA = schema(
    chip_id=STRING,
    readings=LONG,
    mean_c=DOUBLE,
    hours=LONG,
    mean_hourly_c=DOUBLE,
    cycle=ArrayType(DOUBLE),
)


def aggregate_chip_hours(readings: DataFrame) -> DataFrame:
    """Build the training data: the count and sum of plausible Celsius values per chip and hour."""
    return (
        filter_plausible(readings)
        .groupBy("chip_id", event_hour())
        .agg(F.count("*").alias("readings"), F.sum("temp_c").alias("sum_c"))
    )


def fit_cycles(chip_hours: DataFrame) -> DataFrame:
    """Fit each chip's daily cycle, imputing missing hours with the mean of its hourly medians."""
    per_chip = (
        chip_hours.groupBy("chip_id", hour_of_day("hour_start").alias("hour"))
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("sum_c").alias("sum_c"),
            F.count("*").alias("hours"),
            F.sum(_hourly_mean()).alias("sum_hourly_c"),
            F.median(_hourly_mean()).alias("usual_c"),
        )
        .groupBy("chip_id")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("sum_c") / F.sum("readings")).alias("mean_c"),
            F.sum("hours").alias("hours"),
            (F.sum("sum_hourly_c") / F.sum("hours")).alias("mean_hourly_c"),
            F.avg("usual_c").alias("level_c"),
            F.map_from_entries(F.collect_list(F.struct("hour", "usual_c"))).alias(
                "known"
            ),
        )
    )
    cycle = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("known", hour), "level_c"),
    )
    return per_chip.withColumn("cycle", cycle).select(*CYCLE_SCHEMA.names)


def interpolate_cycle(timestamp: ColumnOrName) -> Column:
    """Linearly interpolate ``cycle`` at ``timestamp`` between the two nearest hour midpoints."""
    shifted_time = shift_timestamp(timestamp, -HOUR / 2)
    hour = hour_of_day(shifted_time)
    fraction = F.pmod(F.unix_micros(shifted_time), F.lit(to_micros(HOUR))) / to_micros(
        HOUR
    )
    return (1 - fraction) * F.get("cycle", hour) + fraction * F.get(
        "cycle", (hour + 1) % 24
    )


def training_summary(cycles: DataFrame) -> Row:
    """Return the number of hourly means used in training (``hours``) and the fleet ``mean_c``."""
    mean_c = F.try_divide(F.sum(F.col("mean_c") * F.col("readings")), F.sum("readings"))
    total_hours = F.coalesce(F.sum("hours"), F.lit(0))
    return cycles.agg(total_hours.alias("hours"), mean_c.alias("mean_c")).first()


def with_expected_temperature(
    readings: DataFrame, cycles: DataFrame, fallback_c: float | None
) -> DataFrame:
    """Add the chip's mean ``baseline_c`` and the model's ``expected_c`` to a batch or stream.

    Both default to ``fallback_c`` for chips that are not in the model.
    """
    fallback = F.lit(fallback_c).cast("double")
    cycle_lookup = cycles.select("chip_id", "mean_c", "cycle")
    return join_skewed(readings, cycle_lookup, CHIP_KEY, "left").select(
        *readings.columns,
        F.coalesce("mean_c", fallback).alias("baseline_c"),
        F.coalesce(interpolate_cycle("event_timestamp"), fallback).alias("expected_c"),
    )


def compute_holdout_errors(
    models: Mapping[str, DataFrame], holdout_hours: DataFrame, fallback_c: float | None
) -> Row:
    """Return ``test_hours`` and each model's MAE on the holdout hourly means, by model name."""
    midpoint = shift_timestamp("hour_start", HOUR / 2).alias("event_timestamp")
    scored = holdout_hours.select("chip_id", midpoint, _hourly_mean().alias("actual_c"))
    for name, cycles in models.items():
        abs_error = F.abs(F.col("actual_c") - F.col("expected_c")).alias(name)
        scored = with_expected_temperature(scored, cycles, fallback_c).select(
            *scored.columns, abs_error
        )
    mae_exprs = [F.avg(name).alias(name) for name in models]
    return scored.agg(F.count("*").alias("test_hours"), *mae_exprs).first()


def forecast_day_ahead(
    chip_hours: DataFrame,
    day_start: datetime,
    min_hours: int = 48,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast 24 hours from ``day_start`` for each chip with at least ``min_hours`` of history.

    The prediction interval comes from backtest errors, holding out each chip's last day.
    ``actual_c`` is included for comparison only. ``chip_hours`` is scanned multiple times.
    """
    lower_offset, upper_offset = _backtest_error_quantiles(
        chip_hours.filter(F.col("hour_start") < timestamp_literal(day_start)), coverage
    )
    forecast_hour = F.timestamp_micros(
        F.unix_micros(timestamp_literal(day_start)) + F.col("step") * to_micros(HOUR)
    )
    actuals = chip_hours.filter(
        F.col("hour_start") >= timestamp_literal(day_start)
    ).select("chip_id", "hour_start", _hourly_mean().alias("actual_c"))
    predicted = F.get("cycle", hour_of_day("hour_start"))
    return (
        fit_cycles(
            chip_hours.filter(F.col("hour_start") < timestamp_literal(day_start))
        )
        .filter(F.col("hours") >= min_hours)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour_start", forecast_hour)
        .join(actuals, ["chip_id", "hour_start"], "left")
        .select(
            "chip_id",
            "hour_start",
            "actual_c",
            F.col("mean_hourly_c").alias("baseline_c"),
            predicted.alias("predicted_c"),
            (predicted + lower_offset).alias("lower_c"),
            (predicted + upper_offset).alias("upper_c"),
        )
    )


def _hourly_mean() -> Column:
    return F.col("sum_c") / F.col("readings")


def _backtest_error_quantiles(
    history: DataFrame, coverage: float
) -> tuple[float, float]:
    """Return lower and upper error quantiles on each chip's last day, fitting on earlier days."""
    last_hour = F.max("hour_start").over(Window.partitionBy("chip_id"))
    split = history.withColumn(
        "held_out", F.col("hour_start") > shift_timestamp(last_hour, -DAY)
    )
    cycles = fit_cycles(split.filter(~F.col("held_out"))).filter(F.col("hours") >= 24)
    error = _hourly_mean() - F.get("cycle", hour_of_day("hour_start"))
    tail_prob = (1 - coverage) / 2
    quantiles = (
        split.filter("held_out")
        .join(cycles.select("chip_id", "cycle"), "chip_id")
        .agg(F.percentile_approx(error, [tail_prob, 1 - tail_prob]))
        .first()[0]
    )
    lower, upper = quantiles or (0.0, 0.0)
    return min(lower, 0.0), max(upper, 0.0)
