"""Windowed means stored as sums and counts, so that they can be updated incrementally."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barolake.functions.clock import FIVE_MINUTES, to_duration_string, floor_time
from barolake.schemas import DOUBLE, LONG, schema


def totals_schema(mean_names: Sequence[str]) -> StructType:
    """Return the schema of the additive sum and count columns for the given means."""
    sum_fields = {f"{name}_sum": DOUBLE for name in mean_names}
    return schema(
        readings=LONG, **sum_fields, **{f"{name}_count": LONG for name in mean_names}
    )


def total_aggregates(measures: Mapping[str, Column]) -> list[Column]:
    """Build sum and count aggregates; ``measures`` maps each mean's name to its input column."""
    return [
        F.count("*").alias("readings"),
        *[F.sum(value).alias(f"{name}_sum") for name, value in measures.items()],
        *[F.count(value).alias(f"{name}_count") for name, value in measures.items()],
    ]


def compute_window_totals(
    readings: DataFrame,
    window_duration: timedelta,
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute totals per key and tumbling window, dropping rows with a null timestamp."""
    return (
        readings.filter(F.isnotnull("event_timestamp"))
        .groupBy(
            *keys, floor_time("event_timestamp", window_duration).alias("window_start")
        )
        .agg(*total_aggregates(measures))
    )


def compute_sliding_totals(
    readings: DataFrame,
    window_duration: timedelta,
    slide_duration: timedelta,
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute sliding-window totals, pre-aggregating per slide to avoid exploding every reading."""
    if window_duration % slide_duration:
        raise ValueError(
            "the width of a sliding window must be a multiple of its slide"
        )
    window = F.window(
        "window_start",
        to_duration_string(window_duration),
        to_duration_string(slide_duration),
    )
    return (
        compute_window_totals(readings, slide_duration, measures, keys)
        .groupBy(*keys, window)
        .agg(*combine_totals(list(measures)))
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )


def count_rows_per_window(**tables: DataFrame) -> DataFrame:
    """Count each named table's rows per five-minute window; null timestamps form one group."""
    window = floor_time("event_timestamp", FIVE_MINUTES).alias("window_start")
    labelled_dfs = [
        df.select(window, F.lit(name).alias("table")) for name, df in tables.items()
    ]
    counts = [F.count_if(F.col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, labelled_dfs).groupBy("window_start").agg(*counts)


def combine_totals(mean_names: Sequence[str]) -> list[Column]:
    """Build aggregates that merge several rows of totals into one."""
    return [F.sum(name).alias(name) for name in totals_schema(mean_names).names]


def means_from_totals(mean_names: Sequence[str]) -> list[Column]:
    """Derive means from sums and counts: null if there were no values, NaN if any value was NaN."""
    return [
        F.try_divide(f"{name}_sum", f"{name}_count").alias(name) for name in mean_names
    ]
