"""Approximate aggregations using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import DAY, event_date, event_hour, floor_time
from barolake.functions.columns import explode_rows
from barolake.operators.readings import filter_plausible

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_DISTINCT_COUNT_COLUMNS = {"chips": "chip_id", "addresses": "ip"}


def estimate_measure_percentiles(
    readings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate daily percentiles per country and measure, with rank error <= n / ``accuracy``."""
    measures = {"celsius": "temp_c", "pressure": "pressure"}
    percentiles = [
        F.percentile_approx(source, list(QUANTILES.values()), accuracy).alias(measure)
        for measure, source in measures.items()
    ]
    measure_rows = [
        {"measure": F.lit(measure), "readings": "readings"}
        | {name: F.col(measure)[i] for i, name in enumerate(QUANTILES)}
        for measure in measures
    ]
    return (
        filter_plausible(readings)
        .groupBy("country", event_date())
        .agg(F.count("*").alias("readings"), *percentiles)
        .select("country", "event_date", explode_rows(*measure_rows))
    )


def build_hourly_activity_sketches(
    readings: DataFrame, precision: int = 14
) -> DataFrame:
    """Build hourly HyperLogLog sketches of chip IDs and IP addresses.

    A sketch has 2 ** ``precision`` registers; the default is 8 KB with a standard error of 0.8%.
    """
    sketches = [
        F.hll_sketch_agg(F.nullif(source, F.lit("")), precision).alias(name)
        for name, source in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        readings.filter(F.isnotnull("event_timestamp"))
        .groupBy(event_hour())
        .agg(F.count("*").alias("readings"), *sketches)
    )


def estimate_active_chips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct chips and IP addresses per hour and day from the hourly sketches alone."""
    buckets = explode_rows(
        {"grain": F.lit("hour"), "bucket_start": "hour_start"},
        {"grain": F.lit("day"), "bucket_start": floor_time("hour_start", DAY)},
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        sketches.select(buckets, "readings", *_DISTINCT_COUNT_COLUMNS)
        .groupBy("grain", "bucket_start")
        .agg(F.sum("readings").alias("readings"), *estimates)
    )


def find_heavy_hitter_chips(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all chips with at least ``min_share`` of the rows, and none with under half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 n / m. It is sized to keep
    the error under 1/8 of ``min_share``, and the threshold is set to 3/4 of ``min_share``.
    """
    threshold = 0.75 * min_share
    num_counters = math.ceil(3.5 * 8 / min_share)
    k = F.lit(math.ceil(2 / min_share))
    top_k = F.call_function("approx_top_k", F.col("chip_id"), k, F.lit(num_counters))
    return (
        readings.filter(F.isnotnull("chip_id"))
        .agg(top_k.alias("top"), F.count("*").alias("total_readings"))
        .select(
            F.inline("top").alias("chip_id", "estimated_readings"), "total_readings"
        )
        .filter(F.col("estimated_readings") >= threshold * F.col("total_readings"))
    )
