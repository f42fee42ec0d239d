"""Detect data drift that could invalidate the threshold bands and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import event_date
from barolake.functions.columns import explode_rows
from barolake.operators.readings import filter_plausible
from barolake.operators.series import Series, running_sum, series_sum
from barolake.sources.scratch import materialize


def compute_distribution_drift(readings: DataFrame) -> DataFrame:
    """Compute the exact day-over-day Kolmogorov-Smirnov distance of Celsius values per country.

    The distance is 0 for identical distributions and 1 if one lies entirely above the other.
    Readings are counted per distinct value, and high-cardinality days are summed in slices.
    """
    group_keys = ("country", "event_date")
    zero = F.lit(0)
    comparison_rows = explode_rows(
        {"event_date": "event_date", "own": "count", "previous": zero},
        {"event_date": F.date_add("event_date", 1), "own": zero, "previous": "count"},
    )
    counts = materialize(
        filter_plausible(readings).groupBy("country", event_date(), "temp_c").count()
    )
    aligned_counts = counts.select("country", "temp_c", comparison_rows)
    histogram = Series.of_points(
        aligned_counts,
        group_keys,
        ["temp_c"],
        own=F.sum("own"),
        previous=F.sum("previous"),
    )
    cumulative = histogram.with_running(
        own_so_far=running_sum("own"),
        previous_so_far=running_sum("previous"),
        readings=series_sum("own"),
        previous_readings=series_sum("previous"),
    )
    current_cdf = F.try_divide("own_so_far", "readings")
    cdf_diff = current_cdf - F.try_divide("previous_so_far", "previous_readings")
    return (
        cumulative.rows.groupBy(*group_keys, "readings", "previous_readings")
        .agg(F.max(F.abs(cdf_diff)).alias("ks_distance"))
        .filter(F.isnotnull("ks_distance"))
    )
