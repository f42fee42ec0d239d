"""Summarise a chip's readings immediately before and after each out-of-range reading."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import period_index, shift_timestamp
from barolake.functions.columns import explode_rows
from barolake.functions.measures import (
    ROOM_CELSIUS,
    celsius,
    finite_or_null,
    is_plausible,
    is_in_sensor_range,
)
from barolake.operators.joins import join_skewed
from barolake.operators.readings import CHIP_KEY, filter_identified
from barolake.operators.series import Series, running_sum
from barolake.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, schema

_KEY_SCHEMA = schema(chip_id=STRING, event_timestamp=TIMESTAMP)
OBSERVATION_SCHEMA = schema(_KEY_SCHEMA, is_incident=BOOLEAN, temp_c=DOUBLE)
INCIDENT_SCHEMA = schema(
    _KEY_SCHEMA,
    rows_before=LONG,
    rows_after=LONG,
    avg_c_before=DOUBLE,
    avg_c_after=DOUBLE,
)

# Tie-break order for equal timestamps, which determines which window boundaries are inclusive.
_BEFORE_OPENS, _BEFORE_CLOSES, _CONTEXT, _AFTER_OPENS, _AFTER_CLOSES = range(5)


def select_observations(readings: DataFrame) -> DataFrame:
    """Select incidents (finite values outside the sensor range) and plausible context readings."""
    is_incident = F.coalesce(
        ~is_in_sensor_range(finite_or_null(celsius()), finite_or_null("pressure")),
        F.lit(False),
    )
    return (
        filter_identified(readings)
        .filter(is_incident | is_plausible())
        .select(
            *_KEY_SCHEMA.names,
            is_incident.alias("is_incident"),
            celsius().alias("temp_c")
        )
    )


def filter_near_incidents(observations: DataFrame, span: timedelta) -> DataFrame:
    """Keep incidents and their chips' context in the same or adjacent ``span``-long periods."""
    bucketed = observations.withColumn("period", period_index("event_timestamp", span))
    nearby_periods = F.explode(
        F.sequence(F.col("period") - 1, F.col("period") + 1)
    ).alias("period")
    target_periods = (
        bucketed.filter("is_incident").select("chip_id", nearby_periods).distinct()
    )
    return join_skewed(
        bucketed, target_periods, target_periods.columns, "left_semi"
    ).select(*OBSERVATION_SCHEMA.names)


def compute_incident_context(observations: DataFrame, span: timedelta) -> DataFrame:
    """Count and average context readings within ``span`` before and after each distinct incident.

    A range join would pair every incident of a high-volume chip with all its nearby readings.
    Instead, running sums are computed once and looked up at each incident's four window boundaries.
    """
    event_time = F.col("event_timestamp")
    boundaries = {
        _BEFORE_OPENS: shift_timestamp(event_time, -span),
        _BEFORE_CLOSES: event_time,
        _AFTER_OPENS: event_time,
        _AFTER_CLOSES: shift_timestamp(event_time, span),
    }
    boundary_rows = observations.filter("is_incident").select(
        "chip_id",
        event_time.alias("incident"),
        explode_rows(
            *[
                {"at": timestamp, "mark": F.lit(marker)}
                for marker, timestamp in boundaries.items()
            ]
        ),
    )
    context_rows = observations.filter(~F.col("is_incident")).select(
        "chip_id",
        event_time.alias("at"),
        F.lit(_CONTEXT).alias("mark"),
        (F.col("temp_c") - ROOM_CELSIUS).alias("offset"),
    )
    cumulative = Series.of_points(
        boundary_rows.unionByName(context_rows, allowMissingColumns=True),
        CHIP_KEY,
        ["at", "mark"],
        event_timestamp=F.max("incident"),
        own_rows=F.count("offset"),
        own_total=F.coalesce(F.sum("offset"), F.lit(0.0)),
    ).with_running(rows=running_sum("own_rows"), total=running_sum("own_total"))

    def sum_between(cumulative_col: str, start_marker: int, end_marker: int) -> Column:
        sign = F.when(F.col("mark") == end_marker, 1).when(
            F.col("mark") == start_marker, -1
        )
        return F.sum(sign * F.col(cumulative_col))

    def mean_between(start_marker: int, end_marker: int) -> Column:
        total = sum_between("total", start_marker, end_marker)
        row_count = sum_between("rows", start_marker, end_marker)
        return F.try_divide(total, row_count) + ROOM_CELSIUS

    return (
        cumulative.rows.filter(F.col("mark") != _CONTEXT)
        .groupBy(*_KEY_SCHEMA.names)
        .agg(
            sum_between("rows", _BEFORE_OPENS, _BEFORE_CLOSES).alias("rows_before"),
            sum_between("rows", _AFTER_OPENS, _AFTER_CLOSES).alias("rows_after"),
            mean_between(_BEFORE_OPENS, _BEFORE_CLOSES).alias("avg_c_before"),
            mean_between(_AFTER_OPENS, _AFTER_CLOSES).alias("avg_c_after"),
        )
    )
