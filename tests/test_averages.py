"""Tests for window averages against hand-computed values."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barolake.operators.averages import compute_local_hour_profile, window_averages
from barolake.operators.totals import compute_sliding_totals
from barolake.sources.snapshot import SENSOR_READINGS
from tests.builders import EPOCH, NAN, at, frame, reading
from tests.compare import assert_same_rows, get_physical_plan


def test_windows_are_half_open_and_span_all_chips(spark):
    rows = [
        reading(0, 20.0, 1013.0, "a", altitude=100.0),
        reading(1, 22.0, 1012.0, None, altitude=105.0),
        reading(5, 25.0, 1011.0, "a", altitude=110.0),
        reading(10, 28.0, 1010.0, "b", altitude=115.0),
    ]
    assert_same_rows(
        window_averages(frame(spark, rows)),
        [
            (at(0), at(5), 2, 21.0, 69.8, 102.5, 1012.5),
            (at(5), at(10), 1, 25.0, 77.0, 110.0, 1011.0),
            (at(10), at(15), 1, 28.0, 82.4, 115.0, 1010.0),
        ],
    )


def test_averages_ignore_nulls_propagate_nan_and_drop_null_timestamps(spark):
    rows = [
        reading(0, None, NAN, altitude=None),
        reading(1, 20.0, altitude=None),
        reading(None),
    ]
    averages_df = window_averages(frame(spark, rows))
    assert_same_rows(averages_df, [(at(0), at(5), 2, 20.0, 68.0, None, NAN)])


def test_windows_align_to_epoch_in_any_timezone(awkward_spark):
    hour = timedelta(hours=1)
    averages_df = window_averages(
        frame(awkward_spark, [reading(EPOCH - hour / 60)]), hour, ["chip_id"]
    )
    assert_same_rows(
        averages_df.select(averages_df.columns[:3]), [("a", EPOCH - hour, EPOCH)]
    )


def test_averages_use_partial_aggregation_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(window_averages(SENSOR_READINGS.read(spark, small_dir)))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_avg")
    assert "chip_id" not in plan


def test_local_hours_handle_dst_transition(spark):
    # Berlin's DST transition (02:00 to 03:00) is 13 hours after the base test timestamp.
    cases = [
        (779, "Europe/Berlin"),
        (780, "Europe/Berlin"),
        (0, "europe/berlin"),
        (0, "+01:00"),
    ]
    readings_df = frame(
        spark, [reading(minute, timezone=zone) for minute, zone in cases]
    )
    profile_df = compute_local_hour_profile(readings_df).select(
        "is_weekend", "local_hour", "readings"
    )
    assert_same_rows(profile_df, [(True, 1, 1), (True, 3, 1)])


def test_window_duration_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple"):
        compute_sliding_totals(
            frame(spark, []), timedelta(10), timedelta(3), {"avg": F.col("pressure")}
        )
