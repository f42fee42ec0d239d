"""Tests for the rule-based anomaly detector and its reading history."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barolake.functions.rules import Limits, anomaly_rules
from barolake.operators import detector
from barolake.operators.history import (
    IS_NEW,
    compute_next_history,
    filter_recent,
    union_with_history,
)
from barolake.sources.snapshot import SENSOR_READINGS
from tests.builders import NAN, at, frame, reading
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    collect_tuples,
)

# Each scenario lists one (Celsius, pressure, expected rules) tuple per minute for a single chip.
SCENARIOS = {
    "spike and recovery": [
        (20.0, 1013.0, ""),
        (20.5, 1013.0, ""),
        (25.0, 1013.0, "temperature_jump temperature_band"),
        (20.8, 1013.0, "temperature_jump"),
    ],
    "frost": [
        (20.0, 1013.0, ""),
        (-10.0, 1013.0, "temperature_jump temperature_band negative_value"),
    ],
    "impossible heat": [
        (20.0, 1013.0, ""),
        (150.0, 1013.0, "temperature_jump temperature_band impossible_value"),
    ],
    "dead sensor": [
        (20.0, 1013.0, ""),
        (
            0.0,
            0.0,
            "temperature_jump pressure_jump temperature_band pressure_band "
            "impossible_value zero_value",
        ),
    ],
    "normal drift": [
        (20.0, 1013.0, ""),
        (20.5, 1012.5, ""),
        (21.0, 1012.0, ""),
        (20.8, 1011.8, ""),
    ],
    "lower limits": [
        (18.0, 1005.0, ""),
        (17.99, 1004.99, "temperature_band pressure_band"),
    ],
    "upper limits": [
        (23.0, 1018.0, ""),
        (23.01, 1018.01, "temperature_band pressure_band"),
    ],
    "largest normal steps": [(19.0, 1000.0, "pressure_band"), (22.0, 1015.0, "")],
    "pressure jump alone": [
        (19.0, 1000.0, "pressure_band"),
        (19.0, 1015.5, "pressure_jump"),
    ],
    "possible extremes": [(100.0, 800.0, "temperature_band pressure_band")],
    "a gap hides the jump over it": [
        (18.0, 1013.0, ""),
        (None, 1013.0, "temperature_band zero_value"),
        (23.0, NAN, "pressure_band impossible_value zero_value"),
        (23.0, 1013.0, ""),
    ],
}


@pytest.fixture(scope="module")
def verdicts(spark):
    """Detect and explain anomalies for all scenarios at once, using one chip ID per scenario."""
    rows = [
        reading(minute, celsius, pressure, chip)
        for chip, steps in SCENARIOS.items()
        for minute, (celsius, pressure, _) in enumerate(steps)
    ]
    readings_df = frame(spark, reversed(rows))
    return collect_dicts(detector.detect_anomalies(readings_df)), collect_dicts(
        detector.explain_anomalies(readings_df)
    )


@pytest.mark.parametrize("chip", SCENARIOS)
def test_scenario_triggers_exactly_the_expected_rules(chip, verdicts):
    results, reasons = (
        [row for row in rows if row["chip_id"] == chip] for rows in verdicts
    )
    expected = {
        at(minute): step[2].split() for minute, step in enumerate(SCENARIOS[chip])
    }
    flags = {row["event_timestamp"]: row["is_anomaly"] for row in results}
    triggered_rules = {
        row["event_timestamp"]: [n for n in anomaly_rules() if row[n]]
        for row in reasons
    }
    assert flags == {time: bool(rules) for time, rules in expected.items()}
    assert triggered_rules == {time: rules for time, rules in expected.items() if rules}


def test_missing_values_become_zero_only_after_differencing(spark):
    rows = [
        reading(0, 18.0),
        reading(1, None),
        reading(2, 23.0, altitude=None),
        reading(3, 22.0),
    ]
    result_df = detector.detect_anomalies(
        frame(spark, rows).withColumn("own", F.lit(NAN))
    )
    assert_same_rows(
        result_df.select(
            "temp_c", "prev_temp_c", "temp_change_rate", "altitude", "is_anomaly", "own"
        ),
        [
            (18.0, 0.0, 0.0, 100.0, False, NAN),
            (0.0, 18.0, 0.0, 100.0, True, NAN),
            (23.0, 0.0, 0.0, 0.0, False, NAN),
            (22.0, 23.0, -1.0, 100.0, False, NAN),
        ],
    )


def test_previous_reading_sorts_null_first_nan_last_and_groups_null_ids(spark):
    values = [(5, NAN), (5, 21.0), (5, None), (None, 30.0), (6, 19.0)]
    readings_df = frame(
        spark, [reading(minute, celsius, chip=None) for minute, celsius in values]
    )
    assert_same_rows(
        detector.with_previous_reading(readings_df).select("prev_temp_c", "temp_c"),
        [(None, 30.0), (30.0, None), (None, 21.0), (21.0, NAN), (NAN, 19.0)],
    )


def test_limits_and_rules_can_be_overridden(spark):
    readings_df = frame(
        spark, [reading(0, 12.0), reading(1, 12.0, altitude=9000.0), reading(2, 9.5)]
    )
    rules = anomaly_rules(Limits(temp_min=10.0)) | {
        "airborne": F.col("altitude") > 5000
    }
    anomalies_df = detector.filter_anomalies(
        detector.detect_anomalies(readings_df, rules)
    )
    assert_same_rows(anomalies_df.select("event_timestamp"), [(at(1),), (at(2),)])


def test_max_gap_is_exclusive(spark):
    readings_df = frame(
        spark, [reading(0, 19.0), reading(360, 22.5), reading(719, 19.0)]
    )
    result_df = detector.detect_anomalies(readings_df, max_gap=timedelta(hours=6))
    assert collect_tuples(
        detector.filter_anomalies(result_df).select("event_timestamp")
    ) == [(at(719),)]


def test_history_sorts_before_identical_new_reading(spark):
    history_df = frame(spark, [reading(0, 19.0), reading(1, 22.5)])
    result_df = detector.detect_anomalies(
        union_with_history(frame(spark, [reading(1, 22.5)]), history_df)
    )
    assert collect_tuples(detector.count_anomalies(result_df)) == [("a", 3, 1, 1, 0)]
    assert collect_tuples(detector.count_anomalies(result_df.drop(IS_NEW))) == [
        ("a", 3, 1)
    ]


def test_next_history_is_bounded_by_age_and_row_count(spark):
    history = [reading(0), reading(1), reading(0, chip="silent"), reading(None)]
    batch = [reading(360)] + [reading(minute, chip="busy") for minute in range(5)]
    next_history_df = compute_next_history(
        union_with_history(frame(spark, batch), frame(spark, history)), rows=3
    )
    assert_same_rows(
        next_history_df.select("chip_id", "event_timestamp"),
        [
            ("a", at(1)),
            ("a", at(360)),
            ("silent", at(0)),
            *[("busy", at(m)) for m in (2, 3, 4)],
        ],
    )


def test_next_history_recovers_from_far_future_timestamp(spark):
    history_df = frame(spark, [reading(at(0) + timedelta(days=365))])
    next_history_df = compute_next_history(
        union_with_history(frame(spark, [reading(5)]), history_df)
    )
    assert collect_tuples(next_history_df.select("event_timestamp")) == [(at(5),)]


def test_filter_recent_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        filter_recent(frame(spark, []), at(0).replace(tzinfo=None))


def test_filter_recent_is_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(
        filter_recent(SENSOR_READINGS.read(spark, small_dir), at(0))
    )
    assert (
        "PushedFilters: [IsNotNull(event_timestamp), GreaterThan(event_timestamp"
        in plan
    )


def test_detector_shuffles_and_sorts_once_and_prunes_columns(spark, small_dir):
    result_df = detector.detect_anomalies(SENSOR_READINGS.read(spark, small_dir))
    plan = get_physical_plan(result_df.select("chip_id", "is_anomaly"))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "hostname" not in plan
