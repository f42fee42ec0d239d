"""Test that task count, rather than task size, scales with input size without changing results."""

import pytest
from pyspark.sql import functions as F

from barolake.operators import incidents, signals
from barolake.operators.series import Series
from barolake.operators.slices import MIN_SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from tests.builders import at, frame, reading
from tests.compare import assert_same_rows, stages_run, collect_tuples

SIZE, TASK_ROWS = 2400, 200


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "25")
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    return session


def make_skewed_readings(num_duplicates=0):
    """Build readings with a third from one chip, plus ``num_duplicates`` identical rows for it."""
    chips = [f"c{n % 200}" if n % 3 else "busy" for n in range(SIZE - num_duplicates)]
    rows = [
        reading(n, 15.0 + n % 11, 1000.0 + n % 7, chip) for n, chip in enumerate(chips)
    ]
    return rows + [reading(900, chip="busy")] * num_duplicates


@pytest.fixture(params=[0, 600], ids=["no flood", "flood"])
def assert_spread(request, spark, small_tasks):
    def check_task_scaling(operator):
        rows = make_skewed_readings(request.param)
        with stages_run(small_tasks) as stages:
            actual_rows = collect_tuples(operator(frame(small_tasks, rows)))
        assert max(stage.numCompleteTasks() for stage in stages) >= SIZE / TASK_ROWS
        assert actual_rows
        assert_same_rows(operator(frame(spark, rows)), actual_rows)

    return check_task_scaling


@pytest.mark.parametrize("flood", [0, 600])
@pytest.mark.parametrize("form", ["of_rows", "of_counted_rows", "of_points"])
def test_series_task_size_is_bounded_under_skew(small_tasks, form, flood):
    aggregates = {"copies": F.count("*")} if form == "of_points" else {}
    readings_df = frame(small_tasks, make_skewed_readings(flood)).repartition(6)
    series = getattr(Series, form)(
        readings_df, ["chip_id"], ["event_timestamp"], **aggregates
    )
    lagged_df = series.with_previous(before="event_timestamp").rows
    rows_by_task = lagged_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    assert (
        max(count for _, count in collect_tuples(rows_by_task.agg(F.count("before"))))
        < 3 * TASK_ROWS
    )


def test_smoothing_task_count_scales_with_rows(assert_spread):
    assert_spread(signals.smoothed_temperature)


def test_pressure_tendency_task_count_scales_with_rows(assert_spread):
    assert_spread(signals.pressure_tendency)


def test_resampling_task_count_scales_with_rows(assert_spread):
    assert_spread(signals.resample_interpolate)


def test_jump_classification_task_count_scales_with_rows(assert_spread):
    assert_spread(incidents.spike_or_shift)


def test_jump_pairing_task_count_scales_with_jumps(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    chips = [f"c{n}" for n in range(SIZE // 100)]
    minutes = range(100)
    celsius = [5.0 * (n // 3) + (10 if n % 3 == 1 else 0) for n in minutes]
    jump_types = [("shift", "spike", "recovery")[n % 3] for n in minutes[:-1]] + [
        "open"
    ]
    rows = [reading(n, celsius[n], chip=chip) for chip in chips for n in minutes]

    with stages_run(session) as stages:
        actual_rows = collect_tuples(incidents.spike_or_shift(frame(session, rows)))
    records_per_task = [
        stage.shuffleReadRecords() / stage.numCompleteTasks() for stage in stages
    ]
    assert max(records_per_task) < 2 * TASK_ROWS
    expected_jumps = [
        (at(n), celsius[n], celsius[n - 1], jump_types[n]) for n in minutes[1:]
    ]
    assert_same_rows(
        actual_rows, [(chip, *jump) for chip in chips for jump in expected_jumps]
    )


def test_time_weighting_task_count_scales_with_rows(assert_spread):
    assert_spread(signals.time_weighted_daily)
