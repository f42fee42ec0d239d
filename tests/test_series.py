"""Tests that sliced series match standard window functions and split hot keys into small slices."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barolake.operators.as_of import join_as_of
from barolake.operators.joins import join_skewed
from barolake.operators.quantiles import exact_median, exact_percentiles
from barolake.operators.series import (
    Series,
    keep_last_slices,
    running_max,
    running_sum,
    series_sum,
)
from barolake.operators.slices import plan_slice_boundaries
from barolake.schemas import DOUBLE, LONG, STRING, schema
from tests.builders import NAN, frame
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples

SERIES_SCHEMA = schema(key=STRING, time=LONG, value=DOUBLE)
KEY, ORDER = ["key"], ["time", "value"]
ROW_COUNT = 3000
SKEW_SCENARIOS = [
    "spread out",
    "stuck clock",
    "no id and no time",
    "one row repeated",
    "nothing but nulls",
]


def ordered_window():
    return Window.partitionBy(*KEY).orderBy(*ORDER)


def make_skewed_rows(scenario):
    """Generate rows for the given skew scenario, with half of them on a single hot key."""
    rng = random.Random(scenario)
    make_hot_row = {
        "spread out": lambda: ("busy", rng.randrange(10**6), rng.random()),
        "stuck clock": lambda: ("busy", 5, rng.random()),
        "no id and no time": lambda: (None, None, rng.random()),
        "one row repeated": lambda: (
            ("busy", 5, 1.0) if rng.random() < 0.9 else make_random_row("busy")
        ),
        "nothing but nulls": lambda: (
            (None, None, None) if rng.random() < 0.9 else make_random_row(None)
        ),
    }[scenario]

    def make_random_row(key):
        return (
            key,
            rng.choice([None, *range(9)]),
            rng.choice([None, NAN, 0.5, 1.0, 2.0]),
        )

    rows = [
        make_hot_row() if n % 2 else make_random_row(f"k{rng.randrange(200)}")
        for n in range(ROW_COUNT)
    ]
    return [dict(zip(SERIES_SCHEMA.names, row, strict=True)) for row in rows]


@pytest.fixture(params=SKEW_SCENARIOS)
def rows(request, awkward_spark):
    return frame(awkward_spark, make_skewed_rows(request.param), SERIES_SCHEMA)


def test_with_previous_matches_window_lag_and_bounds_group_size(rows):
    series = Series.of_rows(rows, KEY, ORDER)
    expected = rows.select(
        "*", F.lag("time").over(ordered_window()), F.lag("value").over(ordered_window())
    )
    assert_same_rows(series.with_previous(t="time", v="value").rows, expected)

    group_cols = [
        name for name in ("key", "_slice", "_lane") if name in series.frame.columns
    ]
    assert (
        series.frame.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 5
    )


def test_running_aggregates_match_window_functions(rows):
    points = Series.of_points(rows, KEY, ORDER, copies=F.count("*")).with_running(
        so_far=running_sum("copies"),
        highest=running_max("value"),
        total=series_sum("copies"),
    )
    expected = (rows.groupBy(*KEY, *ORDER).count()).select(
        "*",
        F.sum("count").over(ordered_window()),
        F.max("value").over(ordered_window()),
        F.sum("count").over(Window.partitionBy(*KEY)),
    )
    assert_same_rows(points.rows, expected)


def test_hot_row_rescan_pushes_down_key_filter(awkward_spark, tmp_path):
    frame(
        awkward_spark, make_skewed_rows("one row repeated"), SERIES_SCHEMA
    ).write.parquet(str(tmp_path / "rows"))
    series = Series.of_rows(
        awkward_spark.read.parquet(str(tmp_path / "rows")), KEY, ORDER
    )
    assert "EqualTo(key,busy)" in get_physical_plan(series.with_previous(t="time").rows)


def test_short_series_are_not_sliced(spark):
    assert (
        plan_slice_boundaries(
            frame(spark, make_skewed_rows("spread out"), SERIES_SCHEMA), KEY, ORDER
        )
        is None
    )


def test_with_previous_must_be_called_first(awkward_spark):
    series = Series.of_rows(
        frame(awkward_spark, make_skewed_rows("spread out"), SERIES_SCHEMA), KEY, ORDER
    )
    with pytest.raises(ValueError, match="first step"):
        series.with_running(n=running_sum(F.lit(1))).with_previous(before="n")


def test_keep_last_slices_prunes_long_series_but_retains_latest_rows(awkward_spark):
    input_rows = make_skewed_rows("spread out")
    retained = keep_last_slices(
        frame(awkward_spark, input_rows, SERIES_SCHEMA), KEY, ORDER, 100
    )
    times = sorted(
        time
        for (time,) in collect_tuples(retained.filter("key = 'busy'").select("time"))
    )
    assert (
        times[-100:]
        == sorted(row["time"] for row in input_rows if row["key"] == "busy")[-100:]
    )
    assert len(times) < ROW_COUNT / 6
    assert retained.filter("key <> 'busy'").count() == ROW_COUNT / 2


def test_exact_quantiles_for_hot_key(awkward_spark):
    input_rows = [
        row for row in make_skewed_rows("stuck clock") if row["key"] == "busy"
    ]
    values = sorted(row["value"] for row in input_rows)
    df = frame(awkward_spark, [*input_rows, {"key": "busy"}], SERIES_SCHEMA)
    percentiles = {"p1": ("value", 1), "p95": ("value", 95), "most": ("value", 100)}
    expected = ("busy", values[14], values[1424], values[-1], 1500)
    assert collect_tuples(exact_percentiles(df, KEY, percentiles)) == [expected]
    assert collect_tuples(exact_median(df, KEY, "value")) == [
        ("busy", statistics.median(values), 1500)
    ]


@pytest.mark.parametrize("block_size", [100, 4])
def test_as_of_join_matches_latest_entry_at_or_before_each_row(
    awkward_spark, block_size
):
    input_rows = make_skewed_rows("one row repeated") + [
        {"key": "busy", "time": time} for time in range(100)
    ]
    invalid_entries = [("busy", None, 9.0), (None, 0, 9.0)]
    entries = [("busy", 2, 0.2), ("busy", 5, 0.5), ("k1", 4, 0.4), *invalid_entries]
    entries += [("busy", time, float(time)) for time in range(7, 90, 2)] + [
        ("busy", 13, 99.0)
    ]

    def get_value_as_of(key, time):
        candidates = [
            e
            for e in entries
            if None not in (*e, time) and e[0] == key and e[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    right_df = frame(
        awkward_spark,
        [dict(zip(SERIES_SCHEMA.names, e, strict=True)) for e in entries],
        SERIES_SCHEMA,
    )
    left_df = frame(awkward_spark, input_rows, SERIES_SCHEMA).drop("value")
    expected = [
        (row["key"], row["time"], get_value_as_of(row["key"], row["time"]))
        for row in input_rows
    ]
    assert_same_rows(
        join_as_of(left_df, right_df, KEY, "time", "value", block_size), expected
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("key")
    df = session.range(60_000, numPartitions=6).select(key, F.rand(0).alias("value"))
    means = df.groupBy("key").agg(F.avg("value").alias("mean"))
    max_deviations = (
        join_skewed(df, means, KEY)
        .groupBy("key")
        .agg(F.max(F.col("value") - F.col("mean")))
    )
    assert len(max_deviations.collect()) == 1001
    assert "skew=true" in get_physical_plan(max_deviations)
