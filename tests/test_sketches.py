"""Tests that approximate reports match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from barolake.operators import sketches
from barolake.plans import sketches as jobs
from barolake.plans import sql
from tests.builders import at
from tests.compare import connect_duckdb, collect_tuples


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, num_key_cols):
    return {row[:num_key_cols]: row[num_key_cols:] for row in collect_tuples(table)}


def query_exact_results(data_dir, query, num_key_cols):
    return index_by_key(
        connect_duckdb(data_dir).sql(query).to_arrow_table(), num_key_cols
    )


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    query = " UNION ALL ".join(
        f"SELECT country, {sql.DATE}, '{measure}', list({column} ORDER BY {column}) FROM {sql.PLAUSIBLE} "
        "GROUP BY 1, 2"
        for measure, column in (("celsius", "temp_c"), ("pressure", "pressure"))
    )
    exact = query_exact_results(data_dir, query, 3)
    approx = index_by_key(jobs.approx_measure_percentiles(spark, data_dir), 3)
    assert approx.keys() == exact.keys()
    for key, (count, *percentiles) in approx.items():
        (values,), tolerance = exact[key], 0.01 * count + 1
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, value in zip(
            sketches.QUANTILES.values(), percentiles, strict=True
        ):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_active_chip_estimates_are_close_to_exact_distinct_counts(spark, data_dir):
    query = " UNION ALL ".join(
        f"""SELECT '{grain}', time_bucket(INTERVAL 1 {grain}, event_timestamp), count(*),
                count(DISTINCT nullif(chip_id, '')), count(DISTINCT nullif(ip, ''))
            FROM sensor_readings WHERE event_timestamp IS NOT NULL GROUP BY 2"""
        for grain in ("hour", "day")
    )
    exact = query_exact_results(data_dir, query, 2)
    approx = index_by_key(jobs.approx_active_chips(spark, data_dir), 2)
    assert approx.keys() == exact.keys()
    for key, (reading_count, *estimates) in approx.items():
        assert reading_count == exact[key][0]
        assert estimates == pytest.approx(exact[key][1:], rel=0.05, abs=2)


def test_approx_chatty_chips_returns_heavy_hitters(spark, data_dir):
    query = "SELECT chip_id, count(*) FROM sensor_readings WHERE chip_id NOT NULL GROUP BY 1"
    exact_counts = {
        chip: count
        for (chip,), (count,) in query_exact_results(data_dir, query, 1).items()
    }
    assert_heavy_hitters(
        collect_tuples(jobs.approx_chatty_chips(spark, data_dir)), exact_counts
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_id = F.col("id")
    chip = (
        F.when(row_id % 3 == 0, "flood")
        .when(row_id % 100 == 1, "under the line")
        .when(row_id % 60 == 2, "over the line")
        .otherwise(row_id.cast("string"))
    )
    readings = spark.range(300_000).select(
        chip.alias("chip_id"), chip.alias("ip"), F.lit(at(0)).alias("event_timestamp")
    )
    exact_counts = dict(collect_tuples(readings.groupBy("chip_id").count()))
    assert_heavy_hitters(
        collect_tuples(sketches.find_heavy_hitter_chips(readings)), exact_counts
    )
    active = sketches.estimate_active_chips(
        sketches.build_hourly_activity_sketches(readings)
    )
    assert [
        chips for (chips,) in collect_tuples(active.select("chips"))
    ] == pytest.approx([len(exact_counts)] * 2, rel=0.05)


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {row[0] for row in actual} >= {
        chip for chip, n in exact_counts.items() if n >= 0.01 * total
    }
    for chip, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[chip] >= 0.005 * total
        assert abs(estimate - exact_counts[chip]) <= 0.005 * total
