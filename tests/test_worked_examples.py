"""Test report jobs on small boundary-case inputs against hand-calculated results.

Times are minutes after noon on Saturday, 29 March 2025. Each example is named after its key in
``JOBS`` and returns the input tables and the expected rows.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barolake.plans.catalog import JOBS
from tests.builders import (
    EPOCH,
    NAN,
    at,
    make_message,
    reading,
    make_kafka_record,
    make_bronze_row,
    write_snapshot,
)
from tests.compare import assert_same_rows, collect_tuples

MINUTE_US = 60_000_000
MIDNIGHT, DAY, PRESENT = 720, 1440, 2160
SATURDAY, SUNDAY = at(0).date(), at(DAY).date()
EXAMPLES = {}


def example(build):
    EXAMPLES[build.__name__] = build
    return build


def silver(*rows, **tables):
    return {"sensor_readings": rows} | tables


def make_reading_series(*temperatures, every=1, **columns):
    return [
        reading(n * every, celsius, **columns) for n, celsius in enumerate(temperatures)
    ]


def make_bronze_rows(*time_pairs):
    """Build the bronze input table from (event time, arrival time) pairs."""
    rows = [
        make_bronze_row(n, make_message(event_time), arrival)
        for n, (event_time, arrival) in enumerate(time_pairs)
    ]
    return {"bronze_messages": rows}


@example
def payload_schema_drift():
    payloads = [
        '{"timestamp": "1", "reading": {"pressure": NaN, "Pressure": null}}',
        "[1]",
    ]
    payloads += ['{"timestamp": 1, "timestamp": "2"}']
    return {
        "bronze_messages": [
            make_bronze_row(n, payload, n) for n, payload in enumerate(payloads)
        ]
    }, [
        ("envelope", "timestamp", "string", 2, at(0), True),
        ("envelope", "reading", "object", 1, at(0), True),
        ("reading", "pressure", "number", 1, at(0), True),
        ("reading", "Pressure", "null", 1, at(0), False),
    ]


@example
def offset_gaps():
    bronze = [make_bronze_row(offset, "") for offset in (1, 2, 2, 6, 8)] + [
        make_bronze_row(4, "", partition=1)
    ]
    topic = [make_kafka_record(offset, "") for offset in (2, 3, 5, 6)] + [
        make_kafka_record(7, "", partition=1)
    ]
    return {"bronze_messages": bronze, "topic_messages": topic}, [
        (0, 3, 5, 3, 2),
        (0, 7, 7, 1, 0),
    ]


@example
def topic_backlog():
    bronze = [
        make_bronze_row(5, ""),
        make_bronze_row(5, ""),
        make_bronze_row(1, "", partition=1),
    ]
    topic = [
        make_kafka_record(5, "", 0),
        make_kafka_record(6, "", 2),
        make_kafka_record(7, "", 1),
        make_kafka_record(0, "", 3, partition=2),
    ]
    return {"bronze_messages": bronze, "topic_messages": topic}, [
        (0, 5, 7, 2, at(1), 1),
        (1, 1, None, 0, None, 0),
        (2, None, 0, 1, at(3), 0),
    ]


@example
def ingest_latency():
    rows = [
        make_bronze_row(0, make_message(11), 10, ingress=11),
        make_bronze_row(1, make_message(7), 10, ingress=12),
    ]
    rows += [make_bronze_row(2, "", 59, ingress=64), make_bronze_row(3, "", 60)]
    return {"bronze_messages": rows}, [
        (at(0), 3, *[minutes * MINUTE_US for minutes in (-1, 3, 2, 5, 5)]),
        (at(60), 1, None, None, 0, 0, 0),
    ]


@example
def late_arrival_loss():
    tables = make_bronze_rows((105, 100), (106, 100), (0, 100), (100, 101), (45, 102))
    dropped_by_delay = {1: 2, 5: 1, 15: 1, 60: 0, 360: 0, 1440: 0}
    return tables, [
        (delay, 4, dropped, dropped) for delay, dropped in dropped_by_delay.items()
    ]


@example
def chip_clock_skew():
    return make_bronze_rows((0, 9), (1, 2), (1, 30), (3, 9), (4, 9)), [
        ("a", 4, -6 * MINUTE_US, 1)
    ]


@example
def partition_balance():
    balanced = [
        make_kafka_record(0, "ab", partition=partition) for partition in range(4)
    ]
    keys = [b"k", b"k", b"j", None]
    skewed = [
        make_kafka_record(n + 1, "abc", 60) | {"kafka_key": key}
        for n, key in enumerate(keys)
    ]
    expected = [(at(0), partition, 1, 2, 0, 1.0, None, None) for partition in range(4)]
    return {"topic_messages": balanced + skewed}, [
        *expected,
        (at(60), 0, 4, 12, 2, 4.0, "6B", 0.5),
    ]


@example
def redelivery_report():
    deliveries = [(0, 20.0, 0), (0, 20.0, 7), (1, 20.0, 1), (1, 21.0, 2), (2, 20.0, 2)]
    topic = [
        make_kafka_record(n, make_message(event_time, celsius), arrival)
        for n, (event_time, celsius, arrival) in enumerate(deliveries)
    ]
    return {"topic_messages": topic}, [("a", 5, 3, 2, 1, 7 * MINUTE_US)]


@example
def firmware_defect_rates():
    v2_payloads = [
        make_message(pressure=pressure, envelope={"firmware": "2"})
        for pressure in (1013, 1013, 1013, "1013")
    ]
    return {
        "topic_archive": [
            make_kafka_record(n, payload)
            for n, payload in enumerate([*v2_payloads, make_message()])
        ]
    }, [
        ("2", "usable", 3, 1, 0.75),
        ("2", "bad_pressure", 1, 1, 0.25),
        (None, "usable", 1, 1, 1.0),
    ]


@example
def carrier_outages():
    # In the second hour, chips on carrier "Down" deliver late, clocks on "Reset" revert to the
    # epoch, and one chip on "Fine" stops reporting.
    hours = (0, 60, 120, 180)
    deliveries = [
        ("Down", chip, hour, 120 if hour == 60 else hour)
        for chip in "abc"
        for hour in hours
    ]
    deliveries += [
        ("Reset", chip, EPOCH if hour else 0, hour) for chip in "def" for hour in hours
    ]
    deliveries += [("Fine", chip, hour, hour) for chip in "gh" for hour in hours]
    archive = [
        make_kafka_record(
            n, make_message(event_time, chip=chip, place={"org": org}), arrival
        )
        for n, (org, chip, event_time, arrival) in enumerate(
            [*deliveries, ("Fine", "i", 0, 0)]
        )
    ]
    return {"topic_archive": archive}, [
        ("Down", at(60), 3, 3, True),
        ("Fine", at(60), 3, 1, False),
    ]


@example
def reading_quality_report():
    return silver(
        reading(0, temperature=[20.0, 68.02], city=""),
        reading(0, temperature=[20.0, 68.03], altitude=None),
        reading(MIDNIGHT - 1, NAN, None),
        *[reading(None)] * 2,
    ), [("a", SATURDAY, 3, 1, 1, 1, 1, 2, 1), ("a", None, 2, 0, 0, 0, 0, 2, 0)]


@example
def reporting_gaps():
    rows = [*map(reading, (0, 60, 121, PRESENT + 1)), reading(PRESENT - 60, chip="b")]
    return silver(*rows), [
        ("a", at(60), at(121), 3660.0),
        ("a", at(121), None, 122_340.0),
    ]


@example
def stuck_sensor_runs():
    stuck_run = [
        *map(reading, (0, 1, 2, 3, 30)),
        reading(2, 19.0),
        reading(4, 0.0),
        reading(31, 21.0),
    ]
    too_few = [reading(minute, chip="b") for minute in (0, 1, 2, 2, 99)]
    too_short = [reading(minute, chip="c") for minute in (0, 1, 2, 3, 29)]
    return silver(*stuck_run, *too_few, *too_short), [
        ("a", at(0), at(30), 5, 20.0, 1013.0)
    ]


@example
def rolling_zscores():
    history = [
        row
        for chip in "ab"
        for row in make_reading_series(*[19.0, 21.0] * 5, chip=chip)
    ]
    candidates = reading(359, 24.0), reading(359, 23.0), reading(360, 30.0, chip="b")
    return silver(*history, *candidates), [("a", at(359), 24.0, 10, 20.0, 1.0, 4.0)]


@example
def drift_alarms():
    hourly_rows = make_reading_series(*[20.0] * 5, 26.0, 22.0, 26.0, 13.0, every=60)
    return silver(*hourly_rows), [
        ("a", at(360), "up", 22.0, 20.0, 6.0),
        ("a", at(480), "down", 13.0, 20.0, 6.0),
    ]


@example
def city_peer_deviation():
    peers = [
        reading(0, 20.0, pressure, chip, city="Ash")
        for chip, pressure in zip("abcd", (1008, 1010, 1012, 1015))
    ]
    too_few_peers = [
        reading(60, 20.0, pressure, chip, city="Ash")
        for chip, pressure in zip("ab", (1000, 1020))
    ]
    return silver(*peers, *too_few_peers), [
        ("d", None, None, "Ash", at(0), 4, 1015.0, 1011.0, 4.0)
    ]


@example
def peer_calibration():
    samples = [
        (0, "a", 1012),
        (0, "b", 1008),
        (60, "a", 1002),
        (60, "b", 1000),
        (120, "c", 990),
    ]
    rows = [
        reading(minute, 20.0, pressure, chip, city="Ash")
        for minute, chip, pressure in samples
    ]
    return silver(*rows), [("a", 2, 1.5), ("b", 2, -1.5)]


@example
def anomaly_episodes():
    return silver(*make_reading_series(20.0, 24.0, 20.0, 23.0, None, NAN, every=100)), [
        ("a", 1, at(100), at(200), 2, 20.0, 24.0),
        ("a", 2, at(400), at(500), 2, None, None),
    ]


@example
def spike_or_shift():
    return silver(
        *make_reading_series(20.0, 30.0, 23.0, 20.0, 25.0, 26.0, NAN, 40.0)
    ), [
        ("a", at(1), 30.0, 20.0, "spike"),
        ("a", at(2), 23.0, 30.0, "recovery"),
        ("a", at(4), 25.0, 20.0, "shift"),
        ("a", at(7), 40.0, 26.0, "open"),
    ]


@example
def top_anomalous_chips():
    tied_rows = [reading(0, 30.0, chip=chip) for chip in "Babcdefghi"]
    top_chip_rows = make_reading_series(23.0, 24.0, 24.0, 23.0, chip="z")
    expected_ties = [
        (SATURDAY, n + 2, chip, 1, 1, 1.0) for n, chip in enumerate("Babcdefgh")
    ]
    return silver(*tied_rows, *top_chip_rows, reading(DAY, chip="y")), [
        (SATURDAY, 1, "z", 4, 2, 0.5),
        *expected_ties,
    ]


@example
def city_wide_events():
    samples = [(0, chip) for chip in "aabcde"] + [(60, chip) for chip in "abcdef"]
    rows = [
        reading(minute, 30.0 if chip < "d" else 20.0, chip=chip, city="Ash")
        for minute, chip in samples
    ]
    return silver(*rows), [(None, None, "Ash", at(0), 5, 3)]


@example
def chip_limit_anomalies():
    entries = [(1, 1, 20.0), (2, 1, 25.0), (3, 3, None)]
    limits = [
        dict(limit_id=n, chip_id="a", valid_from=at(minute), temp_max=celsius)
        for n, minute, celsius in entries
    ]
    return silver(*make_reading_series(25.0, 25.0, 26.0, 25.0), chip_limits=limits), [
        ("a", at(0), 25.0, 1013.0, None),
        ("a", at(2), 26.0, 1013.0, 2),
        ("a", at(3), 25.0, 1013.0, 3),
    ]


@example
def limit_sweep():
    flagged_counts = {
        (jump, margin): (jump == 1) + (margin == 0)
        for jump in (1, 2, 3, 5)
        for margin in (0, 1, 2, 5)
    }
    tables = silver(*make_reading_series(20.0, 22.0), reading(0, 24.0, chip="b"))
    return tables, [
        (*limits, 3, count, count) for limits, count in flagged_counts.items()
    ]


@example
def rule_precision_recall():
    labels = [
        (0, False),
        (60, False),
        (61, True),
        (60, None),
        (120, False),
        (500, True),
    ]
    reviews = [
        dict(
            review_id=n,
            chip_id="a",
            hour_start=at(hour),
            is_fault=is_fault,
            reviewed_at=at(DAY),
        )
        for n, (hour, is_fault) in enumerate(labels)
    ]
    return silver(
        *make_reading_series(20.0, 30.0, 20.0, every=60), fault_reviews=reviews
    ), [
        ("temperature_jump", 1, 1, 0, 1, 0.5, 1.0),
        ("temperature_band", 1, 0, 0, 2, 1.0, 1.0),
        ("pressure_jump", 0, 0, 1, 2, None, 0.0),
        ("pressure_band", 0, 0, 1, 2, None, 0.0),
        ("any", 1, 1, 0, 1, 0.5, 1.0),
    ]


@example
def resample_interpolate():
    points = (
        reading(0, 19.0),
        reading(0, 21.0),
        reading(8, 24.0, 1021.0),
        reading(69, 30.0),
    )
    return silver(*points), [
        ("a", at(0), 20.0, 1013.0, False),
        ("a", at(5), 22.5, 1018.0, True),
    ]


@example
def time_weighted_daily():
    return silver(
        reading(0, 18.0), reading(MIDNIGHT - 30, 12.0), reading(MIDNIGHT + 20, 24.0)
    ), [
        ("a", SATURDAY, 5400.0, 1800.0, 0.0, 16.0),
        ("a", SUNDAY, 4800.0, 1200.0, 3600.0, 21.0),
    ]


@example
def pressure_tendency():
    samples = [(0, 1000), (0, 1001), (180, 1004), (240, 1006), (241, 1007)]
    return silver(
        *[reading(minute, pressure=pressure) for minute, pressure in samples]
    ), [
        ("a", at(0), 1001.0, None, None),
        ("a", at(180), 1004.0, at(0), 3.0),
        ("a", at(240), 1006.0, at(0), 5.0),
        ("a", at(241), 1007.0, None, None),
    ]


@example
def smoothed_temperature():
    return silver(
        reading(0, 16.0), reading(30, 22.0), reading(30, 26.0), reading(90, 28.0)
    ), [
        ("a", at(0), 16.0, 16.0),
        ("a", at(30), 24.0, 20.0),
        ("a", at(90), 28.0, 26.0),
    ]


@example
def chip_trends():
    trend_rows = [
        reading(PRESENT - days_ago * DAY, 25 - days_ago / 2) for days_ago in (30, 2)
    ]
    outside_window = reading(PRESENT, 90.0), reading(PRESENT - 30 * DAY - 1, 90.0)
    return silver(*trend_rows, *outside_window, *[reading(0, chip="b")] * 2), [
        ("a", 2, 0.5, 0.0, 25.0)
    ]


@example
def learned_chip_limits():
    train = make_reading_series(*[n / 2 for n in range(1, 102)]) + make_reading_series(
        *[30.0] * 99, chip="b"
    )
    test = [reading(MIDNIGHT, celsius) for celsius in (0.5, 1.0, 20.0, 50.0)]
    return silver(*train, *test), [
        ("a", 101, 4, 1.0, 50.0, 1013.0, 1013.0, 1, 3),
        ("b", 99, 0, 18.0, 23.0, 1005.0, 1018.0, 0, 0),
    ]


@example
def distribution_drift():
    sunday_rows = [reading(DAY, celsius) for celsius in (20.03, 20.04)]
    return silver(*make_reading_series(20.01, 20.02, 20.02, 20.04), *sunday_rows), [
        (None, SUNDAY, 2, 4, 0.75)
    ]


@example
def clean_window_averages():
    return silver(*make_reading_series(20.0, 30.0, 22.0, 22.0), reading(5, 40.0)), [
        (at(0), 4, 2, 21.0, 69.8, 100.0, 1013.0),
        (at(5), 1, 1, None, None, None, None),
    ]


@example
def local_hour_profile():
    # Daylight saving time starts in Berlin at 01:00 UTC that Sunday (02:00 local becomes 03:00).
    berlin = "Europe/Berlin"
    samples = [(MIDNIGHT + 59, berlin), (MIDNIGHT + 60, berlin), (0, berlin.lower())]
    rows = [reading(minute, timezone=zone) for minute, zone in samples]
    return silver(*rows), [(None, True, hour, 1, 20.0, 20.0, 20.0) for hour in (1, 3)]


@example
def location_history():
    samples = [(0, "1"), (1, "1"), (1, "2"), (2, None), (3, "1")]
    return silver(*[reading(minute, ip=ip) for minute, ip in samples]), [
        ("a", 1, "1", None, None, None, at(0), at(1)),
        ("a", 2, "2", None, None, None, at(1), at(3)),
        ("a", 3, "1", None, None, None, at(3), None),
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield futures for their results, by name."""

    def run_example(name, folder):
        return collect_tuples(
            JOBS[name](spark, write_snapshot(folder, **EXAMPLES[name]()[0]))
        )

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    names = [item.callspec.params["name"] for item in selected_items]
    with ThreadPoolExecutor(10) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_result(name, outcomes):
    assert_same_rows(outcomes[name].result(), EXAMPLES[name]()[1])
