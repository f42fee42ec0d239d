"""A small synthetic sensor fleet with frequent faults, edge cases and boundary values.

The corrupted messages are also synthetic. Values are multiples of 0.25 and most timestamps fall on
five-minute boundaries, so ties and values exactly at a threshold are common.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from functools import cache

from tests.builders import (
    EPOCH,
    NAN,
    make_message,
    to_epoch_nanos,
    reading,
    make_kafka_record,
    make_bronze_row,
)

SILVER_START = datetime(2025, 3, 26, tzinfo=UTC)
BRONZE_START = datetime(2025, 3, 31, tzinfo=UTC)
READING_INTERVAL = timedelta(minutes=5)
READINGS_PER_DAY = 288

CHIP_IDS = ("a", "A", " a", "b", "c", "d", "é", "😀", "～", "", None)
EDGE_CASE_CELSIUS = (
    None,
    NAN,
    math.inf,
    0.0,
    -10.0,
    -50.0,
    -50.25,
    100.0,
    150.0,
    18.0,
    23.0,
)
EDGE_CASE_PRESSURE = (
    None,
    NAN,
    0.0,
    -5.0,
    799.75,
    800.0,
    1200.0,
    1300.0,
    1005.0,
    1018.0,
)
ALTITUDES = (None, NAN, *[100.25] * 30)
EDGE_CASE_TIMESTAMPS = (
    None,
    EPOCH,
    EPOCH - 7 * READING_INTERVAL / 2,
    BRONZE_START + timedelta(days=365),
    BRONZE_START,
)
PLACES = (
    {
        "ip": "192.0.2.1",
        "country": "XA",
        "region": "North",
        "city": "Ash",
        "loc": "10.0,179.99",
    },
    {
        "ip": "192.0.2.2",
        "country": "XA",
        "region": "North",
        "city": "Ash",
        "loc": "10.1,-179.9",
    },
    {
        "ip": "192.0.2.3",
        "country": "XB",
        "region": None,
        "city": "Ash",
        "loc": "10,180",
    },
    {
        "ip": "",
        "country": None,
        "region": None,
        "city": 'Öl "by"\n',
        "loc": "10.0, 20.0",
    },
    {"ip": "192.0.2.4", "country": "XA", "region": "North", "city": "", "loc": "91,0"},
    {},
)
TIMEZONES = (
    "Europe/Berlin",
    "Asia/Kathmandu",
    "europe/berlin",
    "+01:00",
    "Nowhere/Land",
    "",
    None,
)


@cache
def tables():
    """Return the rows of all five tables, keyed by table name."""
    rng = random.Random(7)
    readings = _generate_readings(rng)
    messages = _generate_messages(rng, readings)
    bronze = [
        make_bronze_row(*row, ingress=row[2] + READING_INTERVAL)
        for row in messages[:330]
        if rng.random() > 0.1
    ]
    replayed = [
        row | {"ingress_timestamp": row["ingress_timestamp"] + READING_INTERVAL}
        for row in bronze[:9]
    ]
    return {
        "sensor_readings": readings,
        "bronze_messages": bronze + replayed + bronze[5:12],
        "topic_messages": [make_kafka_record(*row) for row in messages[270:]],
        "chip_limits": [_generate_limit(rng, limit_id) for limit_id in range(30)],
        "fault_reviews": [
            _generate_review(rng, review_id, readings) for review_id in range(200)
        ],
    }


def _generate_measurements(rng, base_temp):
    celsius = (
        rng.choice(EDGE_CASE_CELSIUS)
        if rng.random() < 0.1
        else base_temp + rng.randint(-7, 7) / 4
    )
    pressure = (
        rng.choice(EDGE_CASE_PRESSURE)
        if rng.random() < 0.07
        else rng.randint(4016, 4078) / 4
    )
    return celsius, pressure


def _generate_place(rng, default_place):
    place = rng.choice(PLACES) if rng.random() < 0.15 else default_place
    return place and place | {"timezone": rng.choice(TIMEZONES[:2] * 4 + TIMEZONES)}


def _generate_readings(rng):
    rows = []
    # Span the midnights that the jobs use as batch boundaries, expiry cutoffs and end times.
    for start_tick in (days * READINGS_PER_DAY - 40 for days in (2, 3, 4, 4.8)):
        for chip in (*CHIP_IDS, *["busy"] * 5):
            tick = int(start_tick)
            base_temp = rng.choice((20, 20, 22, 25))
            default_place = rng.choice(PLACES[:3])
            for _ in range(22):
                tick += rng.choice((0, 1, 1, 1, 1, 2, 3, 3, 12, 13))
                event_time = (
                    SILVER_START
                    + tick * READING_INTERVAL
                    + rng.choice((0, 0, 0, 1)) * timedelta.resolution
                )
                event_time = (
                    rng.choice(EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.03
                    else event_time
                )
                extra_fields = {"altitude": rng.choice(ALTITUDES)} | _generate_place(
                    rng, default_place
                )
                rows.append(
                    reading(
                        event_time,
                        *_generate_measurements(rng, base_temp),
                        chip,
                        **extra_fields,
                    )
                )

    stuck_rows = [
        reading(SILVER_START + n * READING_INTERVAL, 21.5, chip="stuck", **PLACES[0])
        for n in range(7)
    ]
    six_hourly_rows = [
        reading(SILVER_START + n * 72 * READING_INTERVAL, 19 + n % 2 * 3.5, chip="slow")
        for n in range(20)
    ]
    duplicate_rows = [
        reading(SILVER_START + 600 * READING_INTERVAL, 19.0, chip="busy")
    ] * 200
    duplicate_rows += [reading(None, None, None, None, altitude=None)] * 200
    short_array_rows = [
        reading(SILVER_START, chip="b", temperature=values) for values in ([], [20.0])
    ]
    rows += (
        stuck_rows
        + six_hourly_rows
        + duplicate_rows
        + short_array_rows
        + rng.sample(rows, 60)
    )
    rng.shuffle(rows)
    return rows


def _generate_malformed_message(rng, event_time):
    valid_message = make_message(event_time)
    return rng.choice(
        (
            None,
            "",
            "  ",
            "not json",
            "[1, 2]",
            "{}",
            valid_message[:-1],
            valid_message[:40],
            make_message(event_time, envelope={"reading": '{"chip_id": "a", "pres'}),
            make_message(event_time, envelope={"reading": None}),
            make_message(
                event_time,
                envelope={"reading": {"chip_id": 7, "temperature": [20, 68, 293]}},
            ),
            make_message(
                event_time,
                envelope={
                    "timestamp": str(to_epoch_nanos(event_time)),
                    "firmware": 3.1,
                },
            ),
            make_message(event_time, envelope={"timestamp": 1.5e18}),
            make_message(event_time, envelope={"timestamp": 2**63}),
            make_message(event_time, envelope={"timestamp": "2025-03-31"}),
            make_message(event_time, pressure="1013.0"),
            make_message(event_time, temperature=20.5),
            make_message(event_time, temperature=[20.5]),
            make_message(event_time, location='{"city": "As'),
            make_message(event_time, location={"city": "Ash", "ip": 5}),
            json.dumps({"Timestamp": to_epoch_nanos(event_time), "Reading": "{}"}),
        )
    )


def _generate_messages(rng, readings):
    """Generate (offset, payload, arrival time, partition) tuples in arrival order."""
    rows, offsets = [], {0: 0, 1: 50, 2: 999_950}
    timestamped_rows = [
        row
        for row in readings
        if row["event_timestamp"] and row["event_timestamp"] >= EPOCH
    ]
    for index in range(600):
        arrival = BRONZE_START + index // 3 * READING_INTERVAL
        event_time = (
            arrival
            - rng.choice((0, 0, 0, 0, 1, 2, 3, 12, 13, 80, -1, -2, -12, -13))
            * READING_INTERVAL
        )
        chip = rng.choice((*CHIP_IDS, *["busy"] * 5))
        if rng.random() < 0.15:
            existing = rng.choice(timestamped_rows)
            event_time = (
                existing["event_timestamp"] + rng.choice((0, 1)) * READING_INTERVAL
            )
            chip = existing["chip_id"]
        envelope = rng.choice(({}, {}, {"firmware": "3.2"}, {"firmware": "3.3"}))
        payload = make_message(
            event_time,
            *_generate_measurements(rng, 20.5),
            chip,
            envelope,
            _generate_place(rng, PLACES[0]),
        )
        if rng.random() < 0.2:
            payload = _generate_malformed_message(rng, event_time)
        elif rows and rng.random() < 0.06:
            payload = rng.choice(rows)[1]
        partition = rng.choice((0, 0, 1, 2))
        offsets[partition] += rng.choice((*[1] * 30, 200))
        rows.append((offsets[partition], payload, arrival, partition))
    return rows


def _generate_limit(rng, limit_id):
    return {
        "limit_id": limit_id,
        "chip_id": rng.choice(("a", "b", "busy", "busy", "unknown")),
        "valid_from": SILVER_START
        + rng.choice((0, 2, 2, 3, 4, 9)) * READINGS_PER_DAY * READING_INTERVAL,
        "temp_min": rng.choice((None, 15.0, -20.0, 26.0)),
        "temp_max": rng.choice((None, 25.0, 200.0)),
        "pressure_min": rng.choice((None, 700.0)),
        "pressure_max": rng.choice((None, 1015.0)),
        "temp_jump": rng.choice((None, 1.0)),
        "pressure_jump": rng.choice((None, 500.0)),
    }


def _generate_review(rng, review_id, readings):
    reviewed_reading = rng.choice(readings)
    return {
        "review_id": review_id,
        "chip_id": reviewed_reading["chip_id"] or "unknown",
        "hour_start": reviewed_reading["event_timestamp"] or SILVER_START,
        "is_fault": rng.choice((True, False, False, None)),
        "reviewed_at": BRONZE_START + rng.randint(0, 1) * READING_INTERVAL,
    }
