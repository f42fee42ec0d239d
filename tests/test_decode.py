"""Tests for decoding Kafka records into typed readings. The malformed messages are synthetic."""

import json
import re
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from barolake import schemas
from barolake.operators.decode import decode, to_bronze, validate
from tests.builders import (
    EPOCH,
    NAN,
    at,
    make_bronze_df,
    frame,
    make_message,
    make_kafka_record,
)
from tests.compare import assert_same_rows, collect_dicts, get_physical_plan

PLACE = {name: f"some {name}" for name in schemas.PLACE_COLUMNS}
NULL_ROW = dict.fromkeys(schemas.SILVER.names) | {"temperature": [None, None]}
DEFAULT_ROW = NULL_ROW | {
    "event_timestamp": at(0),
    "chip_id": "a",
    "altitude": 100.0,
    "pressure": 1013.0,
    "temperature": [20.0, 68.0],
}


def make_message_with_timestamp(timestamp):
    return make_message(envelope={"timestamp": timestamp})


DECODE_CASES = {
    "whole message": (
        make_message(
            0,
            20.0,
            1013.25,
            "2050",
            {"timestamp": 10**18},
            {"lat": 1.5},
            altitude=100.5,
        ),
        DEFAULT_ROW
        | {
            "event_timestamp": datetime(2001, 9, 9, 1, 46, 40, tzinfo=UTC),
            "chip_id": "2050",
        }
        | {"altitude": 100.5, "pressure": 1013.25},
    ),
    "location without readme": (
        make_message(place=PLACE | {"readme": "a link"}),
        DEFAULT_ROW | PLACE,
    ),
    "nanoseconds are cut exactly": (
        make_message_with_timestamp("1700000000123456999"),
        DEFAULT_ROW
        | {"event_timestamp": datetime(2023, 11, 14, 22, 13, 20, 123456, tzinfo=UTC)},
    ),
    "time with a fraction": (
        make_message_with_timestamp("1700000000.5"),
        DEFAULT_ROW | {"event_timestamp": None},
    ),
    "time with an exponent": (
        make_message_with_timestamp(1.5e18),
        DEFAULT_ROW | {"event_timestamp": None},
    ),
    "time as a date": (
        make_message_with_timestamp("2025-03-31"),
        DEFAULT_ROW | {"event_timestamp": None},
    ),
    "time too large": (
        make_message_with_timestamp(2**63),
        DEFAULT_ROW | {"event_timestamp": None},
    ),
    "no temperatures": (
        make_message(temperature=[]),
        DEFAULT_ROW | {"temperature": [None, None]},
    ),
    "one temperature": (
        make_message(temperature=[20]),
        DEFAULT_ROW | {"temperature": [20.0, None]},
    ),
    "three temperatures": (make_message(temperature=[20, 68, 293]), DEFAULT_ROW),
    "bare temperature": (
        make_message(temperature=20.0),
        DEFAULT_ROW | {"temperature": [None, None]},
    ),
    "quoted pressure": (
        make_message(pressure="1013.0"),
        DEFAULT_ROW | {"pressure": None},
    ),
    "quoted NaN": (make_message(pressure="NaN"), DEFAULT_ROW | {"pressure": None}),
    "bare NaN": (make_message(pressure=NAN), DEFAULT_ROW | {"pressure": NAN}),
    "bare NaN beside a text of that name": (
        make_message(pressure=NAN, units={"pressure": "hPa"}),
        DEFAULT_ROW | {"pressure": NAN},
    ),
    "numbers and text in an object": (
        make_message(
            envelope={
                "reading": {"pressure": NAN, "altitude": "NaN", "temperature": [NAN]}
            }
        ),
        NULL_ROW
        | {"event_timestamp": at(0), "pressure": NAN, "temperature": [NAN, None]},
    ),
    "quoted infinities": (
        make_message(temperature=["Infinity", "Infinity"]),
        DEFAULT_ROW | {"temperature": [None, None]},
    ),
    "bare NaN temperature": (
        make_message(temperature=[NAN, 68]),
        DEFAULT_ROW | {"temperature": [NAN, 68.0]},
    ),
    "member after the envelope": (make_message() + ',"x":1', NULL_ROW),
    "two envelopes": (f"{make_message()},{make_message()}", NULL_ROW),
    "member after the reading": (
        make_message(envelope={"reading": '{"chip_id": "a"},"x":1'}),
        NULL_ROW | {"event_timestamp": at(0)},
    ),
    "numeric id": (make_message(chip=2050), DEFAULT_ROW | {"chip_id": "2050"}),
    "padded id": (make_message(chip=" Ä "), DEFAULT_ROW | {"chip_id": " Ä "}),
    "objects for text": (
        make_message(
            envelope={"reading": {"chip_id": "b", "location": {"city": "Ash"}}}
        ),
        NULL_ROW | {"event_timestamp": at(0), "chip_id": "b", "city": "Ash"},
    ),
    "line breaks": (
        json.dumps(json.loads(make_message()), indent=2) + "\n",
        DEFAULT_ROW,
    ),
    "key in the wrong case": (
        make_message().replace("chip_id", "Chip_Id"),
        DEFAULT_ROW | {"chip_id": None},
    ),
    "cut-off location": (
        make_message(location='{"city": "Ash", "ip": "19'),
        DEFAULT_ROW,
    ),
    "cut-off reading": (
        make_message(envelope={"reading": '{"chip_id": "a", "altitude": 1'}),
        NULL_ROW | {"event_timestamp": at(0)},
    ),
    "cut-off envelope": (make_message()[:-1], NULL_ROW),
    "text after the envelope": (make_message() + " and more", NULL_ROW),
    "list of envelopes": (f"[{make_message()}]", NULL_ROW),
    "empty": ("", NULL_ROW),
    "null": (None, NULL_ROW),
}


@pytest.fixture(scope="module")
def decoded(spark):
    bronze_df = make_bronze_df(
        spark, *(payload for payload, _ in DECODE_CASES.values())
    )
    decoded_df = (
        decode(bronze_df, keep=["kafka_offset"])
        .orderBy("kafka_offset")
        .drop("kafka_offset")
    )
    return dict(zip(DECODE_CASES, collect_dicts(decoded_df), strict=True))


@pytest.mark.parametrize("case", DECODE_CASES)
def test_message_is_decoded(case, decoded):
    assert_same_rows(
        [tuple(decoded[case].items())], [tuple(DECODE_CASES[case][1].items())]
    )


NULLABLE_FLOATS = st.floats(allow_infinity=False) | st.none()
MESSAGE_FIELDS_STRATEGY = st.tuples(
    st.integers(0, 2**63 - 1), st.text(), NULLABLE_FLOATS, NULLABLE_FLOATS, st.text()
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(sent=st.lists(MESSAGE_FIELDS_STRATEGY, min_size=20, max_size=40))
def test_arbitrary_values_round_trip_through_nested_json(spark, sent):
    payloads = [
        make_message(
            0,
            None,
            hpa,
            chip,
            {"timestamp": nanos},
            {"city": city},
            temperature=[celsius],
        )
        for nanos, chip, celsius, hpa, city in sent
    ]
    columns = "event_timestamp", "chip_id", "temperature[0]", "pressure", "city"
    expected = [
        (EPOCH + timedelta(microseconds=nanos // 1000), *rest) for nanos, *rest in sent
    ]
    assert_same_rows(
        decode(make_bronze_df(spark, *payloads)).selectExpr(*columns), expected
    )


def test_output_matches_silver_schema(spark):
    assert decode(make_bronze_df(spark)).schema.toNullable() == schemas.SILVER


@pytest.mark.parametrize(
    ("payload", "problem"),
    [
        (make_message_with_timestamp("abc"), "not an integer"),
        (make_message(temperature=[20]), "fewer than two"),
    ],
    ids=["time", "temperature"],
)
def test_strict_decoding_fails_on_a_malformed_message(spark, payload, problem):
    with pytest.raises(SparkRuntimeException, match=problem):
        decode(make_bronze_df(spark, make_message(), payload), strict=True).collect()


def test_strict_decoding_allows_unparseable_and_null_payloads(spark):
    assert (
        decode(make_bronze_df(spark, make_message(), "{", None), strict=True).count()
        == 3
    )


def test_validation_reports_first_matching_reason(spark):
    expected_reasons = {
        "  ": "empty",
        "\n": "bad_envelope",
        "null": "bad_envelope",
        "{}": "bad_reading",
        make_message(envelope={"reading": "[]", "timestamp": None}): "bad_reading",
        make_message(chip=None, envelope={"timestamp": None}): "bad_timestamp",
        make_message(chip="", temperature=[]): "no_chip",
        make_message(temperature=[20.0], pressure=None): "bad_temperature",
        make_message(pressure=NAN): "bad_pressure",
        make_message(celsius=-400.0, altitude=None, location="{"): None,
    }
    validated_df = validate(
        make_bronze_df(spark, *expected_reasons), keep=["payload"]
    ).select("payload", "reason")
    assert_same_rows(validated_df, list(expected_reasons.items()))


def test_quoted_infinities_and_trailing_members_are_rejected(spark):
    cases = "quoted infinities", "member after the envelope", "member after the reading"
    validated_df = validate(
        make_bronze_df(spark, *[DECODE_CASES[case][0] for case in cases]),
        ["kafka_offset"],
    )
    expected = list(enumerate(["bad_temperature", "bad_envelope", "bad_reading"]))
    assert_same_rows(validated_df.select("kafka_offset", "reason"), expected)


def test_bronze_stores_each_value_as_text(spark):
    texts = {b" caf\xc3\xa9 ": " café ", b"": "", None: None, b"a\xffb": "a�b"}
    records = [make_kafka_record(i, value, arrival=i) for i, value in enumerate(texts)]
    bronze_df = to_bronze(
        frame(spark, records, schemas.TOPIC), "configured", now=at(60)
    )
    assert bronze_df.columns == schemas.BRONZE.names
    assert_same_rows(
        bronze_df,
        [
            ("configured", 0, i, at(i), 0, t, at(i), at(60))
            for i, t in enumerate(texts.values())
        ],
    )


def test_ingress_timestamp_defaults_to_processing_time(spark):
    before = datetime.now(UTC)
    (row,) = collect_dicts(
        to_bronze(frame(spark, [make_kafka_record(0, "{}")], schemas.TOPIC), "t")
    )
    assert before <= row["ingress_timestamp"] <= datetime.now(UTC)


def test_each_json_level_is_parsed_once_even_with_filter(spark):
    readings_df = decode(make_bronze_df(spark, make_message())).filter(
        "chip_id = 'a' AND pressure > 0"
    )

    def count_json_parses(df):
        """Count ``from_json`` calls, excluding ELSE branches, which only non-finite values reach."""
        return re.sub("ELSE .*? END", "", get_physical_plan(df)).count("from_json")

    assert count_json_parses(readings_df) == 3
    assert count_json_parses(readings_df.select("temperature")) == 2
    assert "Exchange" not in get_physical_plan(readings_df)
