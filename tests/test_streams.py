"""Test that each stream produces correct results across batch boundaries and crashes.

The ``odd_fleet`` dataset is split into at least three batches. After the second, its checkpoint
commit is deleted to simulate a crash between write and commit, forcing the stream to replay it.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

import pytest

from barolake import schemas
from barolake.operators.decode import decode
from barolake.operators.readings import flatten_temperature
from barolake.plans.catalog import get_job_sql
from barolake.plans.defaults import BATCH_CUTS
from barolake.sources.tables import Lake
from barolake.sources.topics import FolderTopic
from barolake.streaming import alerts, anomalies, chips, incidents, layers, windows
from barolake.streaming.sinks import AVAILABLE_NOW
from barolake.streaming.supervision import finish
from tests import odd_fleet
from tests.builders import FileStreamSource, delete_last_commit, make_bronze_row
from tests.compare import assert_matches_sql, connect_duckdb


def silver():
    return odd_fleet.tables()["sensor_readings"], schemas.SILVER


def bronze():
    return odd_fleet.tables()["bronze_messages"], schemas.BRONZE


def topic():
    def to_bronze_row(row):
        payload = None if row["kafka_value"] is None else row["kafka_value"].decode()
        return make_bronze_row(
            row["kafka_offset"], payload, row["kafka_timestamp"], row["kafka_partition"]
        )

    return (
        list(map(to_bronze_row, odd_fleet.tables()["topic_messages"])),
        schemas.BRONZE,
    )


def in_any_order(number, _):
    return number % 3


def by_day(_, row):
    return (
        sum(row["event_timestamp"] >= cutoff for cutoff in BATCH_CUTS)
        if row["event_timestamp"]
        else 0
    )


def in_time_order(_, row):
    cutoffs = [BATCH_CUTS[1] + timedelta(minutes=minutes) for minutes in (-70, -45)]
    return (
        sum(row["event_timestamp"] >= cutoff for cutoff in cutoffs)
        if row["event_timestamp"]
        else 0
    )


def as_arrived(_, row):
    return row["kafka_timestamp"].hour // 4


def alerts_topic(lake):
    return FolderTopic("alerts", (lake.folder / "outbox").uri)


def publish_alerts(readings, lake, trigger):
    return alerts.start_alert_messages(readings, alerts_topic(lake), lake, trigger)


def judge_on_arrival(messages, lake, trigger):
    readings = decode(messages, keep=["kafka_timestamp"])
    return anomalies.start_anomalies_in_arrival_order(readings, lake, trigger)


@dataclass(frozen=True)
class StreamCase:
    source: Callable
    batch_of: Callable
    start: Callable
    read: Callable


def make_table_reader(get_table):
    return lambda lake: get_table(lake).read()


def flagged(lake):
    return lake.anomalies.read()


CASES = {
    "stream_silver": StreamCase(
        bronze,
        in_any_order,
        layers.start_silver,
        lambda lake: flatten_temperature(lake.silver.read()),
    ),
    "stream_averages": StreamCase(
        silver, in_any_order, layers.start_gold, lambda lake: lake.gold.read()
    ),
    "batch_audit": StreamCase(
        silver, by_day, layers.start_audit, make_table_reader(layers.audit_table)
    ),
    "stream_anomalies": StreamCase(silver, by_day, anomalies.start_anomalies, flagged),
    "stream_anomalies_lookback": StreamCase(
        silver, in_time_order, anomalies.start_anomalies_with_lookback, flagged
    ),
    "stream_anomalies_late_arrivals": StreamCase(
        topic, as_arrived, judge_on_arrival, flagged
    ),
    "stream_anomaly_context": StreamCase(
        silver,
        in_any_order,
        incidents.start_incident_context,
        make_table_reader(incidents.incident_table),
    ),
    "stream_sustained_alerts": StreamCase(
        silver,
        in_time_order,
        alerts.start_sustained_alerts,
        make_table_reader(alerts.sustained_alerts_table),
    ),
    "stream_silent_chips": StreamCase(
        topic,
        as_arrived,
        alerts.start_silence_alerts,
        make_table_reader(alerts.silence_alerts_table),
    ),
    "stream_alert_messages": StreamCase(
        silver,
        in_any_order,
        publish_alerts,
        lambda lake: alerts.from_alert_messages(
            alerts_topic(lake).read_published(lake.spark)
        ),
    ),
    "stream_dedup_readings": StreamCase(
        topic,
        in_any_order,
        chips.start_deduplication,
        make_table_reader(chips.distinct_readings_table),
    ),
    "stream_latest_state": StreamCase(
        topic, in_any_order, chips.start_latest_state, chips.read_latest_state
    ),
    "stream_chip_sessions": StreamCase(
        silver,
        in_any_order,
        chips.start_sessions,
        make_table_reader(chips.sessions_table),
    ),
    "stream_ontime_averages": StreamCase(
        topic,
        in_any_order,
        windows.start_ontime_averages,
        make_table_reader(windows.ontime_means),
    ),
    "stream_sliding_averages": StreamCase(
        silver,
        in_any_order,
        windows.start_sliding_averages,
        windows.read_sliding_averages,
    ),
}


def run_with_a_crash(spark, folder, case):
    rows, schema = case.source()
    batches = {}
    for number, row in enumerate(rows):
        batches.setdefault(case.batch_of(number, row), []).append(row)
    assert len(batches) >= 3

    source = FileStreamSource(spark, folder, schema)
    lake = Lake(spark, str(folder / "lake"))
    for batch_index, batch_key in enumerate(sorted(batches)):
        if batch_index == 2:
            delete_last_commit(lake)
            finish(case.start(source.stream(), lake, AVAILABLE_NOW))
        source.add(batches[batch_key])
        finish(case.start(source.stream(), lake, AVAILABLE_NOW))
    return case.read(lake).toArrow()


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected streams concurrently and yield futures for their final tables, by name."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(10) as pool:
        yield {
            name: pool.submit(
                run_with_a_crash, spark, tmp_path_factory.mktemp(name), CASES[name]
            )
            for name in (item.callspec.params["name"] for item in selected_items)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_stream_survives_restarts_and_a_retried_batch(name, outcomes, odd_dir):
    connection = connect_duckdb(odd_dir)
    table = outcomes[name].result().select(connection.sql(get_job_sql(name)).columns)
    assert table.num_rows
    assert_matches_sql(table, connection, get_job_sql(name))
