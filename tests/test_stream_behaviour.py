"""Tests for the behaviour of individual streams across micro-batches."""

import pytest

from barolake import schemas
from barolake.operators.history import compute_next_history
from barolake.operators.slices import MIN_SLICE_ROWS_SETTING, TASK_ROWS_SETTING
from barolake.sources.tables import Lake
from barolake.sources.topics import FolderTopic
from barolake.streaming import (
    alerts,
    anomalies,
    chips,
    forecasts,
    incidents,
    layers,
    windows,
)
from barolake.streaming.sinks import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    SMALL_STATE_PARTITIONS,
    every,
)
from barolake.streaming.supervision import finish, supervised, wait_until_idle
from tests.builders import (
    FileStreamSource,
    at,
    frame,
    make_message,
    reading,
    make_bronze_row,
)
from tests.compare import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    collect_tuples,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Add a batch to a stream's input, run the stream on it and return the finished query."""
    sources = {}

    def run_batch(start, rows, schema=schemas.SILVER):
        if not sources:
            sources["only"] = FileStreamSource(spark, tmp_path, schema)
        sources["only"].add(rows)
        query = start(sources["only"].stream(), lake, AVAILABLE_NOW)
        finish(query)
        return query

    return run_batch


@pytest.mark.parametrize(
    "start",
    [
        layers.start_gold,
        layers.start_audit,
        anomalies.start_anomalies,
        chips.start_sessions,
    ],
)
def test_rejects_non_streaming_dataframe(spark, lake, start):
    with pytest.raises(ValueError, match="streaming DataFrame"):
        start(frame(spark, [reading()]), lake)


def test_default_triggers():
    assert DEFAULT_TRIGGER == {"processingTime": "5000 milliseconds"}
    assert anomalies.ANOMALY_TRIGGER == {"processingTime": "10000 milliseconds"}


def test_cross_batch_jump_writes_no_anomalies_without_lookback(lake, deliver):
    deliver(anomalies.start_anomalies, [reading(0, 19.0)])
    deliver(anomalies.start_anomalies, [reading(1, 22.5)])
    assert not lake.anomalies.folder.exists()


def test_lookback_detects_jump_across_empty_batch(lake, deliver):
    for rows in ([reading(0, 19.0)], [], [reading(1, 22.5, city="Ash")]):
        deliver(anomalies.start_anomalies_with_lookback, rows)
    anomalies_df = lake.anomalies.read().select(
        "event_timestamp", "prev_temp_c", "city", "is_anomaly"
    )
    assert collect_tuples(anomalies_df) == [(at(1), 19.0, "Ash", True)]


def test_silent_chip_history_is_split_with_broadcast_join(spark):
    columns = "timestamp_seconds(id) AS event_timestamp", "string(id % 3) AS chip_id"
    batch_df = spark.range(2_000_000).selectExpr(*columns)
    history_df = frame(spark, [reading(chip="1"), reading(chip="silent")])
    with anomalies._split_history(batch_df, history_df, history_rows=1000) as split:
        assert "BroadcastHashJoin" in get_physical_plan(split.silent)
        assert collect_tuples(split.silent.select("chip_id")) == [("silent",)]
        assert not split.all_short


@pytest.mark.parametrize("busy_rows", [0, 400])
def test_large_batch_is_split_into_small_tasks_without_changing_history(
    spark, busy_rows
):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "12")
    session.conf.set(TASK_ROWS_SETTING, "100")
    rows = [reading(n // 100, chip=f"c{n % 100}") for n in range(1000)]
    batch_df = frame(session, rows + [reading(n, chip=None) for n in range(busy_rows)])
    history_df = frame(session, [reading(-1, chip="c1"), reading(-1, chip=None)])
    with anomalies._split_history(batch_df, history_df, history_rows=20) as split:
        assert split.all_short == (not busy_rows)
        rows_by_task = split.shortened.selectExpr(
            "spark_partition_id() AS task"
        ).groupBy("task")
        assert max(count for _, count in collect_tuples(rows_by_task.count())) < 250
        next_history_df = compute_next_history(split.shortened, rows=20, all_short=True)
        assert_same_rows(next_history_df, compute_next_history(split.rows, rows=20))


def test_sustained_alert_fires_once_in_batch_that_reaches_threshold(lake, deliver):
    table = alerts.sustained_alerts_table(lake)
    counts = []
    for minutes in ((0, 10), (29,), (30, 40), (100,)):
        deliver(
            alerts.start_sustained_alerts, [reading(minute, 30.0) for minute in minutes]
        )
        counts.append(table.read().count())
    assert counts == [0, 0, 1, 1]
    assert collect_tuples(table.read()) == [("a", at(0), at(30), 4)]


def test_late_reading_merges_two_sessions(lake, deliver):
    deliver(chips.start_sessions, [reading(0), reading(120)])
    assert chips.sessions_table(lake).read().count() == 2
    deliver(chips.start_sessions, [reading(60)])
    sessions_df = (
        chips.sessions_table(lake).read().select("started_at", "ended_at", "readings")
    )
    assert collect_tuples(sessions_df) == [(at(0), at(120), 3)]


def test_late_reading_extends_start_of_multi_day_session(lake, deliver):
    deliver(
        chips.start_sessions,
        [reading(minute) for minute in range(0, 5 * MINUTES_PER_DAY + 1, 60)],
    )
    deliver(chips.start_sessions, [reading(-60)])
    sessions_df = (
        chips.sessions_table(lake).read().select("started_at", "ended_at", "readings")
    )
    assert collect_tuples(sessions_df) == [(at(-60), at(5 * MINUTES_PER_DAY), 122)]


def test_future_dated_reading_does_not_suppress_alert(lake, deliver):
    minutes_per_year = 365 * MINUTES_PER_DAY
    for minutes in ((0, 10, minutes_per_year), (minutes_per_year + 5,), (20, 30, 40)):
        deliver(
            alerts.start_sustained_alerts, [reading(minute, 30.0) for minute in minutes]
        )
    assert collect_tuples(alerts.sustained_alerts_table(lake).read()) == [
        ("a", at(0), at(30), 4)
    ]


def test_ontime_averages_are_stateless_and_include_lagging_partition(lake, deliver):
    for partition, minute in ((0, 300), (0, 305), (1, 0)):
        batch = [
            make_bronze_row(
                minute, make_message(minute), arrival=minute, partition=partition
            )
        ]
        query = deliver(windows.start_ontime_averages, batch, schemas.BRONZE)
    counts_df = windows.ontime_means(lake).read().select("window_start", "readings")
    assert_same_rows(counts_df, [(at(0), 1), (at(300), 1), (at(305), 1)])
    assert query.lastProgress["stateOperators"] == []


@pytest.mark.parametrize(
    ("start", "schema"),
    [
        (chips.start_sessions, schemas.SILVER),
        (windows.start_sliding_averages, schemas.SILVER),
        (incidents.start_incident_context, schemas.SILVER),
        (chips.start_deduplication, schemas.BRONZE),
        (chips.start_latest_state, schemas.BRONZE),
    ],
)
def test_batch_does_not_read_or_rewrite_unrelated_files(lake, deliver, start, schema):
    def make_batch(minute):
        if schema is schemas.BRONZE:
            return [make_bronze_row(minute, make_message(minute), arrival=minute)]
        return [reading(minute), reading(minute + 1, 500.0)]

    deliver(start, make_batch(0), schema)
    existing_files = list_data_files(lake.folder)
    for path in existing_files:
        path.write_text("made-up damage, which fails any scan")
    deliver(
        start,
        make_batch(3 * MINUTES_PER_DAY) + make_batch(-3 * MINUTES_PER_DAY),
        schema,
    )
    assert existing_files and set(existing_files) < set(list_data_files(lake.folder))


def test_latest_state_survives_slot_reuse(lake, deliver, monkeypatch):
    monkeypatch.setattr(chips, "STATE_SLOTS", 2)
    for minute, chip in enumerate("abca"):
        batch = [make_bronze_row(minute, make_message(minute, chip=chip))]
        deliver(chips.start_latest_state, batch, schemas.BRONZE)
    states_df = chips.read_latest_state(lake).select(
        "chip_id", "event_timestamp", "messages"
    )
    assert_same_rows(states_df, [("a", at(3), 2), ("b", at(1), 1), ("c", at(2), 1)])


def test_running_scoring_stream_loads_new_champion_model(
    spark, lake, deliver, tmp_path_factory
):
    live_source = FileStreamSource(
        spark, tmp_path_factory.mktemp("live"), schemas.BRONZE
    )
    with supervised() as streams:
        live_source.add([make_bronze_row(0, make_message(0))])
        streams.append(forecasts.start_scoring(live_source.stream(), lake, every(0.1)))
        wait_until_idle(streams)
        for day in (0, 1):
            deliver(
                forecasts.start_model_refresh, [reading(day * MINUTES_PER_DAY, 21.0)]
            )
        live_source.add([make_bronze_row(1, make_message(0))])
        wait_until_idle(streams)
    scores_df = forecasts.scored_table(lake).read().select("kafka_offset", "expected_c")
    assert_same_rows(scores_df, [(0, None), (1, 21.0)])


def test_out_of_tolerance_messages_are_quarantined_with_full_payload(lake, deliver):
    rejected_payloads = [make_message(-61), make_message(61), "{}"]
    batch = [
        make_bronze_row(n, payload)
        for n, payload in enumerate(
            [make_message(-60), make_message(60), *rejected_payloads]
        )
    ]
    deliver(windows.start_untimely_messages, batch, schemas.BRONZE)
    quarantined_df = windows.out_of_tolerance_table(lake).read().select("payload")
    assert_same_rows(quarantined_df, [(payload,) for payload in rejected_payloads])


def test_alert_messages_are_strict_json_keyed_by_chip_id(spark, lake, deliver):
    outbox = FolderTopic("alerts", (lake.folder / "outbox").uri)

    def publish_alerts(readings, lake, trigger):
        return alerts.start_alert_messages(readings, outbox, lake, trigger)

    deliver(
        publish_alerts, [reading(0), reading(0, float("inf"), chip="é", city='"Ash"')]
    )
    expected_payload = (
        '{"chip_id":"é","event_timestamp":"2025-03-29T12:00:00.000000Z",'
        '"temp_c":null,"pressure":1013.0,"city":"\\"Ash\\""}'
    )
    assert collect_tuples(outbox.read_published(spark)) == [
        ("é".encode(), expected_payload.encode())
    ]


def test_gold_limits_state_partitions_despite_high_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    source = FileStreamSource(session, tmp_path)
    lake = Lake(session, str(tmp_path / "lake"))
    source.add([reading(minute) for minute in range(60)])
    query = layers.start_gold(source.stream(), lake, AVAILABLE_NOW)
    finish(query)
    assert (
        query.lastProgress["stateOperators"][0]["numShufflePartitions"]
        == SMALL_STATE_PARTITIONS
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert len(list_data_files(lake.gold.folder)) == 1
