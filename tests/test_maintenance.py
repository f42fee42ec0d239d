"""Tests that table maintenance jobs apply their changes fully and can be rerun after a failure."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from barolake import schemas
from barolake.maintenance import bronze, derived, erasure, fields, silver
from barolake.operators.averages import window_averages
from barolake.operators.decode import AddedField, decode
from barolake.operators.detector import detect_anomalies, filter_anomalies
from barolake.plans.catalog import JOBS
from barolake.plans.maintenance import (
    bronze_catchup_merge,
    gold_incremental_upsert,
    silver_upsert,
)
from barolake.sources import tables
from barolake.sources.snapshot import BRONZE_MESSAGES, SENSOR_READINGS
from barolake.sources.tables import Table, by_date, by_offset
from barolake.streaming.layers import start_silver_append
from barolake.streaming.sinks import AVAILABLE_NOW
from barolake.streaming.supervision import finish
from tests import odd_fleet
from tests.builders import (
    NAN,
    FileStreamSource,
    at,
    make_bronze_df,
    delete_last_commit,
    frame,
    make_message,
    reading,
    make_kafka_record,
    make_bronze_row,
    write_snapshot,
)
from tests.compare import assert_same_rows, list_data_files, stages_run, collect_tuples

MINUTES_PER_DAY = 24 * 60


def get_anomalies(readings):
    return filter_anomalies(detect_anomalies(readings)).select(*schemas.ANOMALIES.names)


def test_rebuild_is_idempotent(spark, lake):
    lake.bronze.replace(
        make_bronze_df(spark, make_message(0), make_message(6, 30.0), "{")
    )
    bronze_files = list_data_files(lake.bronze.folder)
    for _ in range(2):
        bronze.rebuild(lake.bronze.read(), lake)
    readings = decode(lake.bronze.read())
    assert_same_rows(lake.silver.read(), readings)
    assert_same_rows(lake.gold.read(), window_averages(readings).drop("readings"))
    assert_same_rows(lake.anomalies.read(), get_anomalies(readings))
    assert list_data_files(lake.bronze.folder) == bronze_files


def test_catch_up_fills_offset_gaps_deduplicates_and_is_idempotent(spark, lake):
    table = lake.bronze.partitioned(by_offset(10))
    existing = [
        make_bronze_row(1, "one", ingress=1),
        make_bronze_row(3, "three", ingress=1),
    ]
    table.replace(
        frame(
            spark,
            [*existing, *existing, make_bronze_row(1, "again", ingress=9)],
            schemas.BRONZE,
        )
    )
    records = frame(
        spark,
        [make_kafka_record(offset, "topic") for offset in (2, 3, 14)],
        schemas.TOPIC,
    )
    for now in (at(60), at(120)):
        bronze.catch_up(table, records, "room-climate", now)
    added = [make_bronze_row(offset, "topic", ingress=60) for offset in (2, 14)]
    assert_same_rows(table.read(), frame(spark, existing + added, schemas.BRONZE))


def test_bronze_merge_deduplicates_records_and_reports_origin(spark, odd_dir):
    expected = {}
    for origin, table in (("topic", "topic_messages"), ("bronze", "bronze_messages")):
        for row in odd_fleet.tables()[table]:
            raw = row.get("kafka_value")
            payload = row.get("payload") if raw is None else raw.decode()
            key = row["kafka_partition"], row["kafka_offset"]
            expected[key] = (*key, row["kafka_timestamp"], payload, origin)
    assert_same_rows(bronze_catchup_merge(spark, odd_dir), list(expected.values()))


def test_every_message_is_routed_to_silver_or_quarantine(spark, lake):
    messages = make_bronze_df(
        spark, make_message(0), make_message(1, temperature=[20.0]), None
    )
    silver.load_validated(messages, lake)
    assert_same_rows(lake.silver.read(), frame(spark, [reading(0)]))
    quarantined = silver.quarantine_table(lake).read().select("kafka_offset", "reason")
    assert_same_rows(quarantined, [(1, "bad_temperature"), (2, "empty")])
    with pytest.raises(SparkRuntimeException, match="fewer than two"):
        silver.load_validated(messages, lake, strict=True)


def test_upsert_keeps_latest_message_rejects_null_keys_and_is_idempotent(spark, lake):
    table = lake.silver.partitioned(by_date())
    unchanged = [reading(5), reading(5), reading(None)]
    table.replace(frame(spark, [reading(0, city="Ash"), reading(0, 19.0), *unchanged]))
    null_key_message = make_message(chip=None)
    messages = make_bronze_df(
        spark,
        make_message(0, 21.0),
        make_message(0, 22.0),
        make_message(MINUTES_PER_DAY),
        null_key_message,
    )
    for action in ("inserted", "updated"):
        changes = silver.upsert_readings(table, messages)
        assert_same_rows(
            changes, [("a", at(0), "updated"), ("a", at(MINUTES_PER_DAY), action)]
        )
        assert_same_rows(
            table.read(),
            frame(spark, [reading(0, 22.0), reading(MINUTES_PER_DAY), *unchanged]),
        )
    assert collect_tuples(silver.reject_table(lake).read().select("kafka_offset")) == [
        (3,)
    ]


def test_large_upsert_with_late_readings_does_not_shuffle_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 5, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    unchanged = [reading(n % 500, chip=f"c{n // 500}") for n in range(2000)] + [
        reading(None)
    ] * 2
    unchanged += [reading(MINUTES_PER_DAY, chip=None)]
    actions = {0: "updated", 1: "inserted", MINUTES_PER_DAY: "updated"}
    actions |= {MINUTES_PER_DAY + minute: "inserted" for minute in range(1, 10)}
    snapshot_dir = write_snapshot(
        tmp_path,
        sensor_readings=[
            *unchanged,
            reading(0),
            reading(0),
            reading(MINUTES_PER_DAY),
            reading(MINUTES_PER_DAY),
        ],
        bronze_messages=[
            make_bronze_row(n, make_message(minute, 25.0))
            for n, minute in enumerate(actions)
        ],
    )
    with stages_run(session) as stages:
        merged = silver_upsert(session, snapshot_dir)
        actual = collect_tuples(
            merged.select("chip_id", "event_timestamp", "temp_c", "action")
        )
    expected = [
        (row["chip_id"], row["event_timestamp"], 20.0, "kept") for row in unchanged
    ]
    expected += [("a", at(minute), 25.0, action) for minute, action in actions.items()]
    assert Counter(actual) == Counter(expected)
    assert (
        0 < sum(stage.shuffleWriteRecords() for stage in stages) < len(unchanged) / 10
    )


def test_add_to_gold_is_idempotent_and_rewrites_only_affected_partitions(spark, lake):
    gold = derived.incremental_gold(lake)
    derived.add_to_gold(
        gold, frame(spark, [reading(0, 20.0), reading(MINUTES_PER_DAY, 20.0)]), "first"
    )
    second_day_dir = gold.table.folder / gold.table.folder.names()[1]
    files_before = list_data_files(second_day_dir)
    for _ in range(2):
        derived.add_to_gold(
            gold, frame(spark, [reading(1, 26.0), reading(2, None)]), "second"
        )
    means = gold.read().select("window_start", "readings", "avg_c")
    assert_same_rows(means, [(at(0), 3, 23.0), (at(MINUTES_PER_DAY), 1, 20.0)])
    assert files_before and list_data_files(second_day_dir) == files_before


def test_out_of_order_and_replayed_batches_match_full_recompute(spark, lake, tmp_path):
    history = [reading(0, 19.0)]
    batches = {
        "a": [(1, 20.0)],
        "b": [(2, 21.0), (7, 22.0), (MINUTES_PER_DAY, 23.0)],
        "c": [(3, 30.0), (8, 31.0)],
    }
    for name in "acbb":
        rows = [
            make_bronze_row(n, make_message(*values))
            for n, values in enumerate(batches[name])
        ]
        snapshot_dir = write_snapshot(
            tmp_path / name, sensor_readings=history, bronze_messages=rows
        )
        result = gold_incremental_upsert(spark, snapshot_dir, lake.base)
    all_readings = history + [
        reading(*values) for rows in batches.values() for values in rows
    ]
    assert_same_rows(
        lake.gold.read(), window_averages(frame(spark, all_readings)).drop("readings")
    )
    actions = result.select("readings", "action")
    assert_same_rows(actions, [(4, "updated"), (2, "updated"), (1, "inserted")])


def test_gold_recovers_from_failure_during_partition_overwrite(
    spark, lake, monkeypatch
):
    def delete_files_and_fail(table, *_):
        for path in list_data_files(table.folder / table.folder.names()[0]):
            path.unlink()
        raise OSError("stopped before the new files were moved in")

    gold = derived.incremental_gold(lake)
    late_batch = frame(spark, [reading(1, 26.0)])
    derived.add_to_gold(
        gold, frame(spark, [reading(0, 20.0), reading(MINUTES_PER_DAY, 20.0)]), "first"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", delete_files_and_fail)
        derived.add_to_gold(gold, late_batch, "second")
    derived.add_to_gold(gold, late_batch, "second")
    means = gold.read().select("window_start", "readings", "avg_c")
    assert_same_rows(means, [(at(0), 2, 23.0), (at(MINUTES_PER_DAY), 1, 20.0)])


def test_repaired_anomalies_match_full_recompute(spark, lake, odd_dir):
    # If two rows tie on all measures, either may be flagged, so ignore the location columns.
    def drop_location_columns(df):
        return df.drop(*schemas.PLACE_COLUMNS)

    table = lake.anomalies.partitioned(by_date())
    history = SENSOR_READINGS.read(spark, odd_dir)
    batch = decode(BRONZE_MESSAGES.read(spark, odd_dir))
    table.replace(get_anomalies(history))
    assert not derived.repair_anomalies(table, history, batch).isEmpty()
    assert_same_rows(
        drop_location_columns(table.read()),
        drop_location_columns(get_anomalies(history.union(batch))),
    )


def test_late_reading_retracts_only_anomaly_in_partition(spark, lake):
    table = lake.anomalies.partitioned(by_date())
    history = frame(spark, [reading(0, 18.5), reading(2 * MINUTES_PER_DAY, 22.5)])
    late_batch = frame(spark, [reading(MINUTES_PER_DAY, 20.5)])
    table.replace(get_anomalies(history))
    assert collect_tuples(derived.repair_anomalies(table, history, late_batch)) == [
        ("a", at(2 * MINUTES_PER_DAY), 1, 0)
    ]
    assert table.read().isEmpty()
    assert derived.repair_anomalies(table, history, late_batch).isEmpty()


def test_anomaly_repair_rewrites_only_partitions_of_late_chip(spark, lake):
    table = lake.anomalies.partitioned(by_date())
    history = frame(
        spark,
        [reading(0, 18.5), reading(2, 22.5), reading(MINUTES_PER_DAY, 30.0, chip="b")],
    )
    table.replace(get_anomalies(history))
    unaffected_files = list_data_files(table.folder / "event_date=2025-03-30")
    derived.repair_anomalies(table, history, frame(spark, [reading(1, 20.5)]))
    assert unaffected_files and list_data_files(table.folder) == unaffected_files


def test_retention_does_not_rewrite_retained_partitions(spark, lake):
    table = lake.silver.partitioned(by_date())
    retained = [reading(60), reading(MINUTES_PER_DAY), reading(None)]
    table.replace(frame(spark, [reading(-MINUTES_PER_DAY), reading(0), *retained]))
    retained_files = list_data_files(table.folder)[2:]
    silver.roll_up_and_expire(table, at(60))
    assert_same_rows(table.read(), frame(spark, retained))
    assert (
        len(retained_files) == 2 and list_data_files(table.folder)[1:] == retained_files
    )


def test_erasure_retried_after_failure_matches_rebuild(spark, lake, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    retained = [
        make_message(0, 30.0),
        make_message(1, chip=None),
        make_message(1, chip="B"),
        "{",
    ]
    lake.bronze.replace(
        make_bronze_df(
            spark, *retained, make_message(2, 40.0, chip="b"), make_message(9, chip="b")
        )
    )
    bronze.rebuild(lake.bronze.read(), lake)
    request = frame(spark, [reading(chip="b"), reading(chip=None)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "_with_chip", fail)
        erasure.erase_chips(lake, request)
    for _ in range(2):
        erasure.erase_chips(lake, request)
    readings = decode(make_bronze_df(spark, *retained))
    assert_same_rows(lake.bronze.read(), make_bronze_df(spark, *retained))
    assert_same_rows(lake.silver.read(), readings)
    assert_same_rows(lake.gold.read(), window_averages(readings).drop("readings"))
    assert_same_rows(lake.anomalies.read(), get_anomalies(readings))


def test_erasure_deletes_bronze_messages_missing_from_silver(spark, lake):
    lake.bronze.replace(make_bronze_df(spark, make_message(), make_message(chip="b")))
    erasure.erase_chips(lake, frame(spark, [reading(chip="b")]))
    assert_same_rows(lake.bronze.read(), make_bronze_df(spark, make_message()))


def test_silver_schema_evolution_does_not_rewrite_existing_files(spark, lake, tmp_path):
    lake.silver.replace(frame(spark, [reading(0)]))
    files_before = list_data_files(lake.silver.folder)
    humidity = AddedField("humidity", "reading", "double")
    fields.add_fields(lake, [humidity, humidity._replace(data_type="DOUBLE")])
    source = FileStreamSource(spark, tmp_path, schemas.BRONZE)
    source.add(
        [
            make_bronze_row(0, make_message(1, humidity=40)),
            make_bronze_row(1, make_message(2, humidity="NaN")),
        ]
    )
    finish(start_silver_append(source.stream(), lake, AVAILABLE_NOW))
    delete_last_commit(lake)
    finish(start_silver_append(source.stream(), lake, AVAILABLE_NOW))

    extended = (
        fields.extended_silver_table(lake).read().select("event_timestamp", "humidity")
    )
    assert_same_rows(extended, [(at(0), None), (at(1), 40.0), (at(2), None)])
    assert_same_rows(lake.silver.read(), frame(spark, map(reading, range(3))))
    assert set(files_before) < set(list_data_files(lake.silver.folder))
    for conflicting_field in (
        humidity._replace(data_type="string"),
        humidity._replace(name="City"),
    ):
        with pytest.raises(ValueError, match="cannot be changed"):
            fields.add_fields(lake, [conflicting_field])


def test_compaction_writes_one_file_per_small_partition_and_overwrites_on_rerun(
    spark, lake
):
    rows = [reading(minute % 7) for minute in range(50)] + [reading(None)] * 2
    silver.compact(frame(spark, [*rows, reading(MINUTES_PER_DAY)]), lake)
    report = silver.compact(frame(spark, rows), lake)
    assert_same_rows(report, [(at(0).date(), 50, 7, 1), (None, 2, 1, 1)])
    assert len(list_data_files(silver.compacted_table(lake).folder)) == 2


def test_compaction_shuffles_each_reading_once(spark, lake):
    readings = frame(spark, [reading(minute) for minute in range(2000)])
    with stages_run(spark) as stages:
        silver.compact(readings, lake)
    assert 2000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 2100


def test_compaction_splits_skewed_timestamp_and_deduplicates_hot_row_before_shuffle(
    awkward_spark, lake
):
    distinct = [reading(0, pressure=1000.0 + n) for n in range(300)]
    distinct += [
        reading(MINUTES_PER_DAY + n % 50, NAN, chip=f"c{n}") for n in range(300)
    ]
    hot_row = reading(None, None, chip=None)
    readings = frame(awkward_spark, [*distinct, *[hot_row] * 600, *distinct])
    with stages_run(awkward_spark) as stages:
        silver.compact(readings, lake, file_rows=200)
    table = silver.compacted_table(lake)
    expected = [row | {"copies": 2} for row in distinct] + [hot_row | {"copies": 600}]
    assert_same_rows(table.read(), frame(awkward_spark, expected, table.schema))
    assert (
        max(pq.read_metadata(path).num_rows for path in list_data_files(table.folder))
        <= 200
    )
    assert (
        max(stage.shuffleReadRecords() for stage in stages if stage.outputRecords())
        < 1200
    )


@pytest.fixture(params=["append_batch", "rewrite", "_publish"])
def half_aged(request, spark, lake, monkeypatch):
    """Return a silver table whose retention job failed at the parametrized step."""

    def fail(*_, **__):
        raise OSError("stopped")

    lake.silver.replace(
        frame(spark, [reading(0, 20.0), reading(1, 22.0), reading(60, 19.0)])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, request.param, fail)
        silver.roll_up_and_expire(lake.silver, at(60))
    assert lake.silver.read().count() == 3
    return lake.silver


def read_hourly_means(table):
    return silver.hourly_history(table).select(
        "hour_start", "tier", "readings", "avg_c"
    )


def test_retention_does_not_double_count_after_failure(spark, half_aged):
    silver.roll_up_and_expire(half_aged, at(60))
    half_aged.append(frame(spark, [reading(2, 24.0)]))
    for _ in range(2):
        silver.roll_up_and_expire(half_aged, at(60))
    expected = [(at(0), "summary", 3, 22.0), (at(60), "raw", 1, 19.0)]
    assert_same_rows(read_hourly_means(half_aged), expected)


def test_retention_loses_no_data_when_cutoff_advances_after_failure(half_aged):
    silver.roll_up_and_expire(half_aged, at(120))
    expected = [(at(0), "summary", 2, 21.0), (at(60), "summary", 1, 19.0)]
    assert_same_rows(read_hourly_means(half_aged), expected)


@pytest.mark.parametrize("name", ["silver_retention", "location_history"])
def test_job_is_idempotent(spark, lake, small_dir, name):
    first_result = collect_tuples(JOBS[name](spark, small_dir, lake.base))
    assert_same_rows(JOBS[name](spark, small_dir, lake.base), first_result)
