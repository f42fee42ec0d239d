"""Tests for tables, Kafka topics, snapshots and shared scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from barolake import schemas
from barolake.operators.readings import READING_KEY
from barolake.sources import scratch
from barolake.sources.folders import Folder
from barolake.sources.replay import split_at_times, staged
from barolake.sources.scratch import (
    materialize,
    passing_steps,
    get_shared_folder,
    temporary_folder,
)
from barolake.sources.snapshot import SENSOR_READINGS
from barolake.sources.tables import Lake, Table, by_date
from barolake.sources.topics import KAFKA_COLUMNS, KafkaTopic
from barolake.streaming.sinks import AVAILABLE_NOW, append_stream
from barolake.streaming.supervision import finish
from tests.builders import FileStreamSource, at, frame, reading, make_kafka_record
from tests.compare import assert_same_rows, list_data_files, collect_dicts, stages_run

MINUTES_PER_DAY = 24 * 60


def test_unwritten_table_is_empty_with_declared_schema(lake):
    assert lake.anomalies.read().schema == schemas.ANOMALIES
    assert lake.anomalies.read().isEmpty()


def test_lake_accepts_uri_as_base_path(spark, tmp_path):
    Lake(spark, f"{tmp_path.as_uri()}/").silver.replace(frame(spark, [reading()]))
    assert spark.read.parquet(str(tmp_path / "sensor_readings_silver")).count() == 1


def test_append_batch_is_idempotent_per_batch_id(spark, lake):
    for batch_id in (0, 1, 1):
        lake.silver.append_batch(frame(spark, [reading(batch_id)]), batch_id)
    assert_same_rows(lake.silver.read(), frame(spark, [reading(0), reading(1)]))


def test_last_batch_can_be_retried_after_compaction(spark, lake):
    for batch_id in range(4):
        lake.silver.append_batch(frame(spark, [reading(batch_id)]), batch_id)
    lake.silver.compact_batches()
    lake.silver.append_batch(frame(spark, [reading(3)]), 3)
    assert_same_rows(lake.silver.read(), frame(spark, map(reading, range(4))))
    assert lake.silver.partitions() == ["-1", "3"]


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    table = lake.silver.partitioned(by_date())
    table.replace(
        frame(
            spark,
            [
                reading(0),
                reading(0),
                reading(1),
                reading(MINUTES_PER_DAY),
                reading(None),
            ],
        )
    )
    files_before = list_data_files(table.folder / "event_date=2025-03-30")
    changes = [reading(0, 25.0), reading(None, 26.0), reading(2 * MINUTES_PER_DAY)]
    table.upsert(frame(spark, changes), READING_KEY)
    assert_same_rows(
        table.read(), frame(spark, [*changes, reading(1), reading(MINUTES_PER_DAY)])
    )
    assert (
        files_before
        and list_data_files(table.folder / "event_date=2025-03-30") == files_before
    )


def test_replace_and_rewrite_skip_sort_when_regroup_is_disabled(spark, lake):
    table = lake.silver.partitioned(by_date())
    readings = frame(spark, [reading(n % 3 * MINUTES_PER_DAY) for n in range(12)])
    with stages_run(spark) as stages:
        table.replace(readings, regroup=False)
        table.rewrite(table.read(), (), regroup=False)
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    assert_same_rows(table.read(), readings)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_overlapping_unsorted_writes_restore_config_on_last_exit(spark):
    first = scratch.unsorted_writes(spark)
    second = scratch.unsorted_writes(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "64"
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_substitute_can_empty_a_partition(spark, lake):
    table = lake.silver.partitioned(by_date())
    table.replace(frame(spark, [reading(0), reading(MINUTES_PER_DAY)]))
    table.substitute(
        frame(spark, [reading(MINUTES_PER_DAY)]), frame(spark, []), READING_KEY
    )
    assert_same_rows(table.read(), frame(spark, [reading(0)]))


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_swap_is_atomic_on_failure_at_any_step(spark, lake, monkeypatch, moves):
    old, new = (frame(spark, [reading(0, c), reading(1, c)]) for c in (19.0, 21.0))
    lake.silver.swap(old)
    allowed_moves = iter(range(moves))
    original_move = Folder.move_to

    def move_or_fail(folder, target):
        if next(allowed_moves, None) is None:
            raise OSError("stopped")
        original_move(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", move_or_fail)
        lake.silver.swap(new)
    assert_same_rows(lake.silver.read(), new if moves == 2 else old)
    lake.silver.swap(new)
    assert_same_rows(spark.read.parquet(lake.silver.folder.uri), new)


def test_snapshots_are_consistent_during_concurrent_swaps(spark, lake):
    versions = [
        frame(spark, [reading(n, chip=chip) for n in range(3)]) for chip in "abcdefgh"
    ]
    lake.silver.swap(versions[0])
    with ThreadPoolExecutor(1) as pool:
        futures = [pool.submit(lake.silver.swap, version) for version in versions]
        while not futures[-1].done():
            chips = [row["chip_id"] for row in collect_dicts(lake.silver.snapshot())]
            assert chips == chips[:1] * 3 != []
    assert not any(future.exception() for future in futures)


def test_interrupted_rewrite_is_completed_exactly_once(spark, lake, monkeypatch):
    def truncate_and_fail(table, _):
        table.replace(frame(spark, []))
        raise OSError("stopped while publishing")

    lake.silver.replace(frame(spark, [reading(0), reading(1, chip="b")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_publish", truncate_and_fail)
        lake.silver.rewrite(lake.silver.read().filter("chip_id = 'b'"))
    lake.silver.finish_rewrite()
    lake.silver.append(frame(spark, [reading(2)]))
    lake.silver.finish_rewrite()
    assert_same_rows(
        lake.silver.read(), frame(spark, [reading(1, chip="b"), reading(2)])
    )


def test_streaming_sink_table_rejects_batch_writes(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    source.add([reading()])
    finish(append_stream(source.stream(), lake.silver, AVAILABLE_NOW))
    for write in (lake.silver.append, lake.silver.replace, lake.silver.rewrite):
        with pytest.raises(ValueError, match="written by a stream"):
            write(frame(spark, [reading(1)]))
    assert SENSOR_READINGS.read(spark, lake.base).count() == 1


def test_copying_table_onto_itself_raises(spark, lake):
    lake.silver.replace(frame(spark, [reading()]))
    with pytest.raises(ValueError, match="onto itself"):
        SENSOR_READINGS.copy_to(lake.silver, Path(lake.base).as_uri())
    assert lake.silver.read().count() == 1


def test_missing_snapshot_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sensor_readings"):
        SENSOR_READINGS.read(spark, str(tmp_path))


def test_kafka_reader_sets_options_and_renames_columns(spark):
    records = frame(spark, [make_kafka_record(7, "{}")], schemas.TOPIC)
    session = MagicMock()
    reader = session.readStream.format.return_value
    connector_names = {
        lake_col: kafka_col for kafka_col, lake_col in KAFKA_COLUMNS.items()
    }
    reader.options.return_value.load.return_value = records.withColumnsRenamed(
        connector_names
    )

    topic = KafkaTopic(
        "climate", "broker.example:9092", options={"minPartitions": "64"}
    )
    assert collect_dicts(topic.read_stream(session)) == collect_dicts(records)
    session.readStream.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "subscribe": "climate",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.sasl.mechanism": "PLAIN",
        "minPartitions": "64",
    }


def test_kafka_writer_sets_topic_and_connection_options():
    messages = MagicMock()
    KafkaTopic("alerts", "broker.example:9092", "SCRAM-SHA-512").stream_writer(messages)
    messages.writeStream.format.assert_called_once_with("kafka")
    assert messages.writeStream.format.return_value.options.call_args.kwargs == {
        "topic": "alerts",
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
    }


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_intermediate_files_are_deleted_on_context_exit(spark):
    with passing_steps(spark) as materialize_step:
        file = Folder(spark, materialize_step(spark.range(5)).inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_temporary_folder_cleanup_preserves_siblings(lake):
    (lake.folder / "kept").create()
    with temporary_folder(lake.folder, "work") as folder:
        (folder / "inner").create()
    assert lake.folder.names() == ["kept"]


def test_staged_batches_arrive_in_order_and_empty_batches_are_skipped(spark):
    readings = frame(spark, [reading(25), reading(None), reading(9), reading(20)])
    with staged(readings, split_at_times([at(10), at(20)]) * F.lit(5)) as batches:
        cumulative_counts = [
            (n, spark.read.parquet(batches.pattern).count()) for n in batches
        ]
    assert cumulative_counts == [(0, 2), (10, 4)]


def test_batches_are_staged_without_sorting(spark):
    readings = frame(spark, [reading(minute % 3) for minute in range(12)])
    with stages_run(spark) as stages, staged(
        readings, split_at_times([at(1)])
    ) as batches:
        assert list(batches) == [0, 1]
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
