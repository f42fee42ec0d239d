"""Integration tests for the four core streams and the CLI."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from barolake import schemas
from barolake.cli import main
from barolake.plans import sql
from barolake.plans.application import telemetry_app
from barolake.plans.catalog import JOBS
from barolake.plans.history import recent_filter
from barolake.plans.ingest import stream_bronze
from barolake.plans.maintenance import rebuild_from_bronze
from barolake.sources.snapshot import TOPIC_MESSAGES
from barolake.sources.tables import BY_DATE_SETTING, FORMAT_SETTING, ORC, by_date
from barolake.sources.topics import FolderTopic
from barolake.streaming.app import TelemetryApp
from barolake.streaming.chips import read_latest_state
from barolake.streaming.followers import CONSUMERS
from barolake.streaming.sinks import every
from tests.builders import (
    FileStreamSource,
    at,
    delete_last_commit,
    frame,
    make_message,
    reading,
    make_kafka_record,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    connect_duckdb,
    get_physical_plan,
    collect_tuples,
)


@pytest.fixture
def feed(spark, tmp_path):
    feed = FileStreamSource(spark, tmp_path, schemas.TOPIC)
    feed.add(
        [
            make_kafka_record(0, make_message(0, 20.0)),
            make_kafka_record(1, make_message(1, 30.0)),
            make_kafka_record(2, b"\xff"),
        ]
    )
    return feed


@pytest.fixture
def source(feed):
    return FolderTopic("room-climate", str(feed.folder))


@pytest.fixture
def orc_lake(spark, lake):
    """Yield a date-partitioned ORC lake for CLI tests and unset its session config on teardown."""
    yield replace(lake, format=ORC, silver_layout=by_date())
    spark.conf.unset(FORMAT_SETTING)
    spark.conf.unset(BY_DATE_SETTING)


def get_row_counts(lake):
    return [
        table.read().count()
        for table in (lake.bronze, lake.silver, lake.gold, lake.anomalies)
    ]


def test_restarts_do_not_lose_or_duplicate_rows(lake, feed, source):
    app = TelemetryApp(source, lake)
    app.catch_up()
    assert get_row_counts(lake) == [3, 3, 1, 2]
    tables = [
        "sensor_readings_aggregates",
        "sensor_readings_raw",
        "sensor_readings_silver",
    ]
    assert lake.checkpoints.names() == ["anomalies", *tables]

    delete_last_commit(lake)
    app.catch_up()
    assert get_row_counts(lake) == [3, 3, 1, 2]

    feed.add(
        [
            make_kafka_record(3, make_message(2, 40.0)),
            make_kafka_record(4, make_message(7, 21.0, chip="b")),
        ]
    )
    app.catch_up()
    assert get_row_counts(lake) == [5, 5, 2, 3]
    averages_df = lake.gold.read().select("window_start", "avg_c")
    assert_same_rows(averages_df, [(at(0), 30.0), (at(5), 21.0)])

    files = list_data_files(lake.folder)
    app.catch_up()
    assert list_data_files(lake.folder) == files


def test_catch_up_after_crash_also_processes_new_records(lake, feed, source):
    app = TelemetryApp(source, lake)
    app.catch_up()
    delete_last_commit(lake)
    feed.add([make_kafka_record(3, make_message(7, 40.0))])
    app.catch_up()
    assert get_row_counts(lake) == [4, 4, 2, 3]


def test_fresh_checkpoint_does_not_overwrite_stored_anomalies(lake, source, tmp_path):
    TelemetryApp(source, lake, str(tmp_path / "first")).catch_up()
    assert (tmp_path / "first" / "anomalies" / "commits").exists()
    with pytest.raises(ValueError, match="no checkpoint"):
        TelemetryApp(source, lake, str(tmp_path / "second")).catch_up()
    assert get_row_counts(lake) == [3, 3, 1, 2]
    assert not lake.spark.streams.active


def test_app_resumes_after_backfill_and_checkpoint_loss(
    spark, lake, feed, source, tmp_path
):
    TelemetryApp(source, lake).catch_up()
    rebuild_from_bronze(spark, lake.base, lake.base)
    feed.add(
        [
            make_kafka_record(3, make_message(2, 40.0)),
            make_kafka_record(4, make_message(7, 50.0, chip="b")),
        ]
    )
    TelemetryApp(source, lake).catch_up()
    assert get_row_counts(lake) == [5, 5, 2, 4]

    app = TelemetryApp(source, replace(lake, checkpoint_base=str(tmp_path / "blank")))
    feed.add(
        [
            make_kafka_record(5, make_message(8, 50.0, chip="b")),
            make_kafka_record(0, make_message(11), partition=1),
        ]
    )
    app.recover(erase=frame(spark, [reading(chip="b")]))
    assert get_row_counts(lake) == [5, 5, 2, 4]
    feed.add([make_kafka_record(6, make_message(3, 30.0))])
    app.catch_up()
    assert get_row_counts(lake) == [6, 6, 2, 5]
    averages_df = lake.gold.read().select("window_start", "avg_c")
    assert_same_rows(averages_df, [(at(0), 30.0), (at(10), 20.0)])


def test_stream_failure_stops_all_streams_and_raises(lake, feed, source):
    (feed.folder / "broken.parquet").write_text("made-up damage: this is not Parquet")
    with pytest.raises(StreamingQueryException, match="broken.parquet"):
        TelemetryApp(source, lake).run(every(0.1))
    assert not lake.spark.streams.active


def test_concurrent_streams_process_every_record(spark, odd_dir):
    summary_df = telemetry_app(spark, odd_dir)
    aggregate_sql = f"""
        SELECT {sql.WINDOW} AS window_start, count(*) AS readings, {sql.MEANS},
            {sql.count_if(sql.IS_OUT_OF_BAND)} AS band_anomalies
        FROM {sql.TOPIC_READINGS} GROUP BY 1"""
    null_window_exprs = ", ".join(
        f"if(window_start IS NULL, NULL, {m}) AS {m}" for m in schemas.MEANS.names
    )
    expected_sql = f"SELECT * REPLACE ({null_window_exprs}) FROM ({aggregate_sql})"
    assert_matches_sql(
        summary_df.drop("anomalies"), connect_duckdb(odd_dir), expected_sql
    )
    assert summary_df.filter(
        "anomalies NOT BETWEEN band_anomalies AND readings"
    ).isEmpty()


def test_bronze_stores_every_record_as_text(spark, medium_dir):
    key_columns = ["kafka_partition", "kafka_offset", "kafka_timestamp"]
    records = collect_tuples(
        TOPIC_MESSAGES.read(spark, medium_dir).select(*key_columns, "kafka_value")
    )
    expected = [
        (*k, None if raw is None else raw.decode(errors="replace"))
        for *k, raw in records
    ]
    assert_same_rows(
        stream_bronze(spark, medium_dir).select(*key_columns, "payload"), expected
    )


def test_cli_builds_tables_alerts_and_report_from_topic(
    spark, orc_lake, feed, tmp_path
):
    lake, args_file = orc_lake, tmp_path / "lake.args"
    args_file.write_text(f"--base={lake.base}\n--format=orc\n--by-date\n--once\n")
    main(["app", f"@{args_file}", "--topic=t", f"--folder={feed.folder}", "--lookback"])
    assert get_row_counts(lake) == [3, 3, 1, 2]

    main(["follow", *CONSUMERS, f"@{args_file}"])
    assert collect_tuples(read_latest_state(lake).select("temp_c", "messages")) == [
        (30.0, 2)
    ]

    main(
        [
            "alerts",
            f"@{args_file}",
            "--topic=t",
            f"--folder={tmp_path / 'out'}",
            "--temp-max=35",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1

    data_args = [f"--data={lake.base}", "--format=orc", "--by-date"]
    report_path = str(tmp_path / "report")
    main(
        [
            "job",
            "recent_filter",
            *data_args,
            f"--as-of={at(360)}",
            f"--output={report_path}",
        ]
    )
    assert collect_tuples(
        spark.read.parquet(report_path).select("event_timestamp")
    ) == [(at(1),)]
    assert "PartitionFilters: [isnotnull(" in get_physical_plan(
        recent_filter(spark, lake.base)
    )

    main(["job", "rebuild_from_bronze", *data_args, f"--base={tmp_path / 'new'}"])
    assert len(list((tmp_path / "new").iterdir())) == 3
    assert list(tmp_path.glob("new/sensor_readings_silver/event_date=2025-03-29/*.orc"))

    main(["job", "lake_anomaly_audit", *data_args, f"--output={tmp_path / 'audit'}"])
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    assert_same_rows(audit_df, [("a", at(1), 1, 1), (None, None, 1, 1)])


def test_cli_rejects_unsupported_job_setting():
    with pytest.raises(SystemExit, match="no setting strict"):
        main(["job", "window_averages", "--data=unused", "--strict"])


def test_every_job_and_stream_is_listed_with_a_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert [name for _, name, _ in lines] == [*JOBS, *CONSUMERS]
