"""Room-climate telemetry on Spark. Pass @FILE to read arguments from a file, one per line."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import SparkSession

from barolake.functions.rules import DEFAULT_LIMITS, Limits
from barolake.maintenance.fields import add_fields
from barolake.operators.decode import AddedField
from barolake.plans.catalog import JOBS, get_job_parameters
from barolake.session import DELTA_SETTINGS, get_session, s3_settings
from barolake.sources.tables import (
    BY_DATE_SETTING,
    DELTA,
    FORMAT_SETTING,
    ORC,
    PARQUET,
    Lake,
)
from barolake.sources.topics import FolderTopic, KafkaTopic, Topic
from barolake.streaming.alerts import start_alert_messages
from barolake.streaming.app import TelemetryApp
from barolake.streaming.followers import CONSUMERS, run_consumers
from barolake.streaming.sinks import AVAILABLE_NOW, DEFAULT_TRIGGER, Trigger, every

_JOB_SETTINGS = ("base", "as_of", "test_from", "strict", "delivery", "country")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv`` by default) and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("barolake").setLevel(logging.INFO)
    arguments.action(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "barolake", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)

    app = subparsers.add_parser("app", help="stream a topic into the four core tables")
    _add_stream_arguments(app)
    _add_topic_arguments(app)
    _add_limit_arguments(app)
    app.add_argument(
        "--checkpoint-location", help="for the detector; BASE/_checkpoint by default"
    )
    app.add_argument(
        "--lookback", action="store_true", help="catch jumps between batches"
    )
    app.add_argument(
        "--add-field",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "LEVEL", "TYPE"),
    )
    startup_group = app.add_mutually_exclusive_group()
    startup_group.add_argument(
        "--rebuild", action="store_true", help="first derive all anew from bronze"
    )
    startup_group.add_argument(
        "--recover", action="store_true", help="first make up for lost checkpoints"
    )
    startup_group.add_argument(
        "--erase", metavar="TABLE", help="recover without the chip_ids in a table"
    )
    startup_group.add_argument(
        "--compact", action="store_true", help="first merge the anomalies' folders"
    )
    app.set_defaults(action=_run_app)

    follow = subparsers.add_parser("follow", help="run further streams on those tables")
    follow.add_argument("names", nargs="+", choices=CONSUMERS, metavar="NAME")
    _add_stream_arguments(follow)
    follow.set_defaults(action=_run_followers)

    alerts = subparsers.add_parser(
        "alerts", help="publish silver's out-of-band readings to a topic"
    )
    _add_stream_arguments(alerts)
    _add_topic_arguments(alerts)
    _add_limit_arguments(alerts)
    alerts.set_defaults(action=_run_alerts)

    job = subparsers.add_parser("job", help="run one ready-made job")
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument(
        "--data", required=True, help="a snapshot's folder or a lake's base location"
    )
    job.add_argument(
        "--output", help="a new Parquet folder; without it, the first rows are shown"
    )
    job.add_argument("--base", help="where the job stores its tables and models")
    job.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the job's present, with a zone"
    )
    job.add_argument(
        "--test-from", type=datetime.fromisoformat, help="where training data ends"
    )
    job.add_argument(
        "--strict", action="store_true", help="fail on a malformed message"
    )
    job.add_argument("--delivery", help="the id under which a delivery is counted once")
    job.add_argument("--country", help="whose chips are erased")
    _add_session_arguments(job)
    job.set_defaults(action=_run_job)

    subparsers.add_parser("list", help="describe the jobs and streams").set_defaults(
        action=_list_jobs_and_followers
    )
    return parser


def _add_session_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format", choices=(PARQUET, ORC, DELTA), default=PARQUET, help="of lakes"
    )
    parser.add_argument(
        "--by-date", action="store_true", help="silver is partitioned by date"
    )
    _add_key_value_argument(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--s3-endpoint", help="the S3-compatible store behind s3a:// locations"
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--base", required=True, help="where the tables are")
    _add_key_value_argument(
        parser, "--table-option", "an option for reading bronze and silver as streams"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="process what has arrived, then end"
    )
    trigger_group.add_argument(
        "--every", type=float, metavar="SECONDS", help="time between micro-batches"
    )
    _add_session_arguments(parser)


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topic", required=True)
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--servers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--folder", help="Parquet files of records, in place of Kafka"
    )
    parser.add_argument("--sasl-mechanism", default=KafkaTopic.sasl_mechanism)
    _add_key_value_argument(
        parser, "--topic-option", "an option for the topic's connector"
    )


def _add_limit_arguments(parser: argparse.ArgumentParser) -> None:
    limits_group = parser.add_argument_group("what is normal, in Celsius and hPa")
    for name, default in asdict(DEFAULT_LIMITS).items():
        limits_group.add_argument(
            f"--{name.replace('_', '-')}", type=float, default=default
        )


def _add_key_value_argument(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _build_session(arguments: argparse.Namespace) -> SparkSession:
    settings = {
        FORMAT_SETTING: arguments.format,
        BY_DATE_SETTING: str(arguments.by_date).lower(),
    }
    if arguments.format == DELTA:
        settings |= DELTA_SETTINGS
    if arguments.s3_endpoint:
        settings |= s3_settings(arguments.s3_endpoint)
    return get_session(settings=settings | dict(arguments.conf))


def _build_lake(arguments: argparse.Namespace) -> Lake:
    return Lake.at(_build_session(arguments), arguments.base)


def _build_topic(arguments: argparse.Namespace) -> Topic:
    options = dict(arguments.topic_option)
    if arguments.folder:
        return FolderTopic(arguments.topic, arguments.folder, options)
    return KafkaTopic(
        arguments.topic, arguments.servers, arguments.sasl_mechanism, options
    )


def _build_limits(arguments: argparse.Namespace) -> Limits:
    overrides = {name: getattr(arguments, name) for name in asdict(DEFAULT_LIMITS)}
    return replace(DEFAULT_LIMITS, **overrides)


def _build_trigger(arguments: argparse.Namespace) -> Trigger | None:
    if arguments.once:
        return AVAILABLE_NOW
    return None if arguments.every is None else every(arguments.every)


def _run_app(arguments: argparse.Namespace) -> None:
    app = TelemetryApp(
        _build_topic(arguments),
        _build_lake(arguments),
        arguments.checkpoint_location,
        arguments.lookback,
        _build_limits(arguments),
        dict(arguments.table_option),
    )
    add_fields(app.lake, [AddedField(*field) for field in arguments.add_field])
    if arguments.rebuild:
        app.rebuild()
    elif arguments.compact:
        app.lake.anomalies.compact_batches()
    elif arguments.recover or arguments.erase:
        app.recover(
            app.lake.spark.read.parquet(arguments.erase) if arguments.erase else None
        )
    if arguments.once:
        app.catch_up()
    else:
        app.run(_build_trigger(arguments))


def _run_followers(arguments: argparse.Namespace) -> None:
    run_consumers(
        _build_lake(arguments),
        arguments.names,
        _build_trigger(arguments),
        dict(arguments.table_option),
    )


def _run_alerts(arguments: argparse.Namespace) -> None:
    lake = _build_lake(arguments)
    trigger = _build_trigger(arguments) or DEFAULT_TRIGGER
    lake.silver.create()
    readings = lake.silver.read_stream(**dict(arguments.table_option))
    query = start_alert_messages(
        readings, _build_topic(arguments), lake, trigger, _build_limits(arguments)
    )
    query.awaitTermination()


def _run_job(arguments: argparse.Namespace) -> None:
    job_kwargs = {
        name: value for name in _JOB_SETTINGS if (value := getattr(arguments, name))
    }
    if unknown := job_kwargs.keys() - get_job_parameters(arguments.name):
        raise SystemExit(
            f"{arguments.name} has no setting {', '.join(sorted(unknown))}"
        )
    result = JOBS[arguments.name](
        _build_session(arguments), arguments.data, **job_kwargs
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list_jobs_and_followers(_: argparse.Namespace) -> None:
    for command, registry in (("job", JOBS), ("follow", CONSUMERS)):
        for name, entry in registry.items():
            print(f"{command:8}{name:32}{inspect.getdoc(entry).splitlines()[0]}")
