"""Builders for test rows, tables and streams. All chips, addresses and locations are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barolake import schemas
from barolake.sources import snapshot

START = datetime(2025, 3, 29, 12, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NAN = float("nan")

SNAPSHOT_TABLES = (
    snapshot.TOPIC_MESSAGES,
    snapshot.TOPIC_ARCHIVE,
    snapshot.BRONZE_MESSAGES,
    snapshot.SENSOR_READINGS,
    snapshot.CHIP_LIMITS,
    snapshot.FAULT_REVIEWS,
)


def at(when):
    """Return the timestamp ``when`` minutes after ``START``. Datetimes and None pass through."""
    return START + timedelta(minutes=when) if isinstance(when, int | float) else when


def to_epoch_nanos(when):
    return (at(when) - EPOCH) // timedelta(microseconds=1) * 1000


def reading(when=0, celsius=20.0, pressure=1013.0, chip="a", **columns):
    """Build a silver row."""
    fahrenheit = None if celsius is None else 1.8 * celsius + 32
    measures = {
        "altitude": 100.0,
        "pressure": pressure,
        "temperature": [celsius, fahrenheit],
    }
    return {"event_timestamp": at(when), "chip_id": chip} | measures | columns


def make_message(
    when=0, celsius=20.0, pressure=1013.0, chip="a", envelope=None, place=None, **fields
):
    """Build a device message with each nested level encoded as a JSON string."""
    body = (
        reading(when, celsius, pressure, chip, location=json.dumps(place or {}))
        | fields
    )
    del body["event_timestamp"]
    return json.dumps(
        {"timestamp": to_epoch_nanos(when), "reading": json.dumps(body)}
        | (envelope or {})
    )


def make_kafka_record(offset, value, arrival=0, partition=0):
    """Build a Kafka record."""
    encoded = value.encode() if isinstance(value, str) else value
    return _make_kafka_metadata(offset, arrival, partition) | {"kafka_value": encoded}


def make_bronze_row(offset, payload, arrival=0, partition=0, ingress=None):
    """Build a bronze row."""
    return _make_kafka_metadata(offset, arrival, partition) | {
        "payload": payload,
        "mqtt_enqueued_timestamp": at(arrival),
        "ingress_timestamp": at(arrival if ingress is None else ingress),
    }


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows, schema=schemas.SILVER):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_df(spark, *payloads):
    return frame(
        spark,
        [make_bronze_row(i, payload) for i, payload in enumerate(payloads)],
        schemas.BRONZE,
    )


def write_snapshot(folder, **tables):
    """Write a snapshot with the given rows and return its path. Unspecified tables are empty."""
    Path(folder).mkdir(exist_ok=True)
    for table_spec in SNAPSHOT_TABLES:
        arrow_table = make_arrow_table(
            tables.get(table_spec.name, []), table_spec.schema
        )
        pq.write_table(arrow_table, Path(folder) / f"{table_spec.name}.parquet")
    return str(folder)


class FileStreamSource:
    """A file-based streaming source that tests add to one Parquet file at a time."""

    def __init__(self, spark, folder, schema=schemas.SILVER):
        self.spark = spark
        self.folder = Path(folder) / "feed"
        self.schema = schema
        self.folder.mkdir()

    def add(self, rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        # Spark ignores underscore-prefixed files, so streams never read a partially written file.
        pq.write_table(
            make_arrow_table(rows, self.schema), self.folder / f"_{filename}"
        )
        (self.folder / f"_{filename}").rename(self.folder / filename)

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


def delete_last_commit(lake):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(lake.checkpoints.uri).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _make_kafka_metadata(offset, arrival, partition):
    return {
        "topic": "room-climate",
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_timestamp": at(arrival),
        "timestamp_type": 0,
    }
