"""Message topics backed by Kafka or by a folder of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barolake import schemas

# Maps Kafka connector column names to table column names.
KAFKA_COLUMNS = {
    "key": "kafka_key",
    "value": "kafka_value",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_timestamp",
    "timestampType": "timestamp_type",
}


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename and select the Kafka connector's columns to match ``schemas.TOPIC``."""
    return records.withColumnsRenamed(KAFKA_COLUMNS).select(*schemas.TOPIC.names)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, e.g. credentials, ``maxOffsetsPerTrigger``,
    ``minPartitions`` to split a hot partition, or ``startingOffsets``, without which the first run
    starts at the latest offset.
    """

    name: str
    servers: str
    sasl_mechanism: str = "PLAIN"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records that the broker still retains."""
        reader = spark.read.format("kafka").options(**self.from_the_start()._settings())
        return from_kafka(reader.load(subscribe=self.name))

    def from_the_start(self) -> "KafkaTopic":
        """Return a copy configured to start new streams at the earliest offset."""
        return replace(self, options={**self.options, "startingOffsets": "earliest"})

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        reader = spark.readStream.format("kafka").options(
            subscribe=self.name, **self._settings()
        )
        return from_kafka(reader.load())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for ``key``/``value`` rows. Retries may cause duplicates in Kafka."""
        return messages.writeStream.format("kafka").options(
            topic=self.name, **self._settings()
        )

    def _settings(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.sasl.mechanism": self.sasl_mechanism,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files instead of a broker, for archives, backfills and tests."""

    name: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the folder."""
        return (
            spark.read.schema(schemas.TOPIC).options(**self.options).parquet(self.path)
        )

    def from_the_start(self) -> "FolderTopic":
        """Return this topic unchanged, since a new stream always starts at the oldest file."""
        return self

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from existing and newly arriving files."""
        return (
            spark.readStream.schema(schemas.TOPIC)
            .options(**self.options)
            .parquet(self.path)
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer for ``key``/``value`` rows."""
        return messages.writeStream.format("parquet").options(
            path=self.path, **self.options
        )

    def read_published(self, spark: SparkSession) -> DataFrame:
        """Read the messages written by ``stream_writer`` so far."""
        return spark.read.schema("key binary, value binary").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def stream_after(
    topic: Topic, spark: SparkSession, offsets: Mapping[int, int]
) -> DataFrame:
    """Stream records after each partition's given offset. Unlisted partitions are read in full."""
    offset_map = F.create_map(
        *[F.lit(n).cast("bigint") for pair in offsets.items() for n in pair]
    )
    last_offset = offset_map[F.col("kafka_partition")] if offsets else F.lit(None)
    records = topic.from_the_start().read_stream(spark)
    return records.filter(F.coalesce(F.col("kafka_offset") > last_offset, F.lit(True)))
