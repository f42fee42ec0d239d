"""Snapshot input for the built-in jobs, with one ``<table>.parquet`` file or directory per table.

A lake's base path is also accepted for the tables it contains. In that case, the storage format
comes from the session's ``FORMAT_SETTING``.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barolake import schemas
from barolake.functions.clock import timestamp_literal, utc_date
from barolake.sources.folders import Folder
from barolake.sources.tables import BRONZE_NAME, PARQUET, SILVER_NAME, Lake, Table


@dataclass(frozen=True)
class SnapshotTable:
    """A snapshot table and its optional lake table name. Reads fail if the table is missing."""

    name: str
    schema: StructType
    name_in_lake: str | None = None

    def read(
        self, spark: SparkSession, data_dir: str, since: datetime | None = None
    ) -> DataFrame:
        """Read the table as a batch. If it is date-partitioned, prune dates before ``since``."""
        location = self._location(spark, data_dir)
        df = spark.read.load(location.uri, self._format(location), self.schema)
        if since is not None and "event_date" in df.columns:
            df = df.filter(F.col("event_date") >= utc_date(timestamp_literal(since)))
        return df.select(*self.schema.names)

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream directly from its files."""
        file_format = self._format(self._location(spark, data_dir))
        df = spark.readStream.load(
            self.stream_path(spark, data_dir), file_format, self.schema
        )
        return df.select(*self.schema.names)

    def stream_path(self, spark: SparkSession, data_dir: str) -> str:
        """Return the file stream source path. Spark only accepts a single file as a glob."""
        location = self._location(spark, data_dir)
        parent, name = location.uri.rsplit("/", 1)
        return f"{parent}/{{{name}}}" if location.is_file() else location.uri

    def is_table(self, table: Table, data_dir: str) -> bool:
        """Return whether this table in ``data_dir`` has the same location as ``table``."""
        return self._location(table.lake.spark, data_dir).is_same_as(table.folder)

    def copy_to(self, table: Table, data_dir: str) -> None:
        """Overwrite ``table`` with this table's rows. The source and target paths must differ."""
        if self.is_table(table, data_dir):
            raise ValueError(
                f"cannot copy {table.folder.uri} onto itself; choose another base"
            )
        table.finish_rewrite()
        table.replace(self.read(table.lake.spark, data_dir), regroup=False)

    def _location(self, spark: SparkSession, data_dir: str) -> Folder:
        for name in filter(None, (f"{self.name}.parquet", self.name_in_lake)):
            if (location := Folder(spark, data_dir) / name).exists():
                return location
        raise FileNotFoundError(f"there is no table {self.name} in {data_dir}")

    def _format(self, location: Folder) -> str:
        is_export = location.uri.endswith(".parquet")
        return PARQUET if is_export else Lake.at(location.spark, location.uri).format


TOPIC_MESSAGES = SnapshotTable("topic_messages", schemas.TOPIC)
TOPIC_ARCHIVE = SnapshotTable("topic_archive", schemas.TOPIC)
BRONZE_MESSAGES = SnapshotTable("bronze_messages", schemas.BRONZE, BRONZE_NAME)
SENSOR_READINGS = SnapshotTable("sensor_readings", schemas.SILVER, SILVER_NAME)
CHIP_LIMITS = SnapshotTable("chip_limits", schemas.CHIP_LIMITS)
FAULT_REVIEWS = SnapshotTable("fault_reviews", schemas.FAULT_REVIEWS)
