"""Lake tables under a base path, and the write operations that jobs use on them.

A table is either a plain folder of Parquet or ORC files that any reader can open, or a Delta table
if that connector is installed. Only Spark's own writers replace stored files, and all changes are
safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from barolake import schemas
from barolake.functions.clock import period_index, utc_date
from barolake.operators.joins import join_null_safe
from barolake.sources.folders import Folder
from barolake.sources.scratch import (
    materialize,
    create_session_folder,
    temporary_folder,
    unsorted_writes,
)

PARQUET = "parquet"
ORC = "orc"
DELTA = "delta"

# Session config keys that set the lake storage format and layout for the built-in jobs.
FORMAT_SETTING = "spark.barolake.format"
BY_DATE_SETTING = "spark.barolake.silverByDate"

BRONZE_NAME = "sensor_readings_raw"
SILVER_NAME = "sensor_readings_silver"
GOLD_NAME = "sensor_readings_aggregates"
ANOMALIES_NAME = "sensor_readings_anomalies"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of join keys to broadcast to avoid shuffling the stored rows.
MAX_BROADCAST_KEYS = 500_000

# Staging folder markers: full-table overwrite, staging complete, and already published.
_WHOLE = "_WHOLE"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class PartitionLayout:
    """A partition column, the expression that derives it, and the sort order after rebalancing."""

    name: str
    data_type: DataType
    value: Callable[[], Column]
    order: Sequence[str] = ()


def by_date(
    time: str = "event_timestamp", order: Sequence[str] = ()
) -> PartitionLayout:
    """Partition by the UTC date of a timestamp column."""
    return PartitionLayout("event_date", schemas.DATE, lambda: utc_date(time), order)


def by_period(time: str, width: timedelta) -> PartitionLayout:
    """Partition by epoch-aligned period. Shorter periods mean less data rewritten per update."""
    return PartitionLayout("period", schemas.LONG, lambda: period_index(time, width))


def by_offset(block: int = 1_000_000) -> PartitionLayout:
    """Partition by Kafka offset range, so that duplicates of a record are co-located."""
    return PartitionLayout(
        "offset_block", schemas.LONG, lambda: F.floor(F.col("kafka_offset") / block)
    )


def by_column(name: str, data_type: DataType) -> PartitionLayout:
    """Partition by an existing column of the table."""
    return PartitionLayout(name, data_type, lambda: F.col(name))


def create_single_row_df(
    spark: SparkSession, schema: StructType, **values: object
) -> DataFrame:
    """Build a single-row DataFrame with ``schema`` in the JVM. Unspecified columns are null."""
    columns = [
        F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
        for f in schema.toNullable()
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema``, which the optimizer prunes from any plan."""
    return create_single_row_df(spark, schema).limit(0)


@dataclass(frozen=True)
class Lake:
    """A base path, given as any Hadoop URI, and the storage format of the tables under it.

    Setting ``silver_layout`` to ``by_date()`` enables partition pruning for jobs on recent
    readings. All writers and streaming readers of silver must use the same layout.
    """

    spark: SparkSession
    base: str
    format: str = PARQUET
    silver_layout: PartitionLayout | None = None
    checkpoint_base: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, base: str | None) -> Lake:
        """Return the lake at ``base`` using the session config, or a scratch lake for ``None``."""
        if base is None:
            return cls.scratch(spark)
        layout = (
            by_date() if spark.conf.get(BY_DATE_SETTING, "false") == "true" else None
        )
        return cls(spark, base, spark.conf.get(FORMAT_SETTING, PARQUET), layout)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared folder, deleted on application exit."""
        return cls(spark, create_session_folder(spark, "lake").uri)

    @property
    def folder(self) -> Folder:
        """The lake's base folder."""
        return Folder(self.spark, self.base)

    @property
    def checkpoints(self) -> Folder:
        """The default root folder for streaming checkpoints."""
        return Folder(
            self.spark, self.checkpoint_base or (self.folder / "_checkpoint").uri
        )

    @property
    def bronze(self) -> Table:
        """All raw broker records, with the payload as a string."""
        return self.table(BRONZE_NAME, schemas.BRONZE)

    @property
    def silver(self) -> Table:
        """One typed reading for each bronze row."""
        return self.table(SILVER_NAME, schemas.SILVER, self.silver_layout)

    @property
    def gold(self) -> Table:
        """Fleet-wide five-minute averages."""
        return self.table(GOLD_NAME, schemas.GOLD)

    @property
    def anomalies(self) -> Table:
        """The flagged readings with their features."""
        return self.table(ANOMALIES_NAME, schemas.ANOMALIES)

    def table(
        self, name: str, schema: StructType, layout: PartitionLayout | None = None
    ) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self, name, schema, layout)

    def save(self, name: str, rows: DataFrame) -> Table:
        """Overwrite the named table with ``rows`` and return it."""
        table = self.table(name, rows.schema)
        table.replace(rows)
        return table


@dataclass(frozen=True)
class Table:
    """A table with a declared schema. Reads and writes are projected to exactly its columns."""

    lake: Lake
    name: str
    schema: StructType
    layout: PartitionLayout | None = None

    @property
    def folder(self) -> Folder:
        """The folder containing the table's data files."""
        return self.lake.folder / self.name

    @property
    def checkpoint(self) -> Folder:
        """The checkpoint folder of the streaming query that writes this table."""
        return self.lake.checkpoints / self.versioned(self.name)

    @property
    def generation(self) -> int:
        """The number of times the table has been reset with ``start_over``."""
        return len(self._generations.names())

    @property
    def is_file_sink(self) -> bool:
        """Whether the table is a streaming file sink, whose metadata log lists its files."""
        return (self.folder / "_spark_metadata").exists()

    @property
    def is_transactional(self) -> bool:
        """Whether the format has its own transaction log and schema."""
        return self.lake.format == DELTA

    def versioned(self, name: str) -> str:
        """Return the checkpoint name for the table's current generation."""
        return f"{name}.{generation}" if (generation := self.generation) else name

    def partitioned(self, layout: PartitionLayout) -> Table:
        """Return a handle to the same table with a different partition layout."""
        return self.lake.table(self.name, self.schema, layout)

    def create(self) -> None:
        """Create an empty table if none exists, so that a streaming read can start."""
        if self.is_transactional:
            self._writer(empty(self.lake.spark, self.schema)).mode("ignore").save(
                self.folder.uri
            )
        else:
            self.folder.create()

    def is_empty(self) -> bool:
        """Return whether nothing has been written since ``create``."""
        return (
            self.read().isEmpty() if self.is_transactional else self.folder.is_empty()
        )

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist."""
        # During a swap, the data is temporarily in the interim folder.
        for folder in (self.folder, self._interim, self.folder):
            if folder.exists():
                return self._reader().load(folder.uri).select(*self.schema.names)
        return empty(self.lake.spark, self.schema)

    def snapshot(self) -> DataFrame:
        """Materialize a consistent snapshot, retrying if ``swap`` replaces the table mid-read."""
        while True:
            files = self.folder.names()
            try:
                snapshot_df = materialize(self.read())
            except (PySparkException, Py4JJavaError):
                if self.folder.names() == files:
                    raise
            else:
                if self.folder.names() == files:
                    return snapshot_df

    def partitions(self) -> list[str]:
        """List the existing partition values as they appear in the folder names."""
        return self._partitions_in(self.folder)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``, at most one per target folder."""
        return {
            row[0] for row in rows.select(self._partition_name).distinct().collect()
        }

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing or opening any other folder."""
        if self.is_transactional and self.folder.exists():
            partition_col = F.coalesce(
                F.col(self.layout.name).cast("string"), F.lit(NULL_PARTITION)
            )
            df = (
                self._reader()
                .load(self.folder.uri)
                .filter(partition_col.isin(list(partitions)))
            )
            return df.select(*self.schema.names)
        folders = (self._partition(self.folder, value) for value in partitions)
        if not (paths := [folder.uri for folder in folders if folder.exists()]):
            return empty(self.lake.spark, self.schema)
        return (
            self._reader()
            .load(paths, basePath=self.folder.uri)
            .select(*self.schema.names)
        )

    def read_touched(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions affected by ``rows``.

        In-place updates start with this read, so any interrupted rewrite is completed first.
        """
        self.finish_rewrite()
        return self.read_partitions(
            self.partitions_of(rows) if self.folder.exists() else ()
        )

    def join_by_partition(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Join ``partitions`` (by default, those affected by ``lookup_df``) to ``lookup_df``.

        The join is null-safe, and the join keys must determine the partition. Partitions with the
        fewest lookup rows use a broadcast join, and only the rest are shuffled. A large batch with
        a few late rows therefore does not shuffle the historical partitions those rows belong to.
        """
        counts = dict(lookup_df.groupBy(self._partition_name).count().collect())
        names = sorted(
            counts if partitions is None else partitions, key=lambda n: counts.get(n, 0)
        )
        running_totals = accumulate(counts.get(name, 0) for name in names)
        num_broadcast = sum(total <= MAX_BROADCAST_KEYS for total in running_totals)
        broadcast_partitions = names[:num_broadcast]
        shuffle_partitions = names[num_broadcast:]
        broadcast_df = F.broadcast(
            lookup_df.filter(self._partition_name.isin(broadcast_partitions))
        )
        joined_df = join_null_safe(
            self.read_partitions(broadcast_partitions), broadcast_df, keys, how
        )
        if not shuffle_partitions:
            return joined_df
        shuffle_df = lookup_df.filter(self._partition_name.isin(shuffle_partitions))
        return joined_df.union(
            join_null_safe(
                self.read_partitions(shuffle_partitions), shuffle_df, keys, how
            )
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream the existing rows and later appends. ``options`` can limit micro-batch size."""
        reader = self.lake.spark.readStream.format(self.lake.format).options(**options)
        if not self.is_transactional:
            reader = reader.schema(self._stored_schema)
        return reader.load(self.folder.uri).select(*self.schema.names)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the schema's columns from ``rows`` and add the partition column, if any."""
        rows = rows.select(*self.schema.names)
        return (
            rows.withColumn(self.layout.name, self.layout.value())
            if self.layout
            else rows
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._check_not_a_file_sink()
        self._writer(rows).mode("append").save(self.folder.uri)

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, keyed by ``batch_id``."""
        writer = self._writer(rows, regroup=False)
        if self.is_transactional:
            writer = writer.options(
                txnAppId=self.versioned(self.name), txnVersion=batch_id
            )
            writer.mode("append").save(self.folder.uri)
        elif self.layout is None:
            writer.mode("overwrite").save((self.folder / f"batch_id={batch_id}").uri)
        else:
            writer = self.conform(rows).withColumn("batch_id", F.lit(batch_id)).write
            writer = writer.format(self.lake.format).partitionBy(
                self.layout.name, "batch_id"
            )
            self._overwrite(writer, "dynamic")

    def append_batch_unless_empty(self, rows: DataFrame, batch_id: int) -> int:
        """Append like ``append_batch``, skipping empty batches, and return the row count.

        ``rows`` is evaluated once into a staging folder, which is usually moved into the table.
        """
        with temporary_folder(self._staging, "batch") as staging:
            staged = staging / "rows"
            target = self.folder / f"batch_id={batch_id}"
            rows.select(*self.schema.names).write.save(staged.uri, self._file_format)
            staged_df = self.lake.spark.read.load(
                staged.uri, self._file_format, self.schema
            )
            row_count = staged_df.count()
            if row_count and (self.is_transactional or self.layout or target.exists()):
                self.append_batch(staged_df, batch_id)
            elif row_count:
                self.folder.create()
                staged.move_to(target)
        return row_count

    def compact_batches(self) -> None:
        """Compact the folders written by ``append_batch`` in a table with no partition layout.

        The latest batch keeps its own folder because the stream may still retry it. The stream must
        be stopped, and an interrupted compaction must be rerun before the stream is restarted.
        """
        batch_schema = schemas.schema(self.schema, batch_id=schemas.LONG)
        table = self.lake.table(
            self.name, batch_schema, by_column("batch_id", schemas.LONG)
        )
        table.finish_rewrite()
        if not self.is_transactional and len(batch_ids := table.partitions()) > 2:
            batch_id = F.col("batch_id")
            compacted_id = F.when(
                batch_id == max(map(int, batch_ids)), batch_id
            ).otherwise(-1)
            table.rewrite(table.read().withColumn("batch_id", compacted_id))

    def append_files(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch like ``append_batch``, but without a per-batch folder.

        Files are staged in the stream's checkpoint folder, and a retry moves any that remain.
        """
        if self.is_transactional:
            self.append_batch(rows, batch_id)
            return
        self._check_not_a_file_sink()
        staged = self.checkpoint / "staged"
        if not (ready_marker := staged / f"{_READY}-{batch_id}").exists():
            self._writer(rows, regroup=False).mode("overwrite").save(staged.uri)
            ready_marker.create()
        staged.move_files_to(self.folder)

    def replace(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite the table with ``rows``, which must not be read from this table.

        ``regroup`` rebalances rows by partition to avoid small files. Disable it to skip that
        shuffle if rows are already clustered, as readings in arrival order are by date.
        """
        with self._writing(rows, regroup):
            self._overwrite(self._writer(rows, regroup), "static")

    def swap(
        self, rows: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table so that concurrent readers see either the old or the new rows.

        The new rows are written to a staging folder, which is then swapped with the table folder.
        ``audit`` runs on the new rows first and can raise an error to block publishing.
        """
        if self.is_transactional:
            if audit:
                audit(rows)
            self.replace(rows)
            return
        self._check_not_a_file_sink()
        staged = self._staging / "_spare"
        interim = self._interim
        if interim.exists():
            interim.move_to(staged if self.folder.exists() else self.folder)
        self._writer(rows).mode("overwrite").save(staged.uri)
        if audit:
            audit(self._reader().load(staged.uri))
        self.folder.create()
        self.folder.move_to(interim)
        staged.move_to(self.folder)
        interim.move_to(staged)

    def start_over(self) -> None:
        """Truncate the table and increment its generation, giving its stream a new checkpoint."""
        (self._generations / str(self.generation + 1)).create()
        self.clear()

    def clear(self) -> None:
        """Truncate the table."""
        if self.is_transactional:
            self.replace(empty(self.lake.spark, self.schema))
        else:
            self._write_no_rows(self.folder)

    def replace_partitions(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        with self._writing(rows, regroup):
            self._overwrite(self._writer(rows, regroup), "dynamic")

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], regroup: bool = True
    ) -> None:
        """Insert ``rows``, replacing all stored rows with matching keys.

        The keys must determine the partition. ``rows`` is evaluated more than once. Without
        ``regroup``, stored rows are shuffled only in partitions with too many changes to broadcast.
        """
        self.finish_rewrite()
        self.rewrite(self._without(rows, keys, rows), (), regroup)

    def substitute(
        self, stale_df: DataFrame, rows: DataFrame, keys: Sequence[str]
    ) -> None:
        """Delete rows matching the keys in ``stale_df`` and insert ``rows``, in any partition."""
        self.finish_rewrite()
        affected_partitions = self.partitions_of(
            stale_df.select(*keys).union(rows.select(*keys))
        )
        self.rewrite(
            self._without(stale_df, keys, rows, affected_partitions),
            affected_partitions,
        )

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        regroup: bool = True,
        once_staged: Callable[[], None] = lambda: None,
    ) -> None:
        """Overwrite the table with ``rows``, which may be read from this table.

        If ``partitions`` is given, only those and the partitions present in ``rows`` are replaced.
        Rows are staged first so that ``finish_rewrite`` can complete an interrupted run. Both call
        ``once_staged`` after the change is committed to staging but before it is published.
        """
        self._check_not_a_file_sink()
        with temporary_folder(self._staging, "rewrite") as staged:
            with self._writing(rows, regroup):
                self._writer(rows, regroup).save(
                    staged.uri, self._file_format, "append"
                )
            if partitions is None:
                (staged / _WHOLE).create()
            for value in partitions or ():
                self._partition(staged, value).create()
            (staged / _READY).create()
            once_staged()
            self._publish(staged)

    def finish_rewrite(self, once_staged: Callable[[], None] = lambda: None) -> None:
        """Publish any rewrite that was interrupted after staging its rows."""
        for name in self._staging.names():
            staged = self._staging / name
            if (staged / _READY).exists() and not (staged / _PUBLISHED).exists():
                once_staged()
                self._publish(staged)

    @property
    def _staging(self) -> Folder:
        return self.lake.folder / "_staging" / self.name

    @property
    def _interim(self) -> Folder:
        return self._staging / "_interim"

    @property
    def _generations(self) -> Folder:
        return self.lake.folder / "_generations" / self.name

    @property
    def _file_format(self) -> str:
        return PARQUET if self.is_transactional else self.lake.format

    @property
    def _partition_name(self) -> Column:
        if self.layout is None:
            raise ValueError(f"table {self.name} needs a layout to be changed in place")
        return F.coalesce(self.layout.value().cast("string"), F.lit(NULL_PARTITION))

    @property
    def _stored_schema(self) -> StructType:
        if self.layout is None or self.layout.name in self.schema.names:
            return self.schema
        return schemas.schema(self.schema, **{self.layout.name: self.layout.data_type})

    def _publish(self, staged: Folder) -> None:
        """Publish staged data, moving new partitions in and overwriting the rest through Spark."""
        reader = self.lake.spark.read.schema(self._stored_schema).format(
            self._file_format
        )
        if (staged / _WHOLE).exists():
            self.replace(reader.load(staged.uri), regroup=False)
        else:
            self.create()
            replacement_paths = []
            for value in self._partitions_in(staged):
                source = self._partition(staged, value)
                target = self._partition(self.folder, value)
                if source.is_empty():
                    self._empty_partition(value)
                elif self.is_transactional or target.exists():
                    replacement_paths.append(source.uri)
                else:
                    source.move_to(target)
            if replacement_paths:
                self.replace_partitions(
                    reader.load(replacement_paths, basePath=staged.uri), False
                )
        (staged / _PUBLISHED).create()

    def _empty_partition(self, value: str) -> None:
        if self.is_transactional:
            predicate = "IS NULL" if value == NULL_PARTITION else f"= '{value}'"
            writer = self._writer(empty(self.lake.spark, self.schema))
            self._overwrite(
                writer.option("replaceWhere", f"{self.layout.name} {predicate}"),
                "static",
            )
        elif not (folder := self._partition(self.folder, value)).is_empty():
            self._write_no_rows(folder)

    def _write_no_rows(self, folder: Folder) -> None:
        # Partition by an arbitrary column so that the empty write produces no data file.
        writer = empty(self.lake.spark, self.schema).write.partitionBy(
            self.schema.names[0]
        )
        writer.save(
            folder.uri, self.lake.format, "overwrite", partitionOverwriteMode="static"
        )

    def _partition(self, folder: Folder, value: str) -> Folder:
        return folder / f"{self.layout.name}={value}"

    def _partitions_in(self, folder: Folder) -> list[str]:
        return [name.partition("=")[2] for name in folder.names() if "=" in name]

    def _reader(self) -> DataFrameReader:
        reader = self.lake.spark.read.format(self.lake.format)
        return reader if self.is_transactional else reader.schema(self._stored_schema)

    def _without(
        self,
        stale_df: DataFrame,
        keys: Sequence[str],
        added: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        retained_df = self.join_by_partition(stale_df, keys, "left_anti", partitions)
        return retained_df.unionByName(added.select(*self.schema.names))

    def _writing(self, rows: DataFrame, regroup: bool) -> AbstractContextManager[None]:
        return (
            unsorted_writes(rows.sparkSession)
            if self.layout and not regroup
            else nullcontext()
        )

    def _writer(self, rows: DataFrame, regroup: bool = True) -> DataFrameWriter:
        rows = self.conform(rows)
        if self.layout is None:
            return rows.write.format(self.lake.format)
        if regroup:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            rows = rows.hint("rebalance", self.layout.name)
            rows = rows.sortWithinPartitions(self.layout.name, *self.layout.order)
        return rows.write.format(self.lake.format).partitionBy(self.layout.name)

    def _overwrite(self, writer: DataFrameWriter, scope: str) -> None:
        self._check_not_a_file_sink()
        writer.option("partitionOverwriteMode", scope).mode("overwrite").save(
            self.folder.uri
        )

    def _check_not_a_file_sink(self) -> None:
        if self.is_file_sink:
            raise ValueError(
                f"table {self.name} is written by a stream, and readers see only the files in that "
                "stream's log; rebuild it from bronze, or use a transactional format"
            )
