"""Streaming sinks and trigger helpers."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barolake.sources.folders import Folder
from barolake.sources.tables import Table
from barolake.sources.topics import FolderTopic, Topic

Trigger = Mapping[str, str | bool]
BatchHandler = Callable[[DataFrame, int], None]

SMALL_STATE_PARTITIONS = 4
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTING_LOCK = threading.Lock()

_log = logging.getLogger(__name__)


def every(seconds: float) -> Trigger:
    """Return a processing-time trigger with the given interval."""
    return {"processingTime": f"{int(seconds * 1000)} milliseconds"}


DEFAULT_TRIGGER = every(5)
AVAILABLE_NOW: Trigger = {"availableNow": True}


def append_stream(
    rows: DataFrame, table: Table, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append a stream to the table with exactly-once semantics."""
    require_stream(rows)
    require_matching_checkpoint(table, table.checkpoint)
    writer = _writer(table.conform(rows), table.checkpoint, trigger).format(
        table.lake.format
    )
    if table.layout:
        writer = writer.partitionBy(table.layout.name)
    return writer.start(table.folder.uri)


def append_stream_to_batch_table(
    rows: DataFrame, table: Table, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append a stream to a batch-loaded table, whose files a file sink metadata log would hide."""
    return (
        _writer(rows, table.checkpoint, trigger)
        .foreachBatch(table.append_files)
        .start()
    )


def overwrite_stream(
    rows: DataFrame,
    table: Table,
    trigger: Trigger = DEFAULT_TRIGGER,
    audit: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Overwrite the table with the complete result of a streaming aggregation after each batch.

    The result is written as a single file, so it should not grow with fleet size.
    """

    def overwrite_table(result_df: DataFrame, _: int) -> None:
        table.swap(result_df.repartition(1), audit)

    writer = _writer(rows, table.checkpoint, trigger).outputMode("complete")
    return writer.foreachBatch(overwrite_table).start()


def publish_stream(
    messages: DataFrame,
    topic: Topic,
    checkpoint: Folder,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish a stream of ``key`` and ``value`` rows to a topic."""
    require_stream(messages)
    if isinstance(topic, FolderTopic):
        require_matching_checkpoint(Folder(checkpoint.spark, topic.path), checkpoint)
    writer = topic.stream_writer(messages).option("checkpointLocation", checkpoint.uri)
    return writer.trigger(**trigger).start()


def for_each_batch(
    rows: DataFrame,
    table: Table,
    handler: BatchHandler,
    trigger: Trigger = DEFAULT_TRIGGER,
    checkpoint: Folder | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``handler``, which writes ``table`` and may be retried."""
    checkpoint = checkpoint or table.checkpoint
    writer = _writer(rows, checkpoint, trigger).outputMode(mode)
    require_matching_checkpoint(table, checkpoint)
    return writer.foreachBatch(handler).start()


def append_if_any(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently. Empty batches are skipped, so they never create the table."""
    row_count = table.append_batch_unless_empty(rows, batch_id)
    _log.info("batch %d added %d rows to %s", batch_id, row_count, table.name)


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Limit the number of state store partitions for streams started in this block.

    Every state partition writes files in every batch, and a cluster session has thousands of
    shuffle partitions. State that does not grow with fleet size needs only a few. Spark reads the
    count from the session config when a stream first starts and has no per-query option.
    """
    with _SETTING_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(
            _SHUFFLE_PARTITIONS, min(int(original_partitions), SMALL_STATE_PARTITIONS)
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def require_stream(rows: DataFrame) -> None:
    """Raise ``ValueError`` if ``rows`` is not a streaming DataFrame."""
    if not rows.isStreaming:
        raise ValueError("a streaming DataFrame is required")


def require_matching_checkpoint(output: Table | Folder, checkpoint: Folder) -> None:
    """Raise ``ValueError`` if the output already contains data but the checkpoint is new.

    Batch IDs are scoped to a checkpoint. A new checkpoint restarts at 0, so its batches would be
    treated as retries and would either silently overwrite existing batches or be skipped.
    """
    if not (checkpoint / "metadata").exists() and not output.is_empty():
        raise ValueError(
            f"the stream's output holds data but there is no checkpoint at {checkpoint.uri}; "
            "restore the checkpoint, recover the lake, or write to a new location"
        )


def _writer(rows: DataFrame, checkpoint: Folder, trigger: Trigger) -> DataStreamWriter:
    require_stream(rows)
    return rows.writeStream.option("checkpointLocation", checkpoint.uri).trigger(
        **trigger
    )
