"""Replay stored rows as a stream of predefined micro-batches, for backfills and dry runs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import timestamp_literal
from barolake.sources.folders import Folder
from barolake.sources.scratch import (
    get_shared_folder,
    temporary_folder,
    unsorted_writes,
)


@dataclass(frozen=True)
class StagedBatches:
    """Batches staged for replay. Iterating moves them into ``inbox`` one at a time."""

    waiting: Folder
    inbox: Folder

    @property
    def pattern(self) -> str:
        """Glob pattern for reading the delivered batches as a file stream."""
        return (self.inbox / "*").uri

    def __iter__(self) -> Iterator[int]:
        for index in sorted(
            int(name.removeprefix("delivery=")) for name in self.waiting.names()
        ):
            self.deliver(index)
            yield index

    def deliver(self, index: int) -> None:
        """Move one batch into ``inbox``. An empty batch is delivered as an empty directory."""
        batch_folder = self.waiting / f"delivery={index}"
        batch_folder.create()
        batch_folder.move_to(self.inbox / str(index))


@contextmanager
def staged(rows: DataFrame, delivery: Column) -> Iterator[StagedBatches]:
    """Temporarily stage ``rows`` partitioned by ``delivery``, a non-null integer batch index.

    Staging uses one parallel write with no shuffle or sort, so a batch may span many files.
    """
    with temporary_folder(get_shared_folder(rows.sparkSession), "replay") as folder:
        batches = StagedBatches(folder / "waiting", folder / "inbox")
        writer = rows.withColumn("delivery", delivery).write.partitionBy("delivery")
        with unsorted_writes(rows.sparkSession):
            writer.parquet(batches.waiting.uri)
        batches.inbox.create()
        yield batches


def replay(rows: DataFrame, delivery: Column) -> Iterator[DataFrame]:
    """Deliver ``rows`` one batch at a time, yielding a streaming DataFrame after each batch.

    Run the job on each yielded stream with ``AVAILABLE_NOW``. It resumes from its checkpoint and
    processes the new files as one micro-batch.
    """
    with staged(rows, delivery) as batches:
        for _ in batches:
            yield rows.sparkSession.readStream.schema(rows.schema).parquet(
                batches.pattern
            )


def split_at_times(
    cutoffs: Sequence[datetime], time_col: str = "event_timestamp"
) -> Column:
    """Return a batch index that increments at each cutoff. Null timestamps go in batch 0."""
    cutoff_flags = (
        F.when(F.col(time_col) >= timestamp_literal(cutoff), 1).otherwise(0)
        for cutoff in cutoffs
    )
    return sum(cutoff_flags, F.lit(0))


def split_at_midpoint(rows: DataFrame, time_col: str) -> Column:
    """Return a batch index that splits ``rows`` in two at the midpoint of their time range."""
    micros = F.unix_micros(time_col)
    midpoint = rows.agg((F.min(micros) + F.max(micros)) / 2).first()[0]
    return F.when(micros > F.lit(midpoint), 1).otherwise(0)
