"""Maintain a table of window means incrementally, without reprocessing earlier batches."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from barolake.functions.clock import DAY
from barolake.operators.joins import join_null_safe
from barolake.operators.totals import means_from_totals, totals_schema
from barolake.schemas import STRING, TIMESTAMP, schema
from barolake.sources.scratch import passing_steps
from barolake.sources.tables import Lake, Table, by_period


@dataclass(frozen=True)
class StoredMeans:
    """Sums and counts per key and window, with the applied batch IDs tracked in ``deliveries``.

    Partitions span one ``period`` and each batch rewrites those it affects, so use a short period
    for a large fleet. The period cannot change once the table exists. A stream only replays its
    latest batch, so a ``streamed`` table keeps just the last batch ID for each window.
    """

    lake: Lake
    name: str
    means: Sequence[str]
    keys: StructType = field(default_factory=StructType)
    period: timedelta = DAY
    streamed: bool = False

    @property
    def table(self) -> Table:
        """The underlying table of totals."""
        key_schema = schema(self.keys, window_start=TIMESTAMP)
        table_schema = schema(
            key_schema, totals_schema(self.means), deliveries=ArrayType(STRING)
        )
        return self.lake.table(
            self.name, table_schema, by_period("window_start", self.period)
        )

    def read(self) -> DataFrame:
        """Compute the current means from the stored totals."""
        key_cols = *self.keys.names, "window_start"
        return self.table.read().select(
            *key_cols, "readings", *means_from_totals(self.means), "deliveries"
        )

    def add(self, totals: DataFrame, batch_id: str) -> None:
        """Merge a batch's totals, one row per key and window, skipping windows that already include it.

        Batches may arrive in any order, and retries are idempotent even after a partial write.
        Only the windows in the batch are recomputed.
        """
        table = self.table
        key_cols = [*self.keys.names, "window_start"]
        previous = F.col("before")
        new_ids = F.array(F.lit(batch_id))
        merged_totals = {
            name: F.coalesce(F.col(name) + previous[name], name, previous[name])
            for name in totals_schema(self.means).names
        }
        retained_ids = (
            F.array()
            if self.streamed
            else F.coalesce(previous["deliveries"], F.array())
        )
        with passing_steps(self.lake.spark) as step:
            totals = step(totals)
            stored = join_null_safe(
                table.read_touched(totals), totals, key_cols, "left_semi"
            )
            stored = stored.select(*key_cols, F.struct("*").alias("before"))
            updated = (
                join_null_safe(totals, stored, key_cols, "left")
                .filter(
                    previous.isNull()
                    | ~F.array_contains(previous["deliveries"], batch_id)
                )
                .withColumns(
                    merged_totals | {"deliveries": F.concat(retained_ids, new_ids)}
                )
            )
            table.upsert(step(updated.drop("before")), key_cols)
