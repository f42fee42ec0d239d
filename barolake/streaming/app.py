"""The end-to-end telemetry pipeline as a single application.

    topic -> bronze -> silver -+-> gold
                               +-> anomalies

Each arrow is a streaming query with its own checkpoint. The queries share only the tables.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barolake.functions.rules import DEFAULT_LIMITS, Limits, anomaly_rules
from barolake.maintenance.bronze import preview_catch_up
from barolake.maintenance.erasure import exclude_chips
from barolake.sources.tables import Lake, Table
from barolake.sources.topics import Topic
from barolake.streaming.anomalies import (
    ANOMALY_TRIGGER,
    start_anomalies,
    start_anomalies_with_lookback,
)
from barolake.streaming.layers import (
    recovered_offsets_table,
    recovered_records_table,
    start_bronze,
    start_gold,
    start_silver,
)
from barolake.streaming.sinks import AVAILABLE_NOW, DEFAULT_TRIGGER, Trigger
from barolake.streaming.supervision import finish, supervised, await_any_termination


@dataclass(frozen=True)
class TelemetryApp:
    """Four streaming queries that load ``source`` into the core tables of a possibly empty lake.

    ``checkpoint_location`` overrides the anomaly detector's checkpoint location; all other
    checkpoints are stored in the lake. ``lookback`` enables detection across batch boundaries.
    ``table_options`` are passed to the bronze and silver readers, e.g. ``maxBytesPerTrigger`` to
    process a large backlog in bounded batches.
    """

    source: Topic
    lake: Lake
    checkpoint_location: str | None = None
    lookback: bool = False
    limits: Limits = DEFAULT_LIMITS
    table_options: Mapping[str, str] = field(default_factory=dict)

    def run(self, trigger: Trigger | None = None) -> None:
        """Run until any query terminates, then stop the others and raise its error, if any."""
        with self.running(trigger) as queries:
            await_any_termination(queries)

    def catch_up(self) -> None:
        """Process all available data stage by stage, then return. Suitable for scheduled jobs."""
        finish(start_bronze(self.source, self.lake, AVAILABLE_NOW))
        self.derive()

    def derive(self) -> None:
        """Bring silver, gold and anomalies up to date with bronze, then return."""
        self._create_inputs()
        finish(self._start_silver(AVAILABLE_NOW))
        with supervised() as queries:
            queries.append(self._start_gold(AVAILABLE_NOW))
            queries.append(self._start_anomalies(AVAILABLE_NOW))
            finish(*queries)

    def rebuild(self) -> None:
        """Backfill the three derived tables from all of bronze. The application must be stopped.

        This runs the application's own queries from new checkpoints, so it can be restarted
        normally afterwards. Rerun the backfill if it is interrupted.
        """
        self._start_derived_over()
        self.derive()

    def recover(self, erase: DataFrame | None = None) -> None:
        """Recover a stopped application from checkpoint loss so that it can be restarted.

        Bronze and the records still on the topic are merged, deduplicated and staged. All four
        queries then replay these records and resume from the topic after their offsets. Chips
        listed in ``erase`` are excluded. Rerun the recovery if it is interrupted.
        """
        lake = self.lake
        generation = self.lake.bronze.generation + 1
        existing_df = lake.bronze.read().union(
            recovered_records_table(lake, generation - 1).read()
        )
        offsets = recovered_offsets_table(lake, generation - 1).read()
        merged_df = preview_catch_up(
            existing_df, self.source.read(lake.spark), self.source.name, offsets
        )
        offsets = offsets.union(merged_df.select(*offsets.columns)).groupBy(
            "kafka_partition"
        )
        recovered_offsets_table(lake, generation).replace(
            offsets.agg(F.max("kafka_offset").alias("kafka_offset"))
        )
        retained_df = merged_df if erase is None else exclude_chips(merged_df, erase)
        recovered_records_table(lake, generation).replace(retained_df)

        self._start_derived_over()
        lake.bronze.start_over()
        finish(start_bronze(self.source, lake, AVAILABLE_NOW))
        for replayed_generation in range(1, generation + 1):
            recovered_records_table(lake, replayed_generation).clear()
        self.derive()

    @contextmanager
    def running(self, trigger: Trigger | None = None) -> Iterator[list[StreamingQuery]]:
        """Run all four queries within a ``with`` block, yielding them in dependency order."""
        self._create_inputs()
        with supervised() as queries:
            queries.append(
                start_bronze(self.source, self.lake, trigger or DEFAULT_TRIGGER)
            )
            queries.append(self._start_silver(trigger or DEFAULT_TRIGGER))
            queries.append(self._start_gold(trigger or DEFAULT_TRIGGER))
            queries.append(self._start_anomalies(trigger or ANOMALY_TRIGGER))
            yield queries

    def _start_derived_over(self) -> None:
        # Reset downstream tables first so that no checkpoint refers to a replaced source table.
        for table in (self.lake.anomalies, self.lake.gold, self.lake.silver):
            table.start_over()

    def _create_inputs(self) -> None:
        self.lake.bronze.create()
        self.lake.silver.create()

    def _follow(self, table: Table) -> DataFrame:
        return table.read_stream(**self.table_options)

    def _start_silver(self, trigger: Trigger) -> StreamingQuery:
        return start_silver(self._follow(self.lake.bronze), self.lake, trigger)

    def _start_gold(self, trigger: Trigger) -> StreamingQuery:
        return start_gold(self._follow(self.lake.silver), self.lake, trigger)

    def _start_anomalies(self, trigger: Trigger) -> StreamingQuery:
        start_query = (
            start_anomalies_with_lookback if self.lookback else start_anomalies
        )
        readings = self._follow(self.lake.silver)
        rules = anomaly_rules(self.limits)
        return start_query(
            readings, self.lake, trigger, self.checkpoint_location, rules
        )
