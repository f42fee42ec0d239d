"""Named downstream consumers of the bronze and silver tables, run alongside the application."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql.streaming import StreamingQuery

from barolake.sources.tables import Lake, Table
from barolake.streaming import alerts, chips, forecasts, incidents, layers, windows
from barolake.streaming.sinks import AVAILABLE_NOW, Trigger
from barolake.streaming.supervision import finish, supervised, await_any_termination

# Takes a streaming DataFrame, the lake and an optional trigger.
StreamStarter = Callable[..., StreamingQuery]

BRONZE_CONSUMERS: dict[str, StreamStarter] = {
    "distinct_readings": chips.start_deduplication,
    "latest_state": chips.start_latest_state,
    "ontime_averages": windows.start_ontime_averages,
    "untimely_messages": windows.start_untimely_messages,
    "silence_alerts": alerts.start_silence_alerts,
    "scored_readings": forecasts.start_scoring,
}
SILVER_CONSUMERS: dict[str, StreamStarter] = {
    "batch_audit": layers.start_audit,
    "chip_sessions": chips.start_sessions,
    "sliding_averages": windows.start_sliding_averages,
    "sustained_alerts": alerts.start_sustained_alerts,
    "incident_context": incidents.start_incident_context,
    "model_refresh": forecasts.start_model_refresh,
}
CONSUMERS = BRONZE_CONSUMERS | SILVER_CONSUMERS


def run_consumers(
    lake: Lake,
    names: Sequence[str],
    trigger: Trigger | None = None,
    table_options: Mapping[str, str] | None = None,
) -> None:
    """Run the named consumers until one stops, or with ``AVAILABLE_NOW`` until all have caught up.

    If ``trigger`` is omitted, each consumer uses its own default trigger.
    """
    with supervised() as queries:
        for name in names:
            table = lake.bronze if name in BRONZE_CONSUMERS else lake.silver
            table.create()
            _require_same_generation(lake, name, table)
            source_df = table.read_stream(**(table_options or {}))
            queries.append(
                CONSUMERS[name](source_df, lake, *[trigger] if trigger else [])
            )
        if trigger == AVAILABLE_NOW:
            finish(*queries)
        else:
            await_any_termination(queries)


def _require_same_generation(lake: Lake, name: str, source: Table) -> None:
    """Raise if the source was rebuilt since the consumer first ran, to avoid double counting."""
    marker_dir = lake.checkpoints / "followed" / name
    if marker_dir.names() not in ([], [str(source.generation)]):
        raise ValueError(
            f"{source.name} was rebuilt since {name} began to follow it; to start that stream "
            f"over, remove its table, its checkpoint and {marker_dir.uri}"
        )
    (marker_dir / str(source.generation)).create()
