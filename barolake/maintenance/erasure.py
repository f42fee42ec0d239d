"""Process erasure requests for chips, whose readings can reveal people's locations and habits."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from barolake.functions.clock import FIVE_MINUTES, floor_time
from barolake.maintenance.fields import extended_silver_table
from barolake.operators.averages import window_averages
from barolake.operators.decode import decode
from barolake.operators.joins import join_skewed
from barolake.operators.readings import CHIP_KEY
from barolake.sources.scratch import passing_steps
from barolake.sources.tables import Lake, Table


def erase_chips(lake: Lake, request: DataFrame) -> None:
    """Delete each ``chip_id`` in ``request`` from bronze, silver and anomalies, and correct gold.

    Other chips' anomalies are unaffected, so only the means of the affected windows are recomputed.
    Silver identifies those windows and is therefore updated last, so a rerun can complete an
    interrupted erasure. For a lake with streaming sinks, see ``TelemetryApp.recover``.
    """
    silver = extended_silver_table(lake)
    tables = lake.gold, lake.anomalies, lake.bronze, silver
    if any(table.is_file_sink for table in tables):
        raise ValueError(
            "streams append to this lake; erase the chips while recovering it"
        )
    for table in tables:
        table.finish_rewrite()

    with passing_steps(lake.spark) as step:
        chips = step(_get_requested_chips(request))
        window_start = floor_time("event_timestamp", FIVE_MINUTES).alias("window_start")
        readings = silver.read().select("*", window_start)
        windows = step(
            join_skewed(readings, chips, CHIP_KEY, "left_semi")
            .select(window_start)
            .distinct()
        )
        if not windows.isEmpty():
            retained = join_skewed(readings, chips, CHIP_KEY, "left_anti")
            corrected = window_averages(
                join_skewed(retained, windows, ["window_start"], "left_semi")
            )
            unaffected = lake.gold.read().join(windows, "window_start", "left_anti")
            lake.gold.swap(
                step(unaffected.unionByName(corrected.select(*unaffected.columns)))
            )
        _erase_from_table(lake.anomalies, chips)
        _erase_from_table(lake.bronze, chips, _with_chip)
        _erase_from_table(silver, chips)


def exclude_chips(bronze: DataFrame, request: DataFrame) -> DataFrame:
    """Filter out bronze rows whose decoded ``chip_id`` is in ``request``."""
    return join_skewed(
        _with_chip(bronze), _get_requested_chips(request), CHIP_KEY, "left_anti"
    ).drop(*CHIP_KEY)


def _with_chip(bronze: DataFrame) -> DataFrame:
    return decode(bronze, keep=bronze.columns).select(*CHIP_KEY, *bronze.columns)


def _get_requested_chips(request: DataFrame) -> DataFrame:
    return request.select(*CHIP_KEY).dropna().distinct()


def _erase_from_table(
    table: Table,
    chips: DataFrame,
    with_chip_id: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Delete the chips' rows by rewriting the affected partitions, or the whole table if unpartitioned."""
    df, partitions = table.read(), None
    rows_to_delete = join_skewed(with_chip_id(df), chips, CHIP_KEY, "left_semi")
    if rows_to_delete.isEmpty():
        return
    if table.layout:
        partitions = table.partitions_of(rows_to_delete)
        df = table.read_partitions(partitions)
    table.rewrite(
        join_skewed(with_chip_id(df), chips, CHIP_KEY, "left_anti"),
        partitions,
        regroup=False,
    )
