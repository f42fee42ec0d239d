"""Streaming inference and retraining for the daily-cycle model."""

import math
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barolake.models.daily_cycle import (
    CHIP_HOUR_SCHEMA,
    CYCLE_SCHEMA,
    aggregate_chip_hours,
    fit_cycles,
    compute_holdout_errors,
    training_summary,
    with_expected_temperature,
)
from barolake.operators.decode import RECORD_KEY, decode
from barolake.operators.readings import select_climate_columns, filter_plausible
from barolake.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIMESTAMP, schema
from barolake.sources.scratch import passing_steps
from barolake.sources.tables import Lake, Table, by_column, create_single_row_df
from barolake.streaming.sinks import DEFAULT_TRIGGER, Trigger, every, for_each_batch

REFRESH_TRIGGER = every(6 * 3600)

SCORED_SCHEMA = schema(
    kafka_partition=INT,
    kafka_offset=LONG,
    chip_id=STRING,
    event_timestamp=TIMESTAMP,
    temp_c=DOUBLE,
    baseline_c=DOUBLE,
    expected_c=DOUBLE,
)
REGISTRY_SCHEMA = schema(
    version=LONG,
    train_hours=LONG,
    test_hours=LONG,
    candidate_mae=DOUBLE,
    champion_version=LONG,
    champion_mae=DOUBLE,
    promoted=BOOLEAN,
)
_HISTORY_SCHEMA = schema(CHIP_HOUR_SCHEMA, batch=LONG)


def model_table(lake: Lake, version: int = 0) -> Table:
    """Return the table that stores the given version of the daily-cycle model."""
    return lake.table(f"daily_cycle_model/v{version}", CYCLE_SCHEMA)


def scored_table(lake: Lake) -> Table:
    """Return the table of plausible live readings with their predicted temperatures."""
    return lake.table("scored_readings", SCORED_SCHEMA)


def start_scoring(
    messages: DataFrame, lake: Lake, trigger: Trigger = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append each plausible reading with the saved model's prediction for its chip and time.

    Each batch uses the current champion model, falling back to version 0 if there is none.
    """
    table = scored_table(lake)

    @lru_cache(maxsize=1)
    def load_model(version: int) -> tuple[DataFrame, float | None]:
        cycles_df = model_table(lake, version).read()
        return cycles_df, training_summary(cycles_df).mean_c

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        cycles_df, mean_c = load_model(get_champion_version(lake) or 0)
        if mean_c is None:
            load_model.cache_clear()
        table.append_batch(
            with_expected_temperature(batch_df, cycles_df, mean_c), batch_id
        )

    readings = filter_plausible(decode(messages, keep=RECORD_KEY))
    input_df = readings.select(*RECORD_KEY, "chip_id", "event_timestamp", "temp_c")
    return for_each_batch(input_df, table, score_batch, trigger)


def registry_table(lake: Lake) -> Table:
    """Return the model registry: candidate MAE, champion MAE and promotion status per version."""
    return lake.table(
        "daily_cycle_registry", REGISTRY_SCHEMA, by_column("version", LONG)
    )


def get_champion_version(lake: Lake, before: int | None = None) -> int | None:
    """Return the latest promoted version, optionally limited to versions below ``before``."""
    promoted_df = registry_table(lake).read().filter("promoted")
    if before is not None:
        promoted_df = promoted_df.filter(F.col("version") < before)
    return promoted_df.agg(F.max("version")).first()[0]


def start_model_refresh(
    readings: DataFrame, lake: Lake, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """For each batch, train a candidate on all earlier batches and promote it if its MAE is lower.

    The new batch is the holdout set for both the candidate and the champion. History is stored as
    hourly sums, so retraining never rereads raw readings. It still scans the full history, hence
    the long default trigger interval. Only promoted models are saved.
    """
    registry = registry_table(lake)
    history = lake.table(
        "daily_cycle_history", _HISTORY_SCHEMA, by_column("batch", LONG)
    )

    def refresh_model(batch_df: DataFrame, version: int) -> None:
        hourly_df = aggregate_chip_hours(batch_df).withColumn(
            "batch", F.lit(version).cast(LONG)
        )
        history.replace_partitions(hourly_df, regroup=False)
        if version == 0:
            return
        history_df = history.read()
        train_df = (
            history_df.filter(F.col("batch") < version)
            .groupBy("chip_id", "hour_start")
            .agg(F.sum("readings").alias("readings"), F.sum("sum_c").alias("sum_c"))
        )
        registry_entry = _train_and_evaluate_candidate(
            lake, version, train_df, history_df.filter(F.col("batch") == version)
        )
        registry.replace_partitions(
            create_single_row_df(lake.spark, REGISTRY_SCHEMA, **registry_entry),
            regroup=False,
        )

    return for_each_batch(
        select_climate_columns(readings), history, refresh_model, trigger
    )


def _train_and_evaluate_candidate(
    lake: Lake, version: int, train_df: DataFrame, test_df: DataFrame
) -> dict[str, object]:
    """Fit a candidate on ``train_df``, save it if promoted, and return its registry entry."""
    with passing_steps(lake.spark) as materialize_step:
        candidate_df = materialize_step(fit_cycles(train_df))
        models = {"candidate_mae": candidate_df}
        champion_version = get_champion_version(lake, before=version)
        if champion_version is not None:
            models["champion_mae"] = model_table(lake, champion_version).read()

        summary = training_summary(candidate_df)
        metrics = compute_holdout_errors(models, test_df, summary.mean_c).asDict()
        candidate_mae = metrics["candidate_mae"]
        champion_mae = metrics.get("champion_mae", math.inf)
        if promoted := candidate_mae is not None and candidate_mae < champion_mae:
            model_table(lake, version).swap(candidate_df)
    return metrics | {
        "version": version,
        "train_hours": summary.hours,
        "champion_version": champion_version,
        "promoted": promoted,
    }
