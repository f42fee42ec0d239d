"""Predict each chip's mean temperature for the next hour.

A single fleet-wide linear model predicts the change from the previous hour using three features:
the chip's typical change at this time of day, its deviation from its baseline, and its trend at
the end of that hour. With all weights at 0 it predicts no change.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, event_hour, hour_of_day, period_index
from barolake.operators.readings import filter_plausible
from barolake.schemas import DOUBLE, schema
from barolake.sources.tables import Lake, Table, create_single_row_df

FEATURES = ("usual_step", "excess", "heading")

# Lookback period, in days, for the hour-of-day baseline.
BASELINE_DAYS = 7

# Room temperature rarely changes by more degrees per hour; larger changes are treated as faults.
MAX_NATURAL_STEP = 1.0


def forecast_examples(readings: DataFrame) -> DataFrame:
    """Build ``actual_c``, ``previous_c`` and features for each hour whose previous hour has data.

    Features use only readings before ``hour_start``. All windows operate on hourly means.
    """
    hour_index = period_index("hour_start", HOUR)
    chip_window = Window.partitionBy("chip_id").orderBy("hour_start")
    previous_row = F.lag(F.struct("hour", "actual_c", "last_c", "usual_c")).over(
        chip_window
    )
    baseline_window = (
        Window.partitionBy("chip_id", hour_of_day("hour_start"))
        .orderBy(hour_index)
        .rangeBetween(-24 * BASELINE_DAYS, -1)
    )
    chip_hours = (
        filter_plausible(readings)
        .groupBy("chip_id", event_hour())
        .agg(
            F.avg("temp_c").alias("actual_c"),
            F.max(F.struct("event_timestamp", "temp_c"))["temp_c"].alias("last_c"),
        )
        .repartition("chip_id")
        .withColumn("usual_c", F.percentile("actual_c", 0.5).over(baseline_window))
        .withColumn("hour", hour_index)
        .withColumn("before", previous_row)
        .filter(F.col("before.hour") == F.col("hour") - 1)
    )

    def diff_or_zero(left_col: str, right_col: str) -> Column:
        return F.coalesce(F.col(left_col) - F.col(right_col), F.lit(0.0))

    def clip_step(step: Column) -> Column:
        return F.greatest(
            F.least(step, F.lit(MAX_NATURAL_STEP)), F.lit(-MAX_NATURAL_STEP)
        )

    return chip_hours.select(
        "chip_id",
        "hour_start",
        "actual_c",
        F.col("before.actual_c").alias("previous_c"),
        clip_step(diff_or_zero("usual_c", "before.usual_c")).alias("usual_step"),
        diff_or_zero("before.actual_c", "before.usual_c").alias("excess"),
        clip_step(diff_or_zero("before.last_c", "before.actual_c")).alias("heading"),
    )


@dataclass(frozen=True)
class NextHourModel:
    """Linear model of the hour-over-hour temperature change, with one weight per feature."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, l2_penalty: float = 1.0) -> NextHourModel:
        """Fit a ridge regression. One aggregation builds the normal equations for any row count."""
        terms = [*map(F.col, FEATURES), F.col("actual_c") - F.col("previous_c")]
        product_sums = [
            F.sum(F.col(name) * term) for name in FEATURES for term in terms
        ]
        moments = np.array(
            [value or 0.0 for value in examples.agg(*product_sums).first()]
        )
        moments = moments.reshape(len(FEATURES), len(terms))
        weights = np.linalg.solve(
            moments[:, :-1] + l2_penalty * np.eye(len(FEATURES)), moments[:, -1]
        )
        # Round to six decimals so that refits are identical regardless of summation order.
        return cls(dict(zip(FEATURES, weights.round(6).tolist(), strict=True)))

    @classmethod
    def load(cls, lake: Lake) -> NextHourModel:
        """Load the most recently saved model from the lake."""
        return cls(cls._table(lake).read().first().asDict())

    def save(self, lake: Lake) -> None:
        """Save the weights as a single-row table."""
        table = self._table(lake)
        table.replace(create_single_row_df(lake.spark, table.schema, **self.weights))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return ``predicted_c`` for each example, along with the actual and previous means."""
        weighted_terms = (weight * F.col(name) for name, weight in self.weights.items())
        predicted = sum(weighted_terms, F.col("previous_c")).alias("predicted_c")
        return examples.select(
            "chip_id", "hour_start", "actual_c", "previous_c", predicted
        )

    @staticmethod
    def _table(lake: Lake) -> Table:
        return lake.table("next_hour_model", schema(**dict.fromkeys(FEATURES, DOUBLE)))


def compute_forecast_rmse(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a persistence (no-change) baseline."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_c")) ** 2))

    return forecasts.agg(
        F.count("*").alias("test_rows"),
        rmse("predicted_c").alias("model_rmse"),
        rmse("previous_c").alias("baseline_rmse"),
    )
