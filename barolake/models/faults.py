"""Distinguish hardware faults from benign fluctuations, using hours labelled by technicians.

An open window changes only the temperature, and does so smoothly. A failing board drops values,
gets stuck, or disturbs both temperature and pressure. The features capture these differences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barolake.functions.clock import (
    HOUR,
    event_hour,
    to_micros,
    micros_between,
    period_index,
)
from barolake.functions.columns import alias_columns
from barolake.functions.measures import (
    celsius,
    has_unit_mismatch,
    is_missing,
    is_plausible,
)
from barolake.models.repeatable import to_feature_vector, repartition_deterministically
from barolake.operators.readings import filter_identified
from barolake.schemas import BOOLEAN, DOUBLE, LONG, schema
from barolake.sources.tables import Lake, Table, create_single_row_df

FEATURES = (
    "readings",
    "blank_share",
    "implausible_share",
    "mismatch_share",
    "temp_spread",
    "pressure_spread",
    "temp_slope",
    "pressure_slope",
    "temp_shift",
    "pressure_shift",
)
HOUR_KEY = ("chip_id", "hour_start")


def compute_hourly_features(readings: DataFrame) -> DataFrame:
    """Compute features per chip and hour, using no data from after the end of that hour."""
    temp_c = F.col("good_c")
    pressure = F.col("good_pressure")
    elapsed_hours = micros_between("hour_start", "event_timestamp") / to_micros(HOUR)
    is_blank = is_missing(celsius()) | is_missing("pressure") | (celsius() == 0)

    def fraction_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    def stddev_or_sentinel(value: Column) -> Column:
        # Use -1 for fewer than two values, since 0 would look like a stuck sensor.
        return F.when(F.count(value) > 1, F.stddev_pop(value)).otherwise(-1.0)

    def diff_from_trailing_mean(mean_col: str, lookback_hours: int) -> Column:
        trailing_window = (
            Window.partitionBy("chip_id")
            .orderBy("hour")
            .rangeBetween(-lookback_hours, -1)
        )
        return F.col(mean_col) - F.avg(mean_col).over(trailing_window)

    hourly_aggs = {
        "readings": F.count("*"),
        "blank_share": fraction_where(is_blank),
        "implausible_share": fraction_where(temp_c.isNull()),
        "mismatch_share": fraction_where(has_unit_mismatch()),
        "temp_spread": stddev_or_sentinel(temp_c),
        "pressure_spread": stddev_or_sentinel(pressure),
        "temp_slope": F.regr_slope(temp_c, elapsed_hours),
        "pressure_slope": F.regr_slope(pressure, elapsed_hours),
        "avg_c": F.avg(temp_c),
        "avg_pressure": F.avg(pressure),
    }
    return (
        filter_identified(readings)
        .withColumn("hour_start", event_hour())
        .withColumn("good_c", F.when(is_plausible(), celsius()))
        .withColumn("good_pressure", F.when(is_plausible(), F.col("pressure")))
        .groupBy(*HOUR_KEY)
        .agg(*alias_columns(hourly_aggs))
        .withColumn("hour", period_index("hour_start", HOUR))
        .withColumns(
            {
                "temp_shift": diff_from_trailing_mean("avg_c", 24),
                "pressure_shift": diff_from_trailing_mean("avg_pressure", 3),
            }
        )
        .select(*HOUR_KEY, *FEATURES)
        .fillna(0.0)
    )


@dataclass(frozen=True)
class FaultClassifier:
    """Random forest that falls back to the ``prior`` fault rate if training lacks either class."""

    prior: float
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls, labelled: DataFrame, num_trees: int = 60, max_depth: int = 6
    ) -> FaultClassifier:
        """Train on ``compute_hourly_features`` output with an ``is_fault`` label column.

        ``labelled`` is scanned multiple times.
        """
        row_count, fault_count = labelled.agg(
            F.count("*"), F.count_if("is_fault")
        ).first()
        prior = (fault_count + 1) / (row_count + 2)
        if fault_count in (0, row_count):
            return cls(prior, None)
        examples = _with_label(_with_feature_vector(labelled))
        estimator = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, maxBins=64, seed=0
        )
        return cls(
            prior,
            estimator.fit(repartition_deterministically(examples, HOUR_KEY, row_count)),
        )

    @classmethod
    def load(cls, lake: Lake) -> FaultClassifier:
        """Load the most recently saved model from the lake."""
        prior, has_forest = _summary_table(lake).read().first()
        forest = (
            RandomForestClassificationModel.load(_forest_path(lake))
            if has_forest
            else None
        )
        return cls(prior, forest)

    def save(self, lake: Lake) -> None:
        """Save the forest in MLlib format and the prior in a summary table."""
        has_forest = self.forest is not None
        if has_forest:
            self.forest.write().overwrite().save(_forest_path(lake))
        table = _summary_table(lake)
        table.replace(
            create_single_row_df(
                lake.spark, table.schema, prior=self.prior, has_forest=has_forest
            )
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``fault_probability``."""
        if self.forest is None:
            return features.withColumn("fault_probability", F.lit(self.prior))
        probability = vector_to_array(F.col("probability"))[1].alias(
            "fault_probability"
        )
        return self.forest.transform(_with_feature_vector(features)).select(
            *features.columns, probability
        )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Return total and fault hour counts and ROC AUC, which is null unless both classes occur."""
    test_hours, fault_hours = predictions.agg(
        F.count("*"), F.count_if("is_fault")
    ).first()
    roc_auc = None
    if 0 < fault_hours < test_hours:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="fault_probability", numBins=0
        )
        roc_auc = evaluator.evaluate(_with_label(predictions))
    metrics_schema = schema(test_hours=LONG, fault_hours=LONG, roc_auc=DOUBLE)
    spark = predictions.sparkSession
    return create_single_row_df(
        spark,
        metrics_schema,
        test_hours=test_hours,
        fault_hours=fault_hours,
        roc_auc=roc_auc,
    )


def _with_label(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("label", F.col("is_fault").cast("double"))


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", to_feature_vector(F.array(*FEATURES)))


def _summary_table(lake: Lake) -> Table:
    return lake.table(
        "fault_classifier/summary", schema(prior=DOUBLE, has_forest=BOOLEAN)
    )


def _forest_path(lake: Lake) -> str:
    return (lake.folder / "fault_classifier" / "forest").uri
