"""Multivariate outlier detection on readings and their change rates, by Mahalanobis distance."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import mul, sub

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barolake.operators.detector import with_features, with_previous_reading
from barolake.operators.readings import filter_plausible
from barolake.schemas import DOUBLE, schema
from barolake.sources.tables import Lake, Table, create_single_row_df

FEATURES = ("temp_c", "pressure", "temp_change_rate", "pressure_change_rate")

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_SCORE_THRESHOLD = 18.47

# Standard deviations and correlation matrix eigenvalues below this are floating-point noise.
_EPSILON = 1e-10


def build_outlier_features(readings: DataFrame) -> DataFrame:
    """Return each plausible reading with its changes since the chip's previous plausible one."""
    features = with_features(with_previous_reading(filter_plausible(readings)))
    return features.select("chip_id", "event_timestamp", *FEATURES)


@dataclass(frozen=True, eq=False)
class FeatureDistribution:
    """Mean vector and population covariance matrix of the features."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, features: DataFrame) -> FeatureDistribution:
        """Estimate the mean and covariance in one aggregation. Both are zero for empty input."""
        num_features = len(FEATURES)
        pairs = combinations_with_replacement(FEATURES, 2)
        row = features.agg(
            *map(F.avg, FEATURES), *[F.covar_pop(a, b) for a, b in pairs]
        ).first()
        moments = np.array([value or 0.0 for value in row])
        upper_triangle = np.zeros((num_features, num_features))
        upper_triangle[np.triu_indices(num_features)] = moments[num_features:]
        return cls(
            moments[:num_features], upper_triangle + np.triu(upper_triangle, 1).T
        )

    @classmethod
    def load(cls, lake: Lake) -> FeatureDistribution:
        """Load the most recently saved model from the lake."""
        row = cls._table(lake).read().first()
        return cls(np.array(row["mean"]), np.array(row["covariance"]))

    def save(self, lake: Lake) -> None:
        """Save the model as a single-row table."""
        table = self._table(lake)
        values = {"mean": self.mean.tolist(), "covariance": self.covariance.tolist()}
        table.replace(create_single_row_df(lake.spark, table.schema, **values))

    @property
    def is_singular(self) -> bool:
        """Whether a feature is constant or collinear with others, making the distance undefined."""
        stddev = np.sqrt(np.diag(self.covariance))
        if stddev.min() < _EPSILON:
            return True
        return bool(
            np.linalg.eigvalsh(self.covariance / np.outer(stddev, stddev)).min()
            < _EPSILON
        )

    def outliers(
        self, features: DataFrame, threshold: float = OUTLIER_SCORE_THRESHOLD
    ) -> DataFrame:
        """Return rows whose squared Mahalanobis distance (``score``) exceeds ``threshold``.

        The result is empty if the covariance matrix is singular.
        """
        if self.is_singular:
            return features.withColumn("score", F.lit(None).cast("double")).limit(0)
        centred = list(map(sub, map(F.col, FEATURES), self.mean.tolist()))
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened = [sum(map(mul, weights, centred)) for weights in whitening_matrix]
        scored = features.withColumn("score", sum(value * value for value in whitened))
        return scored.filter(F.col("score") > threshold)

    @staticmethod
    def _table(lake: Lake) -> Table:
        vector_type = ArrayType(DOUBLE)
        return lake.table(
            "joint_spread_model",
            schema(mean=vector_type, covariance=ArrayType(vector_type)),
        )
