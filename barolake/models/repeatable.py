"""Prepare input for MLlib estimators so that training on the same rows is reproducible."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 50_000


def to_feature_vector(values: Column) -> Column:
    """Convert an array to an MLlib vector.

    Values are rounded to six decimals to remove noise from upstream summation order.
    """
    return array_to_vector(F.transform(values, lambda value: F.round(value, 6)))


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort ``row_count`` rows by unique ``keys``, regardless of input file layout.

    MLlib generates random numbers per partition, so a seed alone does not ensure reproducibility.
    """
    num_partitions = max(1, math.ceil(row_count / ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
