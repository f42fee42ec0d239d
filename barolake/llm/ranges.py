"""Range partitioning by weight, with bounds independent of how the input is partitioned."""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.columns import let

MAX_RANGES = 2**16
OVERSAMPLING = 16


@dataclass(frozen=True)
class Ranges:
    """Key ranges defined by ``cuts``, their sorted inclusive upper bounds (strings or numbers)."""

    cuts: list
    key_type: str

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, weight: Column, range_weight: float
    ) -> "Ranges":
        """Compute ranges of about ``range_weight`` each, or larger to stay within ``MAX_RANGES``.

        Keys are sampled deterministically by hash, with probability proportional to their weight.
        Null keys are not sampled and belong to the first range.
        """
        weighted_df = df.select(
            key.alias("key"), weight.cast("bigint").alias("weight")
        ).dropna()
        total_weight = weighted_df.agg(F.sum("weight")).first()[0] or 1
        n_ranges = min(math.ceil(total_weight / range_weight), MAX_RANGES)
        stride = total_weight / n_ranges / OVERSAMPLING
        uniform_hash = F.shiftrightunsigned(F.xxhash64("key"), 11) / 2**53
        strides = F.sum(F.greatest("weight", F.lit(math.ceil(stride)))) / stride
        sample_df = (
            weighted_df.filter(uniform_hash * stride < F.col("weight"))
            .groupBy("key")
            .agg(strides)
        )

        bounds, range_strides = set(), 0
        for sampled_key, key_strides in (
            sorted(sample_df.collect()) if n_ranges > 1 else ()
        ):
            range_strides += key_strides
            if range_strides >= OVERSAMPLING:
                bounds.add(sampled_key)
                range_strides = 0
        return cls(sorted(bounds), weighted_df.schema["key"].dataType.simpleString())

    def number(self, key: Column) -> Column:
        """Return the key's range index (the number of bounds below it) using binary search."""
        bounds = F.from_json(F.lit(json.dumps(self.cuts)), f"array<{self.key_type}>")
        steps = F.lit([2**n for n in range(len(self.cuts).bit_length(), -1, -1)])

        def binary_search(value: Column) -> Column:
            def advance(idx: Column, step: Column) -> Column:
                return F.when(
                    F.get(bounds, idx + step - 1) < value, idx + step
                ).otherwise(idx)

            return F.aggregate(steps, F.lit(0), advance)

        return let(key, binary_search)
