"""Sample a corpus to target token proportions using iterative proportional fitting (raking).

Token counts are summed into one cell per combination of dimensions, such as source, language and
topic. Cell weights are scaled to each dimension's target marginals in turn until convergence
(Deming and Stephan, 1940). Each document is then sampled with its cell's weight as the probability.
Sampling is without replacement, so probabilities are capped at 1 during fitting and other cells
compensate.

A value with too few tokens to meet its target is included in full, and the shortfall is
redistributed among the others. If the dimensions' targets conflict, a warning reports the remaining
error. Null is treated as its own category, and a null or negative token count is treated as 0.
Random draws depend only on the id, text and seed, so they are reproducible and duplicate rows are
selected together.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm import arrays
from barolake.llm.corpus import row_key, unique_column_name
from barolake.llm.lexicon import COMMON_WORDS
from barolake.llm.words import WordSet, iter_character_chunks
from barolake.operators.joins import join_skewed
from barolake.sources.scratch import Step, materialize, passing_steps

# Up to this many cells are fitted on the driver and broadcast. More are fitted and joined in Spark.
MAX_LOCAL_CELLS = 100_000
_MAX_WEIGHT = 1e12
_COMMON = WordSet(COMMON_WORDS)


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a target data mixture.

    Each dimension's target is either a mapping of values to relative weights (0 for unlisted
    values) or an exponent applied to the current token counts: 1 preserves the proportions and 0
    makes them uniform. Proportions are normalized over the values that have tokens. ``budget`` is
    the fraction of all tokens to sample.
    """

    targets: Mapping[str, Mapping[object, float] | float]
    budget: float = 0.5
    seed: int = 0
    tolerance: float = 1e-6
    max_sweeps: int = 200

    def __post_init__(self):
        if not self.targets or not 0 <= self.budget <= 1:
            raise ValueError("a mixture needs a target, and a budget from 0 to 1")


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` columns to a corpus that lacks them.

    Tokens are runs of letters and digits. The topic is a rough heuristic: the hash bucket of the
    text's most frequent non-stopword of four or more letters, with ties broken by highest hash.
    It is null if there is no such word. Existing columns with these names are replaced.
    """

    def compute_stats(texts: pa.Array) -> pa.Array:
        n_tokens = np.zeros(len(texts), np.int64)
        topic = np.full(len(texts), -1)
        for first_row, characters in iter_character_chunks(texts):
            words = characters.words()
            n_tokens[first_row : first_row + len(words.per_text)] = words.per_text
            word_keys = words.text << 32 | (words.hashes >> 32).view(np.int64)
            word_keys = word_keys[
                (words.ends - words.starts >= 4) & ~_COMMON.has(words.hashes)
            ]
            word_keys, counts = np.unique(word_keys, return_counts=True)
            starts = np.flatnonzero(arrays.run_start_mask(word_keys >> 32))
            top_words = np.maximum.reduceat(
                counts << 32 | word_keys & 0xFFFFFFFF, starts
            )
            topic[first_row + (word_keys[starts] >> 32)] = (
                top_words & 0xFFFFFFFF
            ) % n_topics
        fields = [pa.array(n_tokens), pa.array(topic, mask=topic < 0)]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "topic"])

    stats = F.arrow_udf(compute_stats, "struct<n_tokens: bigint, topic: bigint>")(
        "text"
    )
    return docs.withColumns({"n_tokens": stats["n_tokens"], "topic": stats["topic"]})


def calibrate(docs: DataFrame, mixture: Mixture, tokens: str = "n_tokens") -> DataFrame:
    """Add each row's sampling ``probability`` and a ``selected`` flag to ``docs``.

    Existing columns with these names are replaced. All other columns are unchanged.
    """
    cell_col = unique_column_name(docs, "cell")
    weight_col = unique_column_name(docs, "fitted")
    values = [F.col(name).alias(f"value_{n}") for n, name in enumerate(mixture.targets)]
    keyed_docs = docs.withColumn(cell_col, F.struct(*values))
    token_sum = F.sum(F.greatest(F.col(tokens), F.lit(0))).cast("double")
    with passing_steps(docs.sparkSession) as checkpoint:
        cells = checkpoint(
            keyed_docs.groupBy(cell_col).agg(token_sum).toDF("cell", "tokens")
        )
        cell_targets = _with_targets(cells, mixture, checkpoint)
        if cells.count() <= MAX_LOCAL_CELLS:
            weights = F.broadcast(_rake_in_memory(cell_targets, mixture))
        else:
            weights = materialize(
                _rake_in_spark(checkpoint(cell_targets), mixture, checkpoint)
            )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(row_key(), F.lit(mixture.seed)), 11) / 2**53
    )
    probability = F.least(weight_col, F.lit(1.0))
    return (
        keyed_docs.join(weights.toDF(cell_col, weight_col), cell_col, "left")
        .withColumns({"probability": probability, "selected": uniform < probability})
        .drop(cell_col, weight_col)
    )


def sample_mixture(
    docs: DataFrame, mixture: Mixture, tokens: str = "n_tokens"
) -> DataFrame:
    """Return the sampled rows with their sampling ``probability``."""
    return calibrate(docs, mixture, tokens).filter("selected").drop("selected")


def _with_targets(cells: DataFrame, mixture: Mixture, checkpoint: Step) -> DataFrame:
    """Add each dimension's ``value_n`` and ``target_n`` token count, and an initial ``weight``.

    Cells of a value that must be included in full start at the maximum weight, because raking
    converges to the cap slowly.
    """
    cells = cells.select("*", "cell.*")
    available = F.col("supply")
    values = [f"value_{n}" for n in range(len(mixture.targets))]
    target_weights = [
        _target_weight(F.col(v), available, t)
        for v, t in zip(values, mixture.targets.values())
    ]
    dimension = F.array_position(F.array(*map(F.grouping, values)), 0).cast("int") - 1
    marginals = cells.groupingSets([[value] for value in values], *values).agg(
        F.sum("tokens").alias("supply"), dimension.alias("dimension")
    )
    target_weight = F.when(
        available > 0, F.get(F.array(*target_weights), "dimension")
    ).otherwise(0.0)
    marginals = checkpoint(marginals.withColumn("wish", target_weight))

    cells = cells.withColumn("weight", F.lit(float(mixture.budget)))
    for n, scale in enumerate(
        _compute_scale_factors(marginals, len(values), mixture.budget)
    ):
        desired = F.col("wish") * scale
        target_cols = F.least(desired, available).alias(f"target_{n}"), (
            desired > available
        ).alias("spent")
        targets = marginals.filter(F.col("dimension") == n).select(
            values[n], *target_cols
        )
        weight = F.when(F.col("spent"), _MAX_WEIGHT).otherwise(F.col("weight"))
        cells = (
            join_skewed(cells, targets, [values[n]])
            .withColumn("weight", weight)
            .drop("spent")
        )
    return cells


def _compute_scale_factors(
    marginals: DataFrame, n_dimensions: int, budget: float
) -> list[float]:
    """Compute, for each dimension, the tokens per unit of target weight that fill the budget."""
    available = F.col("supply")
    target_weight = F.col("wish")
    scales, prev_scales = np.zeros(n_dimensions), None
    while prev_scales is None or not np.allclose(
        scales, prev_scales, rtol=1e-9, atol=0
    ):
        is_capped = (
            target_weight * F.get(F.lit(scales.tolist()), "dimension") >= available
        )
        usable = F.when(target_weight > 0, available)
        exprs = (
            available,
            usable,
            F.when(is_capped, usable),
            F.when(~is_capped, target_weight),
        )
        sums = marginals.groupBy("dimension").agg(
            *[F.sum(F.zeroifnull(expr)) for expr in exprs]
        )
        sums = np.array(sorted(sums.collect()) or np.zeros((n_dimensions, 5)))
        _, total_tokens, usable_tokens, capped_tokens, uncapped_weight = sums.T
        remaining = min(budget * total_tokens[0], usable_tokens.min()) - capped_tokens
        prev_scales = scales
        scales = np.maximum(
            prev_scales,
            remaining / np.where(uncapped_weight > 0, uncapped_weight, np.inf),
        )
    return scales.tolist()


def _target_weight(
    value: Column, available: Column, target: Mapping[object, float] | float
) -> Column:
    if not isinstance(target, Mapping):
        return F.pow(available, float(target))
    weight_expr = F.when(F.lit(False), 0.0)
    for category, weight in target.items():
        weight_expr = weight_expr.when(value.eqNullSafe(category), float(weight))
    return weight_expr.otherwise(0.0)


def _rake_in_memory(cells: DataFrame, mixture: Mixture) -> DataFrame:
    dimensions = range(len(mixture.targets))
    table = cells.toArrow().sort_by([(f"value_{n}", "ascending") for n in dimensions])
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    marginals = []
    for n in dimensions:
        values = (
            table[f"value_{n}"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        marginals.append((values.indices.to_numpy(), table[f"target_{n}"].to_numpy()))

    for _ in range(mixture.max_sweeps):
        gap = 0.0
        for codes, target in marginals:
            expected = np.bincount(codes, tokens * np.minimum(weights, 1))[codes]
            factor = np.divide(
                target, expected, out=np.zeros(len(table)), where=expected > 0
            )
            weights = np.minimum(weights * factor, _MAX_WEIGHT)
            gap = np.abs(factor[expected > 0] - 1).max(initial=gap)
        if gap <= mixture.tolerance:
            break
    else:
        _warn_unmet_targets(gap)
    result = pa.table({"cell": table["cell"], "weight": weights})
    return cells.sparkSession.createDataFrame(result)


def _rake_in_spark(cells: DataFrame, mixture: Mixture, checkpoint: Step) -> DataFrame:
    expected = F.sum(F.col("tokens") * F.least("weight", F.lit(1.0))).alias("drawn")
    for _ in range(mixture.max_sweeps):
        cells = cells.withColumn("gap", F.lit(0.0))
        for n in range(len(mixture.targets)):
            factor = F.try_divide(f"target_{n}", "drawn")
            weight = F.least(
                F.col("weight") * F.coalesce(factor, F.lit(0)), F.lit(_MAX_WEIGHT)
            )
            cells = (
                join_skewed(
                    cells, cells.groupBy(f"value_{n}").agg(expected), [f"value_{n}"]
                )
                .withColumns(
                    {"weight": weight, "gap": F.greatest("gap", F.abs(factor - 1))}
                )
                .drop("drawn")
            )
        cells = checkpoint(cells)
        if (gap := cells.agg(F.max("gap")).first()[0]) <= mixture.tolerance:
            break
    else:
        _warn_unmet_targets(gap)
    return cells.select("cell", "weight")


def _warn_unmet_targets(gap: float) -> None:
    warnings.warn(
        f"the targets cannot all be met; one is still off by {gap:.2%}", stacklevel=4
    )
