"""Collapse exact duplicate rows before a shuffle to avoid skew.

Duplicate texts are distributed across tasks by id. Rows that also share an id have the same hash,
so any shuffle by content would send them all to one task. Salting by row position would spread
them out, but the salt could change when a failed task is retried.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.llm.corpus import row_key, text_or_empty
from barolake.operators.joins import join_skewed
from barolake.sources.scratch import materialize

# Two copies are enough to detect that a text, and every substring of it, is duplicated.
MAX_COPIES = 2


@dataclass(frozen=True)
class Texts:
    """A corpus with ``key`` and binary ``text`` columns, where null text is treated as empty.

    ``folded`` is ``rows`` with at most two copies of each row, and holds ``n_bytes`` of text.
    """

    rows: DataFrame
    folded: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Texts":
        """Compute the size of ``docs`` and detect duplicate rows, shuffling only keys to do so."""
        df = docs.select(
            row_key().alias("key"), text_or_empty().cast("binary").alias("text")
        )
        counts_df = df.groupBy("key", F.octet_length("text").alias("size")).count()
        retained_bytes = F.least("count", F.lit(MAX_COPIES)) * F.col("size")
        exceeds_limit = F.col("count") > MAX_COPIES
        n_bytes, has_excess = counts_df.agg(
            F.sum(retained_bytes), F.bool_or(exceeds_limit)
        ).first()
        if not has_excess:
            return cls(df, df, n_bytes or 0)
        duplicate_keys = materialize(counts_df.filter(exceeds_limit).select("key"))
        return cls(df, limit_duplicates(df, duplicate_keys, MAX_COPIES), n_bytes)

    def unfolded(self, results: DataFrame) -> DataFrame:
        """Expand ``results``, one per row of ``folded``, to all original rows by ``key``."""
        if self.folded is self.rows:
            return results
        return join_skewed(self.rows.select("key"), results.distinct(), ["key"])


def limit_duplicates(
    df: DataFrame, duplicate_keys: DataFrame, n_copies: int = 1
) -> DataFrame:
    """Return ``df`` with exactly ``n_copies`` of each row whose key is in ``duplicate_keys``."""
    unmatched_df, matched_df = (
        join_skewed(df, duplicate_keys, duplicate_keys.columns, how)
        for how in ("anti", "semi")
    )
    return unmatched_df.union(
        matched_df.distinct().select(F.inline(F.array_repeat(F.struct("*"), n_copies)))
    )
