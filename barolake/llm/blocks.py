"""Corpus-wide hash counts, joined back to the text blocks that contain each hash.

Most shingles occur only once, and one row per shingle would be several times the size of the text.
Instead, the text is hash-partitioned into blocks, and each block shuffles its distinct hashes,
four bytes each, to buckets for aggregation. Only hashes that occur more than once are joined back.
This limits skew: a hash present in every document reaches its bucket once per block, and duplicate
documents are spread across blocks by their ids. Fully identical rows go to the same block, so they
must be deduplicated first (see ``repeats``).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.llm.arrays import run_start_mask, look_up, pack_binary, unpack_binary
from barolake.llm.corpus import get_shuffle_partitions

BLOCK_BYTES = 4 * 2**20
BUCKET_HASHES = 2**20
HASH_BITS = 57

CountLookup = Callable[[np.ndarray], np.ndarray]
_COUNTS_SCHEMA = "bucket bigint, block bigint, codes binary, counts binary"


def with_corpus_counts(
    df: DataFrame,
    n_bytes: int,
    bytes_per_hash: int,
    hash_fn: Callable[[pa.Table], np.ndarray],
    transform_fn: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``transform_fn(block, counts)`` to each block of ``df`` and return the resulting rows.

    ``df`` contains ``n_bytes`` of text. ``hash_fn(block)`` returns hashes of ``HASH_BITS`` bits,
    and ``counts`` maps them to their corpus-wide frequencies. Counts are consistent across blocks
    and never underestimated; about one in 4,000 is overestimated because truncated hashes collide.
    """
    n_blocks = max(get_shuffle_partitions(df), n_bytes // BLOCK_BYTES)
    n_buckets = max(
        get_shuffle_partitions(df), n_bytes // bytes_per_hash // BUCKET_HASHES
    )

    def to_keys(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % np.uint64(n_buckets)) << 32 | hashes & 0xFFFFFFFF

    def count_hashes(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(to_keys(hash_fn(block)), return_counts=True)
        block_ids = np.full(len(keys), block["block"][0].as_py())
        return _build_counts_table(
            (keys >> 32).astype(np.int64), block_ids, keys, counts
        )

    def transform_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("bucket")
        codes, lengths = unpack_binary(totals["codes"], np.uint32)
        keys = (
            np.repeat(totals["bucket"].to_numpy().astype(np.uint64), lengths) << 32
            | codes
        )
        counts = unpack_binary(totals["counts"], np.uint32)[0]
        return transform_fn(
            block, lambda hashes: look_up(keys, counts, to_keys(hashes), 1)
        )

    blocks = df.withColumn("block", F.pmod(F.xxhash64("*"), F.lit(n_blocks))).groupBy(
        "block"
    )
    totals = (
        blocks.applyInArrow(count_hashes, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_counts, _COUNTS_SCHEMA)
    )
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(transform_block, schema)


def _sum_counts(tallies: pa.Table) -> pa.Table:
    codes, lengths = unpack_binary(tallies["codes"], np.uint32)
    code_index = np.unique(codes, return_inverse=True)[1]
    totals = np.bincount(code_index, unpack_binary(tallies["counts"], np.uint32)[0])[
        code_index
    ]
    repeated = totals > 1
    bucket, block = (
        np.repeat(tallies[name].to_numpy(), lengths) for name in ("bucket", "block")
    )
    return _build_counts_table(
        bucket[repeated], block[repeated], codes[repeated], totals[repeated]
    )


def _build_counts_table(
    bucket: np.ndarray, block: np.ndarray, codes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    starts = np.flatnonzero(run_start_mask(bucket) | run_start_mask(block))
    offsets = np.append(starts, len(codes))
    return pa.table(
        {
            "bucket": bucket[starts],
            "block": block[starts],
            "codes": pack_binary(codes.astype(np.uint32), offsets),
            "counts": pack_binary(
                np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
            ),
        }
    )
