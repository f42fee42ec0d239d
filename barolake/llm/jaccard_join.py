"""Exact n-gram Jaccard similarity join using vertical partitioning (Rong et al., ICDE 2017).

1. Shingles are ordered globally by ascending frequency. Those unique to one document cannot add to
   any overlap, so they are only counted. Documents with the same set size and remaining tokens
   share a digest (the ``twins`` column) and are deduplicated into a single node.
2. The ordering is range-partitioned into fragments of roughly equal weight, which splits each node
   into segments.
3. For each candidate pair, the overlap of the two segments is computed per fragment, and these
   partial overlaps are summed. ``linking`` generates the candidates.

A-Z are lower-cased and words are split on ASCII whitespace. A document's set is its distinct
shingles of ``width`` words, each stored as a 57-bit hash; a shorter text is a single shingle.
A null or blank text has an empty set and matches nothing. Texts are not truncated. Every input row
counts as a document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.llm import arrays
from barolake.llm.blocks import HASH_BITS, CountLookup, with_corpus_counts
from barolake.llm.corpus import KEY_TYPE, exclude_keys
from barolake.llm.linking import (
    PARITY_WORDS,
    JaccardThreshold,
    find_similarity_edges,
    find_similar_components,
)
from barolake.llm.repeats import Texts
from barolake.operators.joins import join_skewed
from barolake.sources.scratch import materialize, passing_steps, shuffles_released

BYTES_PER_WORD = 6
_SETS = f"key {KEY_TYPE}, size bigint, typicality double, twins binary, tokens array<bigint>"
_SEGMENTS = (
    "node bigint, size bigint, typicality double, twins binary, "
    "fragment bigint, rest bigint, tokens array<bigint>, parity array<bigint>"
)


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, fragments: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and is null only if no member
    has an id. The number of ``fragments`` distributes the work and does not affect the result.
    """
    jaccard = JaccardThreshold(threshold)
    texts = Texts.of(docs)
    return texts.unfolded(_compute_clusters(texts, jaccard, width, fragments)).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, fragments: int = 8
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the minimum id, preserving all columns."""
    jaccard = JaccardThreshold(threshold)
    texts = Texts.of(docs)
    clusters = _compute_clusters(texts, jaccard, width, fragments)
    return exclude_keys(
        docs, clusters.filter(F.col("key") != F.col("first")), once=True
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, fragments: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives and the document-to-representative mapping.

    The first DataFrame has ``doc_a`` <= ``doc_b`` and their ``jaccard``, which applies to every
    document pair they represent. A representative is paired with itself if its documents are
    similar to one another. The second has ``doc_id`` and ``representative`` for every row. Near
    duplicates produce quadratically many pairs, so prefer ``cluster_near_duplicates`` for
    deduplication.
    """
    jaccard = JaccardThreshold(threshold)
    texts = Texts.of(docs)
    token_sets = materialize(_build_sorted_token_sets(texts, jaccard, width))
    segments = materialize(_build_segments(token_sets, fragments))
    nodes = materialize(_build_nodes(token_sets, segments))
    prefixes = _prefixes(segments, jaccard)
    compute_overlaps = partial(_overlaps, segments)
    edges = find_similarity_edges(
        _first_segments(segments), prefixes, jaccard, compute_overlaps
    )
    self_edges = nodes.filter(_duplicates_meet_threshold(jaccard)).select(
        "node", "node", "size", "size", "shared"
    )
    edges = edges.select("a", "b", "size_a", "size_b", "overlap").union(self_edges)
    for side in "ab":
        doc_ids = nodes.select(
            F.col("node").alias(side), F.col("first.doc_id").alias(f"id_{side}")
        )
        edges = join_skewed(edges, doc_ids, [side])
    ids = F.array_sort(F.array("id_a", "id_b"))
    union_size = F.col("size_a") + F.col("size_b") - F.col("overlap")
    pairs = edges.select(ids[0], ids[1], F.col("overlap") / union_size).toDF(
        "doc_a", "doc_b", "jaccard"
    )
    members = texts.unfolded(_with_representative(token_sets, nodes)).select(
        "key.doc_id", "first.doc_id"
    )
    return pairs, members.toDF("doc_id", "representative")


def _compute_clusters(
    texts: Texts, jaccard: JaccardThreshold, width: int, fragments: int
) -> DataFrame:
    spark = texts.rows.sparkSession
    with shuffles_released(spark), passing_steps(spark) as checkpoint:
        token_sets = checkpoint(_build_sorted_token_sets(texts, jaccard, width))
        segments = checkpoint(_build_segments(token_sets, fragments))
        prefixes = _prefixes(segments, jaccard)
        compute_overlaps = partial(_overlaps, segments)
        labels = find_similar_components(
            _first_segments(segments), prefixes, jaccard, compute_overlaps
        )
        clustered_nodes = checkpoint(
            _build_nodes(token_sets, segments)
            .join(labels, "node", "left")
            .filter(
                F.col("component").isNotNull() | _duplicates_meet_threshold(jaccard)
            )
            .withColumn("component", F.coalesce("component", "node"))
        )
        representatives = clustered_nodes.groupBy("component").agg(
            F.min("first").alias("first")
        )
        node_representatives = join_skewed(
            clustered_nodes.drop("first"), representatives, ["component"]
        )
        return materialize(_with_representative(token_sets, node_representatives))


def _first_segments(segments: DataFrame) -> DataFrame:
    """Return each node's first segment, which also carries the node-level metadata."""
    return segments.filter(F.col("fragment") == 0).withColumnRenamed("rest", "shared")


def _build_nodes(token_sets: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each node with its ``shared`` token count, document count and minimum document key."""
    doc_stats = token_sets.groupBy("twins").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")
    )
    return (
        _first_segments(segments)
        .select("twins", "node", "size", "shared")
        .join(doc_stats, "twins")
    )


def _duplicates_meet_threshold(jaccard: JaccardThreshold) -> Column:
    return (F.col("copies") > 1) & jaccard.holds(
        F.col("shared"), F.col("size"), F.col("size")
    )


def _with_representative(
    token_sets: DataFrame, representatives: DataFrame
) -> DataFrame:
    is_singleton = F.col("twins").isNull()
    candidates = token_sets.filter(~is_singleton).select("twins", "key", "size")
    joined = join_skewed(
        candidates, representatives.select("twins", "first"), ["twins"], "left"
    )
    joined = joined.select("key", "size", F.coalesce("first", "key").alias("first"))
    return joined.union(token_sets.filter(is_singleton).select("key", "size", "key"))


def _overlaps(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each pair's overlap per fragment and sum the partial counts."""
    left = segments.select(
        F.col("node").alias("a"), "fragment", F.col("tokens").alias("left")
    )
    right = segments.select(
        F.col("node").alias("b"), "fragment", F.col("tokens").alias("right")
    )
    right = right.join(pairs.select("b"), "b", "left_semi")
    segment_pairs = join_skewed(
        join_skewed(pairs, left, ["a"]), right, ["b", "fragment"]
    )
    partial_overlap = F.size(F.array_intersect("left", "right"))
    return segment_pairs.groupBy(*pairs.columns).agg(
        F.sum(partial_overlap).alias("overlap")
    )


def _prefixes(segments: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    prefix = F.slice("tokens", 1, jaccard.prefix_length(F.col("rest"), F.col("size")))
    entries = segments.select("*", F.posexplode(prefix).alias("position", "token"))
    n_remaining = F.col("rest") - F.col("position")
    return entries.select("token", "node", "size", n_remaining.alias("rest"))


def _build_segments(token_sets: DataFrame, fragments: int) -> DataFrame:
    """Return one row per node and fragment; ``rest`` counts its tokens in this and later fragments."""
    token_sets = token_sets.filter(F.col("twins").isNotNull())
    sampled_token = F.get(
        "tokens", F.pmod(F.xxhash64("twins"), F.size("tokens")).cast("int")
    )
    quantiles = F.lit([(n + 1) / fragments for n in range(fragments)])
    sample = token_sets.select("twins", sampled_token.alias("token")).distinct()
    boundaries = np.array(
        sample.agg(F.percentile_approx("token", quantiles)).first()[0] or [0], np.int64
    )

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"].flatten().to_numpy()
            lengths = batch["tokens"].value_lengths().to_numpy()
            row_ids = arrays.run_ids(lengths)
            segment_ids = row_ids * len(boundaries) + np.searchsorted(
                boundaries[:-1], tokens
            )
            offsets = np.searchsorted(
                segment_ids, np.arange(len(batch) * len(boundaries) + 1)
            )
            node, fragment = np.divmod(np.arange(len(offsets) - 1), len(boundaries))
            n_remaining = arrays.run_offsets(lengths)[node + 1] - offsets[:-1]
            parity = np.zeros((len(batch), PARITY_WORDS), np.int64)
            word_index = tokens // 64 % PARITY_WORDS
            np.bitwise_xor.at(
                parity.ravel(), row_ids * PARITY_WORDS + word_index, 1 << tokens % 64
            )
            parity_offsets = arrays.run_offsets((fragment == 0) * PARITY_WORDS).astype(
                np.int32
            )
            yield (
                batch.drop_columns("tokens")
                .take(node)
                .append_column("fragment", pa.array(fragment))
                .append_column("rest", pa.array(n_remaining))
                .append_column(
                    "tokens", pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
                )
                .append_column(
                    "parity", pa.ListArray.from_arrays(parity_offsets, parity.ravel())
                )
            )

    nodes = token_sets.drop("key").dropDuplicates(["twins"])
    return nodes.select(F.monotonically_increasing_id().alias("node"), "*").mapInArrow(
        split_into_segments, _SEGMENTS
    )


def _build_sorted_token_sets(
    texts: Texts, jaccard: JaccardThreshold, width: int
) -> DataFrame:
    """Encode each document's shared shingles as tokens sorted by frequency bucket, then hash.

    ``twins`` is a digest of the set size and the tokens. It is null, and the tokens are omitted,
    if the document shares too few shingles to be similar to any other.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")

    def encode_block(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        hashes, sizes = _shingle_sets(block["text"], width)
        freq_buckets = np.minimum(2 * np.log2(lookup_counts(hashes)), 63).astype(
            np.uint64
        )
        row_ids = arrays.run_ids(sizes)
        n_shared = np.bincount(row_ids[freq_buckets > 0], minlength=len(sizes))
        is_candidate = (sizes > 0) & jaccard.holds(n_shared, sizes, n_shared)
        tokens = (freq_buckets << HASH_BITS | hashes)[
            (freq_buckets > 0) & is_candidate[row_ids]
        ].astype(np.int64)
        offsets = arrays.run_offsets(n_shared * is_candidate)
        digests = [None] * len(sizes)
        for row in np.flatnonzero(is_candidate):
            doc_tokens = tokens[offsets[row] : offsets[row + 1]]
            doc_tokens.sort()
            digests[row] = hashlib.blake2b(
                np.append(doc_tokens, sizes[row]), digest_size=16
            ).digest()
        return pa.table(
            {
                "key": block["key"],
                "size": sizes,
                "typicality": np.bincount(row_ids, freq_buckets, len(sizes))
                / np.maximum(sizes, 1),
                "twins": pa.array(digests, pa.binary()),
                "tokens": pa.ListArray.from_arrays(offsets.astype(np.int32), tokens),
            }
        )

    return with_corpus_counts(
        texts.folded,
        texts.n_bytes,
        BYTES_PER_WORD,
        lambda block: _shingle_sets(block["text"], width)[0],
        encode_block,
        _SETS,
    )


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    shingle_sets = []
    for _, chunk in arrays.iter_chunks(texts):
        lowered = [text.lower() for text in chunk.to_pylist()]
        data = np.frombuffer(b" ".join([b"", *lowered, b""]), np.uint8)
        is_whitespace = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        word_offsets = np.searchsorted(
            starts, arrays.run_offsets([len(t) + 1 for t in lowered])
        )

        # Zero-pad each text so that one shorter than ``width`` still produces a single shingle.
        pad_positions = np.repeat(word_offsets[1:], width)
        word_hashes = np.insert(
            arrays.span_hashes(data, starts, ends), pad_positions, 0
        )
        shingles = arrays.window_hashes(word_hashes, width) >> 64 - HASH_BITS
        for row, n_words in enumerate(np.diff(word_offsets).tolist()):
            start = word_offsets[row] + row * width
            doc_shingles = np.sort(
                shingles[start : start + min(n_words, max(n_words - width + 1, 1))]
            )
            shingle_sets.append(doc_shingles[arrays.run_start_mask(doc_shingles)])
    return np.concatenate(shingle_sets), np.array(
        [len(doc_shingles) for doc_shingles in shingle_sets], np.int64
    )
