"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008).

Stop words such as articles are common in prose but rare in menus and banners, so they serve as
anchors. A spot signature is an anchor plus a chain of the content words that follow it, and a
fingerprint is the set of a text's hashed signatures. Sets are partitioned by length so that similar
sets fall in the same or adjacent partitions, and the Jaccard comparison is skipped when the lengths
already rule out a match. Only built-in Spark functions are used.

Texts are tokenized into lowercase runs of letters and digits, and are not truncated. If no anchor
precedes a content word, a chain starts at every word. The same fallback applies to each anchorless
span of at least ``long_stretch`` words or a third of the text, so that an isolated anchor does not
represent an entire list or table. A text that is null or has no words gets the empty fingerprint,
whose similarity is 1 to itself and 0 to any other, and forms a singleton cluster.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.columns import let
from barolake.llm.corpus import row_key
from barolake.llm.lexicon import ARTICLES_AND_COPULAS, OTHER_FUNCTION_WORDS
from barolake.llm.linking import (
    JaccardThreshold,
    find_similar_components,
    parity_bitmap,
)
from barolake.operators.joins import join_skewed
from barolake.sources.scratch import materialize, passing_steps, shuffles_released

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSigs:
    """Near-duplicate detector based on spot signatures.

    A chain takes every ``distance``-th content word after its anchor, up to ``chain`` words.
    """

    anchors: tuple[str, ...] = tuple(ARTICLES_AND_COPULAS)
    other_stop_words: tuple[str, ...] = tuple(OTHER_FUNCTION_WORDS)
    chain: int = 2
    distance: int = 1
    threshold: float = 0.8
    long_stretch: int = 50

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures. Chains stop at the end of the text."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
        stop_words = [
            word for word in self.other_stop_words if word not in self.anchors
        ]

        def build_signatures(words: Column) -> Column:
            anchored = let(
                F.filter(words, lambda word: ~word.isin(stop_words)),
                self._anchored_chains,
            )
            fallback = F.transform(
                words, lambda word, pos: self._chain(word, words, pos + 1)
            )
            anchorless = self._anchorless_chains(words)
            return let(
                anchored,
                lambda sigs: F.when(
                    F.size(sigs) > 0, F.concat(sigs, anchorless)
                ).otherwise(fallback),
            )

        return F.sort_array(F.array_distinct(let(words, build_signatures)))

    def length_partition(self, size: Column) -> Column:
        """Return the partition index for a set size. Indices of similar sets differ by at most 1."""
        return F.floor(
            F.log(F.greatest(size, F.lit(1))) / (1e-6 - math.log(self.threshold))
        )

    def is_near(self, left: Column, right: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, pruning by size first."""
        jaccard = JaccardThreshold(self.threshold)
        sizes = [F.size(s).cast("bigint") for s in (left, right)]
        non_adjacent = (
            F.abs(self.length_partition(sizes[0]) - self.length_partition(sizes[1])) > 1
        )
        pruned = non_adjacent | ~jaccard.holds(F.least(*sizes), *sizes)
        return F.when(pruned, False).otherwise(
            jaccard.holds(_intersection_size(left, right), *sizes)
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates and return ``doc_id``, ``n_signatures`` and ``class_id``.

        ``class_id`` is the minimum id in the document's connected component. Each input row yields
        one output row, even with a null or duplicate id. Other columns are ignored.
        """
        spark = docs.sparkSession
        digest = F.when(
            F.size("tokens") > 0, F.unhex(F.md5(fingerprint(F.col("tokens"))))
        )
        sets_df = docs.select(
            row_key().alias("key"), self.signatures(F.col("text")).alias("tokens")
        )
        sets_df = sets_df.withColumn("digest", digest)
        with shuffles_released(spark), passing_steps(spark) as checkpoint:
            sets_df = checkpoint(
                sets_df.withColumn("size", F.size("tokens").cast("bigint"))
            )
            distinct_df = sets_df.filter(F.col("size") > 0).groupBy("digest", "size")
            distinct_df = distinct_df.agg(
                F.min("key").alias("first"), F.first("tokens").alias("tokens")
            )
            nodes = checkpoint(
                distinct_df.withColumn("node", F.monotonically_increasing_id())
            )
            ordered_df = checkpoint(self._ordered(nodes))
            jaccard = JaccardThreshold(self.threshold)
            prefixes = self._prefixes(ordered_df)
            compute_overlaps = partial(_overlaps, nodes)
            labels = find_similar_components(
                ordered_df, prefixes, jaccard, compute_overlaps
            )

            nodes = nodes.select("node", "digest", "first").join(labels, "node", "left")
            nodes = nodes.withColumn("component", F.coalesce("component", "node"))
            class_ids = nodes.groupBy("component").agg(
                F.min("first")["doc_id"].alias("class_id")
            )
            class_lookup = join_skewed(nodes, class_ids, ["component"]).select(
                "digest", "class_id"
            )
            result_df = join_skewed(
                sets_df.select("key", "size", "digest"),
                class_lookup,
                ["digest"],
                "left",
            )
            result_df = result_df.select(
                "key.doc_id", "size", F.coalesce("class_id", "key.doc_id")
            )
            return materialize(result_df.toDF("doc_id", "n_signatures", "class_id"))

    def _anchored_chains(self, words: Column) -> Column:
        """Hash the chain after each anchor.

        ``words`` holds only anchors and content words, so anchor ``i`` at position ``pos`` is
        preceded by ``pos - i`` content words.
        """
        positions = self._anchor_places(words)
        return let(
            F.filter(words, lambda word: ~word.isin(*self.anchors)),
            lambda content_words: F.transform(
                F.filter(positions, lambda pos, i: pos - i < F.size(content_words)),
                lambda pos, i: self._chain(words[pos], content_words, pos - i),
            ),
        )

    def _anchorless_chains(self, words: Column) -> Column:
        """Hash a chain at every word of each long span delimited by anchors or text boundaries."""

        def hash_span(left: Column, right: Column) -> Column:
            length = right - left - 1
            is_long = (length >= self.long_stretch) | (3 * length >= F.size(words))
            chains = F.transform(
                F.slice(words, left + 2, length),
                lambda word, i: self._chain(word, words, left + i + 2),
            )
            return F.when(is_long, chains).otherwise(F.array())

        def hash_all_spans(ends: Column) -> Column:
            return F.transform(
                ends, lambda end, i: hash_span(F.nvl(F.get(ends, i - 1), start), end)
            )

        start = F.lit(-1)
        ends = F.concat(self._anchor_places(words), F.array(F.size(words)))
        return F.flatten(let(ends, hash_all_spans))

    def _anchor_places(self, words: Column) -> Column:
        positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*self.anchors), pos)
        )
        return F.filter(positions, lambda pos: pos.isNotNull())

    def _chain(self, anchor: Column, words: Column, start: Column) -> Column:
        chain_words = (
            F.get(words, start + self.distance * (i + 1) - 1) for i in range(self.chain)
        )
        return F.xxhash64(anchor, *chain_words)

    def _ordered(self, nodes: DataFrame) -> DataFrame:
        """Return sets with enough shared signatures to match, each with its rarest-first prefix."""
        postings = nodes.select("node", "size", F.explode("tokens").alias("signature"))
        shared_signatures = (
            postings.groupBy("signature").count().filter(F.col("count") > 1)
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))[
            "signature"
        ]
        prefix_length = JaccardThreshold(self.threshold).prefix_length(
            F.count("*"), F.col("size")
        )
        return (
            join_skewed(postings, shared_signatures, ["signature"])
            .groupBy("node", "size")
            .agg(
                F.count("*").alias("shared"),
                parity_bitmap("signature").alias("parity"),
                (F.sum(F.floor(F.log2("count"))) / F.col("size")).alias("typicality"),
                F.slice(rarest_first, 1, prefix_length).alias("prefix"),
            )
            .filter(F.size("prefix") > 0)
        )

    def _prefixes(self, ordered_df: DataFrame) -> DataFrame:
        """Index each prefix signature under its set's length partition and the next one."""
        postings = ordered_df.select(
            "*", F.posexplode("prefix").alias("position", "signature")
        )
        partition = self.length_partition(F.col("size"))
        index_keys = F.array(*[F.xxhash64("signature", partition + n) for n in (0, 1)])
        n_remaining = (F.col("shared") - F.col("position")).alias("rest")
        return postings.select(
            F.explode(index_keys).alias("token"), "node", "size", n_remaining
        )


def fingerprint(signatures: Column) -> Column:
    """Serialize a set of signatures as comma-separated hexadecimal values."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), ","
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets of signatures."""
    total_size = F.size(left) + F.size(right)
    return let(
        _intersection_size(left, right),
        lambda n: F.coalesce(F.try_divide(n, total_size - n), F.lit(1.0)),
    )


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right)).cast("bigint")


def _overlaps(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    joined_df = pairs
    for side in "ab":
        joined_df = join_skewed(
            joined_df,
            nodes.select("node", "tokens").toDF(side, f"tokens_{side}"),
            [side],
        )
    overlap = _intersection_size(F.col("tokens_a"), F.col("tokens_b"))
    return joined_df.select(*pairs.columns, overlap.alias("overlap"))
