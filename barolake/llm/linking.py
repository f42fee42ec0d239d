"""Exact clustering of similar sets without all-pairs comparison among near-duplicates.

Tokens in every set follow one global order. Two sets can only be similar if they share a prefix
token early enough in both (prefix and positional filtering: Xiao, Wang, Lin and Yu, WWW 2008), so
every similar pair occurs in some token's posting list. Each token also flips one bit of its set's
parity bitmap, so the Hamming distance between two bitmaps is a lower bound on the number of
differing tokens (Sandes, Teodoro and Melo, 2020). This prunes most false-positive candidates.

Each iteration compares a few pivots per posting list with the members outside their component. A
list is finished once all its members are in one component or have served as pivots. A group of
near-duplicates therefore costs a few comparisons per member, and no edge that would merge two
components is missed. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barolake.operators.components import connected_components, relabel_nodes
from barolake.operators.joins import join_skewed
from barolake.sources.scratch import materialize, passing_steps

MEMBERS_PER_SALT = 512
PIVOT_GROWTH = 32
# A token flips bit ``token % 64`` of word ``token // 64 % PARITY_WORDS``.
PARITY_WORDS = 16

# Takes node pairs ``a``, ``b`` and adds an ``overlap`` column, preserving all input columns.
OverlapFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, evaluated with exact integer arithmetic."""

    threshold: float

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold's numerator and denominator."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def holds(self, overlap, size, other_size):
        """Check whether the overlap and set sizes meet the threshold. Accepts columns or arrays."""
        num, denom = self.ratio
        return overlap * (num + denom) >= num * (size + other_size)

    def prefix_length(self, n_tokens: Column, size: Column) -> Column:
        """Count how many of a set's last ``n_tokens`` can be its first match with a similar set."""
        num, denom = self.ratio
        return F.greatest(n_tokens - F.ceil(size * num / denom) + 1, F.lit(0)).cast(
            "int"
        )


def parity_bitmap(token_col: str) -> Column:
    """Aggregate a group's tokens into a parity bitmap."""
    word = F.shiftright(token_col, 6).bitwiseAND(PARITY_WORDS - 1)
    bit = F.expr(f"shiftleft(1L, int({token_col} & 63))")
    return F.array(
        *[F.bit_xor(F.when(word == n, bit).otherwise(0)) for n in range(PARITY_WORDS)]
    )


def find_similar_components(
    nodes: DataFrame,
    prefixes: DataFrame,
    jaccard: JaccardThreshold,
    overlap_fn: OverlapFunction,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node that is similar to at least one other.

    ``nodes`` has one row per ``node``, with the number of tokens ``shared`` with any other node,
    their ``parity`` bitmap and a ``typicality`` score. The highest-scoring member of a posting list
    is its first pivot, which affects the cost but not the result. ``prefixes`` has one row per
    ``node`` and prefix ``token``, with the set's ``size`` and ``rest``, the number of tokens from
    this one onward.
    """
    with passing_steps(prefixes.sparkSession) as checkpoint:
        postings = checkpoint(_build_posting_lists(nodes, prefixes, jaccard))
        labels = postings.select("node", "component").filter(F.lit(False))
        n_pivots = 0
        while not (postings := checkpoint(_with_pivots(postings, n_pivots))).isEmpty():
            candidates = checkpoint(_generate_candidate_pairs(postings, jaccard))
            postings = postings.filter(~F.col("is_pivot")).drop("is_pivot", "length")
            n_pivots = PIVOT_GROWTH * max(n_pivots, 1)
            if not candidates.isEmpty():
                edges = _verify_candidates(candidates, jaccard, overlap_fn)
                merges = connected_components(
                    edges.select("class_a", "class_b").toDF("a", "b")
                )
                new_labels = merges.join(labels, "node", "left_anti")
                labels = checkpoint(
                    relabel_nodes(labels, "component", merges).unionByName(new_labels)
                )
                postings = relabel_nodes(postings, "component", merges)
        return materialize(labels)


def find_similarity_edges(
    nodes: DataFrame,
    prefixes: DataFrame,
    jaccard: JaccardThreshold,
    overlap_fn: OverlapFunction,
) -> DataFrame:
    """Return each similar pair once, as ``a``, ``b``, ``size_a``, ``size_b`` and ``overlap``."""
    postings = materialize(_build_posting_lists(nodes, prefixes, jaccard))
    lengths = postings.groupBy("token").agg(F.count("*").alias("length"))
    pivots = join_skewed(postings, lengths, ["token"]).withColumn(
        "is_pivot", F.lit(True)
    )
    candidates = materialize(
        _generate_candidate_pairs(pivots, jaccard).drop("class_a", "class_b")
    )
    return _verify_candidates(candidates, jaccard, overlap_fn)


def _build_posting_lists(
    nodes: DataFrame, prefixes: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Build pruned posting lists, keeping only the earliest token among identical lists."""
    list_stats = prefixes.groupBy("token").agg(
        F.struct(F.min("node"), F.max("node"), F.bit_xor(F.xxhash64("node"))).alias(
            "roster"
        ),
        F.count("*").alias("length"),
        F.sum("rest").alias("earliness"),
        F.min("size").alias("smallest"),
    )
    distinct_lists = (
        list_stats.filter(F.col("length") > 1)
        .groupBy("roster")
        .agg(F.max(F.struct("earliness", "token", "smallest")).alias("first"))
        .select("first.token", "first.smallest")
    )
    node_window = Window.partitionBy("node").orderBy(F.desc("rest"), "token")
    return (
        join_skewed(prefixes, distinct_lists, ["token"])
        .filter(jaccard.holds(F.col("rest"), F.col("size"), F.col("smallest")))
        .select(
            "token",
            "node",
            "size",
            "rest",
            F.lag("token").over(node_window).alias("previous"),
        )
        .join(nodes.select("node", "shared", "parity", "typicality"), "node")
        .withColumn("component", F.col("node"))
    )


def _with_pivots(postings: DataFrame, n_pivots: int) -> DataFrame:
    """Keep the posting lists that span multiple components and flag their pivots.

    The pivots are the most typical node plus about ``n_pivots`` from outside the largest component.
    """
    component_stats = postings.groupBy("token", "component").agg(
        F.count("*").alias("length"),
        F.max(F.struct("typicality", "node")).alias("leader"),
    )
    list_stats = component_stats.groupBy("token").agg(
        F.sum("length").alias("length"),
        (F.sum("length") - F.max("length")).alias("outsiders"),
        F.max(F.struct("length", "component"))["component"].alias("largest"),
        F.max("leader")["node"].alias("leader"),
    )
    # A node hashes to the same value in all its posting lists, so they tend to share pivots.
    uniform = F.shiftrightunsigned(F.xxhash64("node", F.lit(n_pivots)), 11) / 2**53
    sampled = (F.col("component") != F.col("largest")) & (
        uniform * F.col("outsiders") < n_pivots
    )
    return (
        join_skewed(postings, list_stats.filter(F.col("outsiders") > 0), ["token"])
        .withColumn("is_pivot", sampled | (F.col("node") == F.col("leader")))
        .drop("outsiders", "largest", "leader")
    )


def _generate_candidate_pairs(
    postings: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Generate pairs of a member ``a`` and a pivot ``b`` that may connect two components.

    Long posting lists are salted to reduce skew. Pairs with the same previous token are skipped,
    since that token's list covers them.
    """
    n_salts = F.ceil(F.col("length") / MEMBERS_PER_SALT)

    def prepare_side(df: DataFrame, side: str, salt: Column) -> DataFrame:
        cols = "size", "rest", "is_pivot", "previous", "shared", "parity"
        renames = {"node": side, "component": f"class_{side}"} | {
            c: f"{c}_{side}" for c in cols
        }
        return df.select("token", salt.alias("salt"), *renames).withColumnsRenamed(
            renames
        )

    members = prepare_side(postings, "a", F.pmod(F.xxhash64("node"), n_salts))
    pivots = prepare_side(
        postings.filter("is_pivot"), "b", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    xors = (
        F.col("parity_a")[n].bitwiseXOR(F.col("parity_b")[n])
        for n in range(PARITY_WORDS)
    )
    bitmap_bound = F.floor(
        (F.col("shared_a") + F.col("shared_b") - sum(map(F.bit_count, xors))) / 2
    )
    max_overlap = F.least("rest_a", "rest_b", bitmap_bound)
    return (
        members.join(pivots, ["token", "salt"])
        .filter(F.col("class_a") != F.col("class_b"))
        .filter(~F.col("is_pivot_a") | (F.col("a") < F.col("b")))
        .filter(F.coalesce(F.col("previous_a") != F.col("previous_b"), F.lit(True)))
        .filter(jaccard.holds(max_overlap, F.col("size_a"), F.col("size_b")))
        .select("a", "b", "size_a", "size_b", "class_a", "class_b")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, jaccard: JaccardThreshold, overlap_fn: OverlapFunction
) -> DataFrame:
    is_similar = jaccard.holds(F.col("overlap"), F.col("size_a"), F.col("size_b"))
    return overlap_fn(candidates).filter(is_similar)
