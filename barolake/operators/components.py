"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.columns import explode_rows, alias_columns
from barolake.operators.joins import join_skewed
from barolake.sources.scratch import materialize, passing_steps


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an edge (``a``, ``b``).

    Each component is identified by one of its nodes. Every iteration maps each node to its
    lowest-hash neighbour and then to that neighbour's target, which removes a constant fraction of
    the nodes regardless of graph shape. Long chains therefore take logarithmically many iterations,
    each on a smaller graph, and a high-degree node's minimum is partially aggregated before the
    shuffle. Each hash seed is used for two iterations, enough to contract any star to one node.
    """
    with passing_steps(edges.sparkSession) as checkpoint:
        contractions = []
        edges = checkpoint(_normalize_edges(edges))
        while not edges.isEmpty():
            targets = _find_merge_targets(edges, seed=len(contractions) // 2)
            contraction = checkpoint(relabel_nodes(targets, "component", targets))
            edges = checkpoint(
                _normalize_edges(
                    relabel_nodes(
                        relabel_nodes(edges, "a", contraction), "b", contraction
                    )
                )
            )
            contractions.append(contraction)

        # Compose the contractions in reverse order, since later ones are smaller.
        labels = contractions.pop() if contractions else edges.toDF("node", "component")
        for contraction in reversed(contractions):
            labels = relabel_nodes(contraction, "component", labels)
        return materialize(labels)


def relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    labelled = join_skewed(df, label_lookup, [node_col], "left")
    return labelled.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            *alias_columns({"hash": F.xxhash64(F.lit(seed), node_col), "id": node_col})
        )
        for node_col in "ab"
    ]
    return (
        edges.select(
            F.least(*endpoints).alias("lowest"),
            explode_rows({"node": "a"}, {"node": "b"}),
        )
        .groupBy("node")
        .agg(F.min("lowest")["id"].alias("component"))
    )
