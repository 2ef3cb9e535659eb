"""Connected and strongly connected components of a graph given as an edge list (``src``, ``dst``).

Both use aggregations and many-to-one joins, so high-degree nodes and giant components never end up in a single task.
Both return one row per ``node`` with ``component_id`` (the component's smallest node) and ``component_size``.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from skillweave.frames import union_all
from skillweave.operators.joins import lookup_join
from skillweave.operators.paths import node_degrees, transitive_closure
from skillweave.storage.scratch import materialize, materialize_counted, release

# Pruning continues while each pass retains at most this fraction of the edges.
_PRUNE_RATIO_THRESHOLD = 0.9
# Deep subgraphs need many phases, so switch to the transitive closure once it cannot exceed this many rows.
CLOSURE_BUDGET = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of all nodes that have an edge, ignoring edge direction.

    Each pass contracts every node into the minimum node within two hops, under a new pseudo-random ordering.
    Any graph shrinks geometrically (Bögeholz, Brand and Todor, ICDE 2020), and a star collapses in one pass.
    """
    edges = materialize(edges.select("src", "dst"))
    contractions = []
    for seed in count():
        adjacency = edges.selectExpr(
            "inline(array(struct(src AS node, dst AS other), struct(dst AS node, src AS other)))"
        )
        one_hop_min = adjacency.groupBy("other").agg(
            F.min(
                least(_random_sort_key("node", seed), _random_sort_key("other", seed))
            )
        )
        two_hop_candidates = lookup_join(
            adjacency, one_hop_min.toDF("other", "first"), "other"
        )
        representatives = materialize(
            two_hop_candidates.groupBy("node").agg(
                F.min("first")["node"].alias("label")
            )
        )
        contractions.append(representatives)
        previous_edges = edges
        edges, edge_count = materialize_counted(
            edges.join(representatives.toDF("src", "src_label"), "src")
            .join(representatives.toDF("dst", "dst_label"), "dst")
            .filter("src_label != dst_label")
            .selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            )
            .distinct()
        )
        release(previous_edges)
        if not edge_count:
            break
    labels = contractions[-1]
    for representatives in reversed(contractions[:-1]):
        with_final_labels = lookup_join(
            representatives, labels.toDF("label", "final"), "label", "left"
        )
        labels = with_final_labels.selectExpr("node", "coalesce(final, label) AS label")
    labels = materialize(labels)
    release(edges, *contractions)
    return _summarize_components(labels)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Find the strongly connected components with at least two nodes.

    Each phase labels every node with its minimum ancestor and minimum descendant under a pseudo-random ordering.
    If the two labels match, the node belongs to that label's component. Nodes in the same component share a label
    pair, so the remaining graph is split into subgraphs by label pair for the next phase.
    """
    remaining_edges, edge_count = _prune_acyclic_edges(edges.select("src", "dst"))
    assignments = [remaining_edges.toDF("node", "label").limit(0)]
    while edge_count:
        labels = _propagate_min_labels(remaining_edges, seed=len(assignments))
        assignments.append(
            labels.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS label"
            )
        )
        unassigned = labels.filter("ancestor != descendant")
        remaining_edges, edge_count = _prune_acyclic_edges(
            remaining_edges.join(unassigned.withColumnRenamed("node", "src"), "src")
            .join(
                unassigned.withColumnRenamed("node", "dst"),
                ["dst", "ancestor", "descendant"],
            )
            .select("src", "dst")
        )
        if edge_count and _count_pairs_within_groups(unassigned) <= CLOSURE_BUDGET:
            assignments.append(_label_by_closure(remaining_edges))
            break
    return _summarize_components(union_all(assignments)).filter("component_size > 1")


def _random_sort_key(node_column: str, seed: int) -> Column:
    """Build a sort key that gives nodes a deterministic pseudo-random order."""
    return expr(
        f"struct(xxhash64({seed}, {node_column}) AS hash, {node_column} AS node)"
    )


def _summarize_components(labels: DataFrame) -> DataFrame:
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, "label").drop("label")


def _prune_acyclic_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Iteratively drop the edges of nodes with zero in-degree or out-degree, as they cannot be part of a cycle."""
    edges, edge_count = materialize_counted(edges)
    while edge_count:
        internal_nodes = (
            node_degrees(edges).filter("outgoing > 0 AND incoming > 0").select("node")
        )
        internal_edges = edges
        for endpoint in edges.columns:
            internal_edges = lookup_join(
                internal_edges, internal_nodes.toDF(endpoint), endpoint, "left_semi"
            )
        previous_edges, previous_count = edges, edge_count
        edges, edge_count = materialize_counted(internal_edges.select("src", "dst"))
        release(previous_edges)
        if edge_count > _PRUNE_RATIO_THRESHOLD * previous_count:
            break
    return edges, edge_count


def _count_pairs_within_groups(labels: DataFrame) -> float:
    return (
        labels.groupBy("ancestor", "descendant")
        .count()
        .agg(F.sum(F.pow("count", 2)))
        .first()[0]
    )


def _label_by_closure(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with the smallest mutually reachable node as its ``label``."""
    paths = transitive_closure(edges.withColumn("strength", lit(1))).select(
        "src", "dst"
    )
    mutual_paths = paths.join(paths.toDF("dst", "src"), ["src", "dst"], "left_semi")
    return materialize(
        mutual_paths.groupBy("src")
        .agg(F.min(least("src", "dst")))
        .toDF("node", "label")
    )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's minimum ``ancestor`` and ``descendant`` in the seeded order, including the node itself.

    A node receives labels from its neighbours and from the node that its current label points to. This pointer
    jumping propagates a label around a long cycle in a logarithmic number of passes.
    """
    neighbours = edges.selectExpr(
        "true AS looks_back", "dst AS node", "src AS informant"
    ).union(edges.selectExpr("false", "src", "dst"))
    endpoints = neighbours.selectExpr(
        "looks_back", "explode(array(node, informant)) AS node"
    )
    materialized = labels = materialize(
        endpoints.distinct().withColumn("label", col("node"))
    )
    while True:
        messages = (
            neighbours.union(labels)
            .join(
                labels.withColumnRenamed("node", "informant"),
                ["looks_back", "informant"],
            )
            .selectExpr("looks_back", "node", "label", "NULL AS old_label")
        )
        min_labels = (
            labels.withColumn("old_label", col("label"))
            .unionByName(messages)
            .groupBy("looks_back", "node")
            .agg(
                F.min(_random_sort_key("label", seed))["node"].alias("label"),
                F.max("old_label").alias("old_label"),
            )
        )
        previous_labels = materialized
        materialized, changed_count = materialize_counted(
            min_labels, col("label") != col("old_label")
        )
        release(previous_labels)
        labels = materialized.drop("old_label")
        if not changed_count:
            break
    ancestors = labels.filter("looks_back").selectExpr("node", "label AS ancestor")
    descendants = labels.filter("NOT looks_back").selectExpr(
        "node", "label AS descendant"
    )
    return materialize(ancestors.join(descendants, "node"))
