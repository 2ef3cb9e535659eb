"""Path algorithms for a directed graph represented as distinct (``src``, ``dst``) edges.

Traversal depth is unbounded. Each iteration is written to a scratch table, so a lost executor costs one task retry.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from skillweave.frames import union_all
from skillweave.operators.joins import count_rows_per_join_key, lookup_join, tiled_join
from skillweave.operators.ranking import first_per_key, top_per_key
from skillweave.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
    release,
)

# Each iteration of resolve_chains multiplies the distance covered by this factor.
_JUMPS_PER_PASS = 4
# The transitive closure uses path doubling only while it produces at most this many rows per known path.
DOUBLING_BUDGET = 8
# After this many iterations, the alternate path search contracts non-branching chains.
PASSES_BEFORE_SKIPPING = 12
# After this many iterations, routes that cannot return to their source are completed from the transitive closure.
PASSES_BEFORE_CLOSURE = 18


def node_degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree (``outgoing``) and in-degree (``incoming``) of each ``node``."""
    counts = count_rows_per_join_key(
        edges.selectExpr("src AS node"), edges.selectExpr("dst AS node"), ["node"]
    )
    return counts.selectExpr("node", "left_rows AS outgoing", "right_rows AS incoming")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``src`` to its terminal node (``dst``) and distance (``hops``) using pointer jumping.

    Each node must have at most one outgoing edge. ``dst`` and ``hops`` are null for chains that lead into a cycle.
    The number of iterations is logarithmic in the length of the longest chain.
    """
    active = materialize(edges.selectExpr("src", "dst", "1L AS hops"))
    resolved, max_hops = [], 1
    while True:
        successors = union_all([*resolved, active]).selectExpr(
            "src AS dst", "dst AS next", "hops AS more"
        )
        for _ in range(_JUMPS_PER_PASS - 1):
            active = active.join(successors, "dst", "left").selectExpr(
                "src", "coalesce(next, dst) AS dst", "hops + coalesce(more, 0) AS hops"
            )
        max_hops *= _JUMPS_PER_PASS
        hops = col("hops")
        advanced, counts = materialize_measured(
            active,
            moving=count_if(hops == max_hops),
            just_ended=count_if(hops == max_hops - 1),
        )
        resolved.append(advanced.filter(hops < max_hops))
        active = advanced.filter(hops == max_hops)
        # A terminating chain has a suffix of every shorter length, so if none has max_hops - 1, only cycles remain.
        if not counts["moving"] or not counts["just_ended"]:
            break
    return union_all(resolved).unionByName(
        active.select("src"), allowMissingColumns=True
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all reachable pairs of distinct nodes with their minimum ``hops`` and maximum ``confidence``.

    The two values may come from different paths. A path's confidence is the product of its edges' ``strength``,
    each in (0, 1]. Each iteration extends only the frontier (``is_open``): paths that are optimal at the maximum
    length reached so far. It appends entire known paths, doubling that length, unless the graph is so dense that
    appending single edges is much cheaper.
    """
    direct_paths, path_count = materialize_counted(
        edges.selectExpr(
            "src",
            "dst",
            "1 AS hops",
            "double(strength) AS confidence",
            "true AS is_open",
        )
    )
    paths, frontier_count = direct_paths, path_count
    while frontier_count:
        frontier = paths.filter("is_open").selectExpr(
            "src", "dst AS via", "hops AS so_far", "confidence AS factor"
        )
        suffixes = paths.withColumnRenamed("src", "via")
        pair_count, pair_bound = (
            count_rows_per_join_key(frontier, suffixes, ["via"])
            .agg(F.sum("pairs"), F.max("pairs"))
            .first()
        )
        if pair_count > DOUBLING_BUDGET * path_count:
            suffixes = direct_paths.withColumnRenamed("src", "via")
        extended = tiled_join(frontier, suffixes, ["via"], pair_bound).selectExpr(
            "src",
            "dst",
            "so_far + hops AS hops",
            "factor * confidence AS confidence",
            "is_open",
        )
        best_paths = (
            paths.withColumn("is_open", lit(False))
            .unionByName(extended.filter("src != dst"))
            .groupBy("src", "dst")
            .agg(
                F.min("hops").alias("hops"),
                F.max("confidence").alias("confidence"),
                expr("max(confidence) > max(if(is_open, -1, confidence))").alias(
                    "is_open"
                ),
            )
        )
        previous_paths = paths
        paths, counts = materialize_measured(
            best_paths, known=F.count("*"), open=count_if("is_open")
        )
        if previous_paths is not direct_paths:
            release(previous_paths)
        path_count = counts["known"]
        frontier_count = counts["open"]
    return paths.drop("is_open")


def find_shortest_alternate_paths(edges: DataFrame) -> DataFrame:
    """Return the edges that have an alternate path to ``dst``, with the shortest one's length as ``detour_hops``.

    An alternate path starts with a different edge from the same source and never revisits the source. One search per
    source therefore covers all its edges, by keeping the two shortest routes to each node with distinct first steps.
    """
    edges = materialize(edges)
    degrees, metrics = materialize_measured(
        node_degrees(edges), most_outgoing=F.max("outgoing")
    )
    branch_nodes = degrees.filter("outgoing > 1").selectExpr("node AS src")
    adjacency = edges.selectExpr("src AS node", "dst AS next", "1L AS length")
    routes, frontier_count = materialize_counted(
        edges.join(branch_nodes, "src", "left_semi").selectExpr(
            "src", "dst AS first_step", "dst AS node", "1L AS hops", "true AS is_fresh"
        )
    )
    route_batches = [routes]
    for iteration in count():
        if not frontier_count:
            break
        if iteration == PASSES_BEFORE_SKIPPING:
            adjacency = _contract_chains(
                adjacency, degrees.filter("outgoing = 1 AND incoming = 1")
            )
        if iteration == PASSES_BEFORE_CLOSURE:
            routes, completed = _complete_acyclic_routes(
                routes, transitive_closure(edges.withColumn("strength", lit(1)))
            )
            route_batches.append(completed)
        advanced = _advance_frontier(
            routes, adjacency, pair_bound=frontier_count * metrics["most_outgoing"]
        )
        routes, frontier_count = materialize_counted(advanced, col("is_fresh"))
        route_batches.append(routes)
    alternate_paths = (
        union_all(route_batches)
        .filter("is_fresh AND first_step != node")
        .groupBy("src", col("node").alias("dst"))
        .agg(F.min("hops").cast("int").alias("detour_hops"))
    )
    return edges.join(alternate_paths, ["src", "dst"])


def _extend_routes(
    routes: DataFrame, adjacency: DataFrame, pair_bound: int | None = None
) -> DataFrame:
    return (
        tiled_join(routes, adjacency, ["node"], pair_bound)
        .filter("next != src")
        .selectExpr(
            "src", "first_step", "next AS node", "hops + length AS hops", "is_fresh"
        )
    )


def _advance_frontier(
    routes: DataFrame, adjacency: DataFrame, pair_bound: int
) -> DataFrame:
    """Extend the frontier (``is_fresh``) by one step. Sources with an empty frontier are complete and are dropped."""
    frontier = routes.filter("is_fresh")
    visited = lookup_join(
        routes, frontier.select("src").distinct(), "src", "left_semi"
    ).withColumn("is_fresh", lit(False))
    candidates = visited.unionByName(
        _extend_routes(frontier, adjacency, pair_bound)
    ).repartition("src", "node")
    shortest = first_per_key(
        candidates, ["src", "node", "first_step"], ["hops", "is_fresh"]
    )
    return top_per_key(
        shortest, ["src", "node"], ["hops", "is_fresh", "first_step"], 2
    ).drop("rank")


def _complete_acyclic_routes(
    routes: DataFrame, closure: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the routes that can cycle back to their source, and all extensions of the other frontier routes."""
    return_paths = closure.selectExpr("src AS node", "dst AS src")
    acyclic = materialize(
        routes.filter("is_fresh").join(return_paths, ["src", "node"], "left_anti")
    )
    suffixes = closure.selectExpr("src AS node", "dst AS next", "hops AS length")
    return materialize(
        routes.join(return_paths, ["src", "node"], "left_semi")
    ), _extend_routes(acyclic, suffixes)


def _contract_chains(adjacency: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Extend each edge to bypass nodes whose in-degree and out-degree are both 1."""
    chain_edges = adjacency.join(chain_nodes, "node", "left_semi")
    shortcuts = resolve_chains(chain_edges.selectExpr("node AS src", "next AS dst"))
    return materialize(
        adjacency.join(
            shortcuts.withColumnRenamed("src", "next"), "next", "left"
        ).selectExpr(
            "node",
            "coalesce(dst, next) AS next",
            "length + coalesce(hops, 0) AS length",
        )
    )
