"""Weighted PageRank with a fixed number of iterations.

Each iteration adds the same amount to every node: the teleport term plus the redistributed dangling mass. A score
is therefore a weighted sum of power series terms, where term ``j`` (the ``wave`` column) is the result of
propagating unit mass from every node for ``j`` damped steps. The terms do not depend on the dangling mass, so
several run in one job, and they shrink as mass leaves the graph. Their coefficients are derived from the total
mass of each term, because the scores always sum to one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from skillweave.frames import union_all
from skillweave.operators.joins import lookup_join
from skillweave.storage.scratch import materialize, materialize_measured

_ITERATIONS_PER_JOB = 4


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_degree`` of each ``node``, starting from uniform scores.

    ``nodes`` is scanned three times. ``edges`` must have distinct (``src``, ``dst``) pairs of those nodes and a
    positive ``strength``.
    """
    node_count = nodes.count()
    edges = materialize(edges.selectExpr("src", "dst", "double(strength) AS strength"))
    with_totals = lookup_join(
        edges, edges.groupBy("src").agg(F.sum("strength").alias("total")), "src"
    )
    transitions = materialize(
        with_totals.selectExpr(
            "src AS node", "dst", f"strength / total * {damping}D AS share"
        )
    )
    terms, mass_totals = _propagate_mass(nodes, transitions, iterations)

    coefficients: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            coeff * total
            for coeff, total in zip(coefficients, mass_totals, strict=False)
        )
        coefficients.insert(0, (1 - propagated_mass) / max(node_count, 1))

    contributions = terms.select(
        "node", (col("mass") * get(lit(coefficients), "wave")).alias("score")
    )
    in_edges = edges.select(col("dst").alias("node"), lit(True).alias("arrival"))
    return (
        contributions.unionByName(in_edges, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("score").alias("score"), count("arrival").alias("in_degree"))
    )


def _propagate_mass(
    nodes: DataFrame, transitions: DataFrame, max_steps: int
) -> tuple[DataFrame, list[float]]:
    """Return the ``mass`` per ``node`` for steps 0 to ``max_steps``, and the total mass of each step from 1 onward."""
    current = nodes.select("node", lit(1.0).alias("mass"), lit(0).alias("wave"))
    terms, mass_totals = [current], []
    for batch_start in range(1, max_steps + 1, _ITERATIONS_PER_JOB):
        steps = range(
            batch_start, min(batch_start + _ITERATIONS_PER_JOB, max_steps + 1)
        )
        batch = []
        for step in steps:
            current = (
                lookup_join(transitions, current, "node")
                .groupBy(col("dst").alias("node"))
                .agg(expr("sum(mass * share) AS mass"), expr(f"{step} AS wave"))
            )
            batch.append(current)
        agg_exprs = {
            f"wave_{step}": expr(f"sum(mass * int(wave = {step}))") for step in steps
        }
        materialized, metrics = materialize_measured(union_all(batch), **agg_exprs)
        terms.append(materialized)
        mass_totals.extend(metrics[name] or 0.0 for name in agg_exprs)
        if not mass_totals[-1]:
            break
        current = materialized.filter(col("wave") == steps[-1])
    return union_all(terms), mass_totals
