"""Queries over the skill implication graph, where an edge means that having one skill implies having another."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from skillweave.functions.numbers import ceil_div
from skillweave.operators.components import strongly_connected_components
from skillweave.operators.overlap import SetMembership, overlap_join
from skillweave.operators.pagerank import pagerank
from skillweave.operators.paths import find_shortest_alternate_paths, transitive_closure
from skillweave.storage.scratch import materialize

_EDGE_COLUMNS = {"src": "from_skill_id", "dst": "to_skill_id"}


def live_edges(implications: DataFrame) -> DataFrame:
    """Return published edges with strength in (0, 1], excluding self-loops and keeping the maximum strength per edge."""
    valid_edges = implications.filter(
        "lifecycle_state = 'published' AND strength > 0 AND strength <= 1 AND from_skill_id != to_skill_id"
    )
    return (
        valid_edges.groupBy(*_EDGE_COLUMNS.values())
        .agg(F.max("strength"))
        .toDF(*_EDGE_COLUMNS, "strength")
    )


def implied_skills(implications: DataFrame) -> DataFrame:
    """Compute the transitive closure of the graph, with the minimum ``hops`` and maximum ``confidence`` per pair."""
    return transitive_closure(live_edges(implications)).withColumnsRenamed(
        _EDGE_COLUMNS
    )


def implication_cycles(implications: DataFrame) -> DataFrame:
    """Find groups of skills that imply each other (strongly connected components)."""
    return strongly_connected_components(live_edges(implications)).toDF(
        "skill_id", "cycle_id", "cycle_size"
    )


def redundant_implications(implications: DataFrame) -> DataFrame:
    """Find edges that are transitively implied by other edges, with the length of the shortest alternate path."""
    return find_shortest_alternate_paths(live_edges(implications)).withColumnsRenamed(
        _EDGE_COLUMNS
    )


def compute_skill_pagerank(
    known_skill_ids: DataFrame, implications: DataFrame
) -> DataFrame:
    """Compute each skill's PageRank and in-degree in the implication graph."""
    return pagerank(known_skill_ids.toDF("node"), live_edges(implications)).toDF(
        "skill_id", "score", "implied_by"
    )


def suggest_implications(
    profile_skills: DataFrame,
    implications: DataFrame,
    min_support: int = 10,
    min_confidence: Fraction = Fraction(3, 5),
) -> DataFrame:
    """Suggest missing implication edges by mining association rules from profile skills.

    Each skill is represented as the set of profiles that have it, and a rule requires enough overlap between two such
    sets. The overlap join defers each skill's largest profiles to avoid generating all skill pairs for them.
    """
    profile_key = ["tenant_id", "profile_id"]
    memberships = materialize(profile_skills.select(*profile_key, "skill_id"))
    frequent_skills = materialize(
        memberships.groupBy("skill_id").count().filter(col("count") >= min_support)
    )
    with_support = materialize(memberships.join(frequent_skills, "skill_id"))
    min_overlap = ceil_div(
        col("from_count") * min_confidence.numerator, min_confidence.denominator
    )
    antecedents = with_support.selectExpr(
        *profile_key, "skill_id AS from_skill_id", "count AS from_count"
    ).withColumn("required", greatest(min_overlap, lit(min_support)))
    consequents = with_support.selectExpr(
        *profile_key, "skill_id AS to_skill_id", "count AS to_count"
    )
    rules = overlap_join(
        SetMembership(antecedents, ["from_skill_id", "from_count", "required"]),
        SetMembership(consequents, ["to_skill_id", "to_count"]),
        member=profile_key,
        where=expr("from_skill_id != to_skill_id AND to_count >= required"),
    )
    profile_count = memberships.select(*profile_key).distinct().agg(count("*")).scalar()
    confidence = col("shared") / col("from_count")
    return rules.join(
        implications.select(*_EDGE_COLUMNS.values()).distinct(),
        list(_EDGE_COLUMNS.values()),
        "left_anti",
    ).select(
        *_EDGE_COLUMNS.values(),
        col("shared").alias("both_count"),
        "from_count",
        "to_count",
        confidence.alias("confidence"),
        (confidence / (col("to_count") / profile_count)).alias("lift"),
    )
