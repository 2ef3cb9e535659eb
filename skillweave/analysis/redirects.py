"""Resolve retired skill ids to their successors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from skillweave.concurrency import run_concurrently
from skillweave.frames import Tables
from skillweave.model import REDIRECTS
from skillweave.operators.joins import lookup_join
from skillweave.operators.paths import resolve_chains
from skillweave.operators.ranking import first_per_key
from skillweave.plans.catalogue import skill_ids
from skillweave.plans.merge import link_aggregates


def resolve_redirects(serving: Tables) -> DataFrame:
    """Return each retired id's final successor, with a ``status`` of ``resolved``, ``dangling`` or ``cycle``.

    If an id has multiple redirects, the latest is used.
    """
    latest = first_per_key(
        serving[REDIRECTS.name].dropna(subset=["from_skill_id", "to_skill_id"]),
        ["from_skill_id"],
        ["created_at DESC NULLS LAST", "to_skill_id"],
    )
    edges = latest.selectExpr("from_skill_id AS src", "to_skill_id AS dst")
    chains, known_skill_ids = run_concurrently(
        lambda: resolve_chains(edges), lambda: skill_ids(serving)
    )
    return chains.join(
        known_skill_ids, col("dst") == col("skill_id"), "left"
    ).selectExpr(
        "src AS from_skill_id",
        "dst AS final_skill_id",
        "int(hops) AS hops",
        "CASE WHEN dst IS NULL THEN 'cycle' WHEN skill_id IS NULL THEN 'dangling' ELSE 'resolved' END AS status",
    )


def successors(serving: Tables) -> DataFrame:
    """Map each retired ``skill_id`` to its ``successor_id``, for redirects that resolve to an existing skill."""
    resolved = resolve_redirects(serving).filter("status = 'resolved'")
    return resolved.selectExpr(
        "from_skill_id AS skill_id", "final_skill_id AS successor_id"
    )


def redirect_links(links: DataFrame, successor_lookup: DataFrame) -> DataFrame:
    """Remap retired skill ids in ``links`` using the output of ``successors``, then merge duplicate links."""
    return (
        lookup_join(
            links.dropna(subset=["capability_id", "skill_id"]),
            successor_lookup,
            "skill_id",
            "left",
        )
        .groupBy(
            "capability_id", coalesce("successor_id", "skill_id").alias("skill_id")
        )
        .agg(
            *link_aggregates(),
            count("*").alias("link_count"),
            count("successor_id").alias("moved_count")
        )
    )
