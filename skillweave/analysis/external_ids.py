"""Resolve skill ids from external systems to current canonical skills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, struct, when

from skillweave import model
from skillweave.analysis.redirects import successors
from skillweave.frames import Tables, union_all
from skillweave.functions.text import slug_sql
from skillweave.operators.joins import lookup_join
from skillweave.plans import feed, ontology
from skillweave.plans.curated import clean_curated

_EXTERNAL_ID = ["source", "source_id"]


def external_id_mappings(raw: Tables) -> DataFrame:
    """Collect all mappings from external id to ``skill_id`` across curated data, every feed batch and the ontology."""
    mappings = [
        clean_curated(raw[model.SKILL_SOURCES.curated_file], model.SKILL_SOURCES),
        raw["feed_snapshots"].withColumn("source", lit(feed.SOURCE_LABEL)),
        raw["ontology_skills"].selectExpr(
            f"'{ontology.LABEL}' AS source",
            "name AS source_id",
            f"{slug_sql('name')} AS skill_id",
        ),
    ]
    return union_all(df.select(*_EXTERNAL_ID, "skill_id") for df in mappings).dropna()


def resolve_external_ids(mappings: DataFrame, serving: Tables) -> DataFrame:
    """Count the candidate skills for each external id after following redirects, and return the skill if unique.

    ``status`` is ``unknown``, ``mapped`` or ``ambiguous``. ``is_redirected`` is true if no mapping points directly
    to the resolved skill.
    """
    resolved = lookup_join(
        mappings, successors(serving), "skill_id", "left"
    ).selectExpr(
        *_EXTERNAL_ID,
        "coalesce(successor_id, skill_id) AS skill_id",
        "successor_id IS NOT NULL AS is_redirected",
    )
    targets = resolved.groupBy(*_EXTERNAL_ID, "skill_id").agg(
        bool_and("is_redirected").alias("is_redirected")
    )
    skills = serving[model.SKILLS.name].selectExpr(
        "skill_id", "lifecycle_state", "true AS is_known"
    )
    candidate = when(
        col("is_known"), struct("skill_id", "lifecycle_state", "is_redirected")
    )
    status = "CASE candidate_count WHEN 0 THEN 'unknown' WHEN 1 THEN 'mapped' ELSE 'ambiguous' END AS status"
    return (
        lookup_join(targets, skills, "skill_id", "left")
        .groupBy(*_EXTERNAL_ID)
        .agg(
            count("is_known").alias("candidate_count"), F.min(candidate).alias("skill")
        )
        .withColumn("skill", when(col("candidate_count") == 1, col("skill")))
        .selectExpr(*_EXTERNAL_ID, "candidate_count", status, "skill.*")
    )
