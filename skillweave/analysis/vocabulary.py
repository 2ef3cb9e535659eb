"""Normalize skill synonyms into terms and resolve terms to skills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, count, count_if, expr, lit

from skillweave import model
from skillweave.frames import Tables
from skillweave.functions.text import normalize_text
from skillweave.operators.joins import lookup_join
from skillweave.plans.catalogue import filter_served


def normalize_synonyms(synonyms: DataFrame) -> DataFrame:
    """Normalize each synonym into a ``term`` and drop empty terms. A null ``is_preferred`` defaults to false."""
    is_preferred = coalesce("is_preferred", lit(False)).alias("is_preferred")
    return synonyms.select(
        "skill_id", normalize_text("synonym").alias("term"), is_preferred
    ).filter("term != ''")


def served_terms(serving: Tables) -> DataFrame:
    """Return the normalized synonyms of the skills served to applications."""
    skills = filter_served(serving[model.SKILLS.name]).select("skill_id")
    return lookup_join(
        normalize_synonyms(serving[model.SYNONYMS.name]),
        skills,
        "skill_id",
        "left_semi",
    )


def resolve_terms(terms: DataFrame) -> DataFrame:
    """Resolve each term to one skill, with counts of the skills that use it and that mark it as preferred.

    The smallest skill id with the term marked as preferred is chosen, falling back to the smallest id overall.
    """
    return (
        terms.groupBy("term", "skill_id")
        .agg(bool_or("is_preferred").alias("is_preferred"))
        .groupBy("term")
        .agg(
            count("*").alias("skill_count"),
            count_if("is_preferred").alias("preferred_count"),
            expr(
                "coalesce(min(if(is_preferred, skill_id, NULL)), min(skill_id))"
            ).alias("chosen_skill_id"),
        )
    )


def ambiguous_terms(terms: DataFrame) -> DataFrame:
    """Return the ``resolve_terms`` rows for terms that map to more than one skill."""
    return resolve_terms(terms).filter("skill_count > 1")
