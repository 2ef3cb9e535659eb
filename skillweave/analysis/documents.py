"""Denormalize each served skill into a nested document for an API or search index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from skillweave import model
from skillweave.concurrency import map_concurrently
from skillweave.frames import Tables
from skillweave.operators.joins import lookup_join
from skillweave.plans.catalogue import filter_served
from skillweave.storage.scratch import materialize


def skill_documents(serving: Tables) -> DataFrame:
    """Return each served skill with its synonyms, published implications and capabilities, and source systems.

    Arrays are sorted, deduplicated and never truncated. An array with no values is empty rather than null.
    """
    builders = (
        _select_skill_columns,
        _synonyms,
        _implied_skill_ids,
        _capabilities,
        _sources,
    )
    skills, elements, *remaining_dfs = map_concurrently(
        lambda builder: materialize(builder(serving)), builders
    )
    # Each row holds an element of one array, so a single aggregation can collect all four arrays.
    for df in remaining_dfs:
        elements = elements.unionByName(df, allowMissingColumns=True)
    array_aggs = (
        sort_array(collect_set(name)).alias(name)
        for name in elements.columns
        if name != "skill_id"
    )
    return (
        skills.join(elements, "skill_id", "left")
        .groupBy(*skills.columns)
        .agg(*array_aggs)
    )


def _select_skill_columns(serving: Tables) -> DataFrame:
    return filter_served(serving[model.SKILLS.name]).select(
        "skill_id", "name", "skill_type"
    )


def _synonyms(serving: Tables) -> DataFrame:
    return serving[model.SYNONYMS.name].selectExpr("skill_id", "synonym AS synonyms")


def _implied_skill_ids(serving: Tables) -> DataFrame:
    edges = serving[model.IMPLIES.name].filter(
        "lifecycle_state = 'published' AND from_skill_id != to_skill_id"
    )
    return edges.selectExpr(
        "from_skill_id AS skill_id", "to_skill_id AS implied_skill_ids"
    ).distinct()


def _capabilities(serving: Tables) -> DataFrame:
    published = (
        serving[model.CAPABILITIES.name]
        .filter("lifecycle_state = 'published'")
        .select("capability_id")
    )
    links = lookup_join(
        serving[model.LINKS.name], published, "capability_id", "left_semi"
    )
    return links.selectExpr("skill_id", "struct(capability_id, weight) AS capabilities")


def _sources(serving: Tables) -> DataFrame:
    return serving[model.SKILL_SOURCES.name].selectExpr("skill_id", "source AS sources")
