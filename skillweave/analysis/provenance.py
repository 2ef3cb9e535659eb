"""Provenance reports: source overlap, merge conflicts, slug collisions, dropped references and change impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    struct,
)

from skillweave import model
from skillweave.frames import union_all, with_computed
from skillweave.functions.text import slug
from skillweave.operators.joins import lookup_join
from skillweave.operators.ranking import first_per_key, nulls_last
from skillweave.plans import ontology
from skillweave.plans.catalogue import Catalogue, skill_ids

_ENTITIES = {
    "skill": model.SKILLS,
    "capability": model.CAPABILITIES,
    "link": model.LINKS,
}

# Curated tables that reference a skill, with their foreign key columns.
_DEPENDANTS = {
    "synonym_rows": (model.SYNONYMS, ["skill_id"]),
    "link_rows": (model.LINKS, ["skill_id"]),
    "implication_rows": (model.IMPLIES, ["from_skill_id", "to_skill_id"]),
    "redirect_rows": (model.REDIRECTS, ["to_skill_id"]),
    "override_rows": (model.SKILL_VISIBILITY, ["skill_id"]),
}


def source_overlap(catalogue: Catalogue) -> DataFrame:
    """Count skills, capabilities and links by the combination of sources they appear in."""
    keys = union_all(
        catalogue.candidates(table.name)
        .dropna(subset=list(table.key))
        .select(
            lit(entity).alias("entity"), array(*table.key).alias("key"), "input_name"
        )
        for entity, table in _ENTITIES.items()
    )
    flags = {
        f"in_{name}": bool_or(col("input_name") == name) for name in catalogue.sources
    }
    return (
        keys.groupBy("entity", "key")
        .agg(*(flag.alias(name) for name, flag in flags.items()))
        .groupBy("entity", *flags)
        .agg(count("*").alias("key_count"))
    )


def skill_merge_conflicts(candidates: DataFrame) -> DataFrame:
    """Return non-null values from lower-priority sources that conflict with the published skill row."""
    skills = model.SKILLS
    deduplicated = first_per_key(
        candidates.filter("skill_id IS NOT NULL"),
        ["skill_id", "input_rank"],
        nulls_last(*skills.value_columns),
    )
    winner = first(struct("input_name", *skills.content_columns))
    comparison_structs = ", ".join(
        f"struct('{column}' AS column_name, winner.{column} AS winning_value, {column} AS losing_value)"
        for column in skills.content_columns
    )
    return (
        deduplicated.withColumn(
            "winner", winner.over(Window.partitionBy("skill_id").orderBy("input_rank"))
        )
        .selectExpr(
            "*",
            "input_name AS losing_input",
            "winner.input_name AS winning_input",
            f"inline(array({comparison_structs}))",
        )
        .filter(
            "losing_value IS NOT NULL AND losing_value IS DISTINCT FROM winning_value"
        )
        .select(
            "skill_id",
            "losing_input",
            "column_name",
            "winning_input",
            "winning_value",
            "losing_value",
        )
    )


def slug_collisions(
    batch: DataFrame, skills: DataFrame, concepts: DataFrame
) -> DataFrame:
    """Find slugs shared by multiple feed or ontology records, causing those records to be merged or numbered."""
    scopes = {
        "feed_skill": batch,
        "feed_subcategory": batch.selectExpr(
            "subcategory_id", "subcategory_name AS name"
        )
        .dropna()
        .distinct(),
        "ontology_skill": skills,
        "ontology_capability": concepts.select("name")
        .union(ontology.extract_domains(skills).select("name"))
        .distinct(),
    }
    scoped_names = union_all(
        df.select(lit(scope).alias("scope"), "name") for scope, df in scopes.items()
    )
    return (
        scoped_names.groupBy("scope", "name")
        .count()
        .groupBy("scope", slug("name").alias("slug"))
        .agg(
            F.sum("count").alias("member_count"),
            count("*").alias("name_count"),
            F.min("name").alias("min_name"),
            F.max("name").alias("max_name"),
        )
        .filter("member_count > 1")
    )


def dropped_references(
    skills: DataFrame, concepts: DataFrame, known_skill_ids: DataFrame
) -> DataFrame:
    """Return ontology references that produce no link or implication, with the reason and any suggested concept."""
    list_fields = [*ontology.CONCEPT_LISTS, *ontology.IMPLICATION_STRENGTHS]
    references = (
        with_computed(
            ontology.explode_lists(ontology.with_skill_id(skills), list_fields),
            "slug",
            slug("element"),
        )
        .withColumn("names_concept", col("field_name").isin(*ontology.CONCEPT_LISTS))
        .withColumn("target", expr("if(names_concept, element, slug)"))
    )
    targets = concepts.selectExpr(
        "true AS names_concept", "name AS target", "true AS is_known"
    ).union(known_skill_ids.selectExpr("false", "skill_id", "true"))
    reason = expr(
        """CASE WHEN NOT names_concept AND slug = skill_id THEN 'self_reference'
                WHEN is_known THEN NULL
                WHEN names_concept THEN 'unknown_concept'
                ELSE 'unknown_skill' END"""
    )
    dropped = (
        references.join(targets, ["names_concept", "target"], "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .groupBy("name", "field_name", "element", "reason", "names_concept", "slug")
        .agg(count("*").alias("occurrences"))
    )
    suggestions = (
        concepts.groupBy(slug("name").alias("slug"))
        .agg(F.min("name").alias("suggestion"), lit(True).alias("names_concept"))
        .filter("slug != ''")
    )
    return lookup_join(
        dropped, suggestions, ["names_concept", "slug"], "left"
    ).selectExpr(
        "name AS skill_name",
        "field_name",
        "element AS reference",
        "reason",
        "suggestion",
        "occurrences",
    )


def feed_change_impact(changes: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Count the rows in each curated table that reference each removed or renamed feed skill.

    ``changes`` is the result of ``feed_changes.find_changed_skills``.
    """
    curated = catalogue.sources["curated"].tables
    references = [
        curated[table.name]()
        .select(explode(array_distinct(array(*columns))), lit(ref_type))
        .toDF("skill_id", "use")
        for ref_type, (table, columns) in _DEPENDANTS.items()
    ]
    counts = (
        union_all([*references, skill_ids(catalogue).withColumn("use", lit("skill"))])
        .groupBy("skill_id")
        .agg(
            bool_or(col("use") == "skill").alias("still_in_catalogue"),
            *(
                count_if(col("use") == ref_type).alias(ref_type)
                for ref_type in _DEPENDANTS
            ),
        )
    )
    affected = changes.filter("change_type IN ('removed', 'renamed')")
    return (
        affected.select("source_id", "before.skill_id", "change_type")
        .join(counts, "skill_id", "left")
        .fillna({"still_in_catalogue": False} | dict.fromkeys(_DEPENDANTS, 0))
        .select(
            "source_id", "skill_id", "change_type", "still_in_catalogue", *_DEPENDANTS
        )
    )
