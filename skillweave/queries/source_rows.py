"""Queries that return each source's rows before the merge."""

from pyspark.sql import DataFrame, SparkSession

from skillweave import model
from skillweave.functions.text import id_base, slug
from skillweave.plans import feed, ontology
from skillweave.plans.curated import clean_curated
from skillweave.queries.inputs import read_current_batch
from skillweave.sources.table_folder import TableFolder


def _load_curated(
    spark: SparkSession, data_dir: str, table: model.ServingTable
) -> DataFrame:
    return clean_curated(TableFolder(spark, data_dir)[table.curated_file], table)


def name_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct feed or ontology name with its slug and the base for its stable id."""
    folder = TableFolder(spark, data_dir)
    names_df = (
        folder["feed_snapshots"]
        .select("name")
        .union(folder["ontology_records"].select("name"))
        .distinct()
    )
    return names_df.withColumns({"slug": slug("name"), "id_base": id_base("name")})


def curated_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated skills, cleaned but not yet merged."""
    return _load_curated(spark, data_dir, model.SKILLS)


def curated_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized curated synonyms."""
    return _load_curated(spark, data_dir, model.SYNONYMS)


def curated_implications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned curated implications. Self-loops and unknown endpoints are not filtered out."""
    return _load_curated(spark, data_dir, model.IMPLIES)


def curated_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated capabilities, cleaned but not yet merged."""
    return _load_curated(spark, data_dir, model.CAPABILITIES)


def curated_capability_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated capability-skill links with normalized ids."""
    return _load_curated(spark, data_dir, model.LINKS)


def curated_skill_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated skill provenance, preserving the case of external ids."""
    return _load_curated(spark, data_dir, model.SKILL_SOURCES)


def curated_capability_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated capability provenance, preserving the case of external ids."""
    return _load_curated(spark, data_dir, model.CAPABILITY_SOURCES)


def current_feed_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills in the current feed batch, including the publisher's original columns."""
    return feed.feed_skills(read_current_batch(TableFolder(spark, data_dir)))


def feed_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a preferred synonym from the name of each skill in the current feed batch."""
    return feed.feed_synonyms(read_current_batch(TableFolder(spark, data_dir)))


def feed_skill_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher's id and URL for each skill in the current feed batch."""
    return feed.feed_skill_sources(read_current_batch(TableFolder(spark, data_dir)))


def feed_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive capabilities from the subcategories in the current feed batch."""
    return feed.feed_capabilities(read_current_batch(TableFolder(spark, data_dir)))


def feed_capability_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each skill in the current feed batch to its subcategory."""
    return feed.feed_capability_skills(read_current_batch(TableFolder(spark, data_dir)))


def feed_capability_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source subcategory ids for each capability in the current feed batch."""
    return feed.feed_capability_sources(
        read_current_batch(TableFolder(spark, data_dir))
    )


def ontology_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ontology's skills, deduplicated by slug."""
    return ontology.ontology_skills(TableFolder(spark, data_dir)["ontology_skills"])


def ontology_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive synonyms from the ontology's names and synonym lists, marking the names as preferred."""
    return ontology.ontology_synonyms(TableFolder(spark, data_dir)["ontology_skills"])


def ontology_implications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weighted implication edges from the ontology's two lists of related skills."""
    return ontology.ontology_implications(
        TableFolder(spark, data_dir)["ontology_skills"]
    )


def ontology_skill_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's original name in the ontology."""
    return ontology.ontology_skill_sources(
        TableFolder(spark, data_dir)["ontology_skills"]
    )


def ontology_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ontology's technical domains to published capabilities and its concepts to draft capabilities."""
    folder = TableFolder(spark, data_dir)
    return ontology.ontology_capabilities(
        folder["ontology_skills"], folder["ontology_concepts"]
    )


def ontology_capability_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weighted capability-skill links from the ontology's seven lists of domains and concepts."""
    folder = TableFolder(spark, data_dir)
    return ontology.ontology_capability_links(
        folder["ontology_skills"], folder["ontology_concepts"]
    )


def ontology_capability_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capability's original name in the ontology."""
    folder = TableFolder(spark, data_dir)
    return ontology.ontology_capability_sources(
        folder["ontology_skills"], folder["ontology_concepts"]
    )
