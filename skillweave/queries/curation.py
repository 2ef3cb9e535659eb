"""Curation queries that find capabilities to publish, retire or merge, and skills and sources to fix."""

from pyspark.sql import DataFrame, SparkSession

from skillweave import model
from skillweave.analysis import capabilities, duplicate_skills, provenance, vocabulary
from skillweave.plans.catalogue import Catalogue, skill_ids
from skillweave.plans.feed_changes import find_changed_skills
from skillweave.plans.ledger import get_current_and_previous_ids
from skillweave.queries.inputs import read_current_batch, open_catalogue
from skillweave.sources.table_folder import TableFolder


def _capabilities_and_links(catalogue: Catalogue) -> tuple[DataFrame, DataFrame]:
    return catalogue[model.CAPABILITIES.name], catalogue[model.LINKS.name]


def capability_publish_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return draft capabilities with linked skills, ordered by skill count descending."""
    return capabilities.publish_candidates(
        *_capabilities_and_links(open_catalogue(spark, data_dir))
    )


def capability_depublish_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capabilities with no linked skills, along with their sources."""
    catalogue = open_catalogue(spark, data_dir)
    capability_sources = catalogue[model.CAPABILITY_SOURCES.name]
    return capabilities.depublish_candidates(
        *_capabilities_and_links(catalogue), capability_sources
    )


def capability_dedup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all capability pairs whose skill sets have a Jaccard similarity of at least 0.3, most similar first."""
    return capabilities.dedup_candidates(
        *_capabilities_and_links(open_catalogue(spark, data_dir))
    )


def approx_capability_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar capability pairs using sketches, then verify each candidate. May miss a few pairs."""
    return capabilities.find_approximate_duplicates(
        *_capabilities_and_links(open_catalogue(spark, data_dir))
    )


def capability_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of duplicate capabilities and the surviving record of each."""
    return capabilities.duplicate_clusters(
        *_capabilities_and_links(open_catalogue(spark, data_dir))
    )


def merged_capability_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links each surviving capability would have after merging its duplicates."""
    capabilities_df, links_df = _capabilities_and_links(open_catalogue(spark, data_dir))
    return capabilities.merge_links_into_survivors(
        links_df, capabilities.duplicate_clusters(capabilities_df, links_df)
    )


def capability_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogue counts by capability group and state, with subtotals and a grand total."""
    return capabilities.group_report(
        *_capabilities_and_links(open_catalogue(spark, data_dir))
    )


def approx_capability_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of skills per capability by state, to help choose a publishing threshold."""
    return capabilities.size_quantiles(
        *_capabilities_and_links(open_catalogue(spark, data_dir))
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skills, capabilities and links for each combination of sources."""
    return provenance.source_overlap(open_catalogue(spark, data_dir))


def skill_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values from lower-priority sources that conflict with or are missing from the published skills."""
    return provenance.skill_merge_conflicts(
        open_catalogue(spark, data_dir).candidates(model.SKILLS.name)
    )


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slugs shared by multiple records from the same source."""
    tables = TableFolder(spark, data_dir)
    return provenance.slug_collisions(
        read_current_batch(tables),
        tables["ontology_skills"],
        tables["ontology_concepts"],
    )


def dropped_ontology_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ontology list entries that the build drops, so the ontology's editors can fix them."""
    tables = TableFolder(spark, data_dir)
    known_skill_ids = skill_ids(Catalogue.from_raw(tables))
    return provenance.dropped_references(
        tables["ontology_skills"], tables["ontology_concepts"], known_skill_ids
    )


def feed_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curated rows that depend on skills removed or renamed in the current feed batch."""
    tables = TableFolder(spark, data_dir)
    changes = find_changed_skills(
        tables["feed_snapshots"], *get_current_and_previous_ids(tables["feed_batches"])
    )
    return provenance.feed_change_impact(changes, Catalogue.from_raw(tables))


def ambiguous_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that match multiple served skills, and the skill each term resolves to."""
    return vocabulary.ambiguous_terms(
        vocabulary.served_terms(open_catalogue(spark, data_dir))
    )


def near_duplicate_skill_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all skill pairs with names within edit distance 2, and whether a redirect links them."""
    catalogue = open_catalogue(spark, data_dir)
    return duplicate_skills.near_duplicate_names(
        catalogue[model.SKILLS.name], catalogue[model.REDIRECTS.name]
    )


def approx_similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of current feed skills with near-duplicate descriptions."""
    pairs = duplicate_skills.similar_descriptions(
        read_current_batch(TableFolder(spark, data_dir)), "source_id"
    )
    return pairs.toDF("source_a_id", "source_b_id", "similarity")


def skill_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every skill to a cluster of likely duplicates based on synonyms and redirects."""
    catalogue = open_catalogue(spark, data_dir)
    synonyms = catalogue[model.SYNONYMS.name]
    redirects = catalogue[model.REDIRECTS.name]
    return duplicate_skills.identity_clusters(skill_ids(catalogue), synonyms, redirects)
