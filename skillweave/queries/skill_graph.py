"""Graph queries that traverse skill redirects and implications to any depth."""

from pyspark.sql import DataFrame, SparkSession

from skillweave.analysis import external_ids, implications, redirects
from skillweave.model import IMPLIES, LINKS
from skillweave.plans.catalogue import skill_ids
from skillweave.queries.inputs import open_catalogue
from skillweave.sources.table_folder import TableFolder


def resolve_redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired skill id to its final target, flagging cycles and dangling redirects."""
    return redirects.resolve_redirects(open_catalogue(spark, data_dir))


def apply_redirects_to_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capability links with retired skills replaced by their successors."""
    catalogue = open_catalogue(spark, data_dir)
    return redirects.redirect_links(
        catalogue[LINKS.name], redirects.successors(catalogue)
    )


def translate_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every external skill id, including ids since removed from their source, to its current canonical skill."""
    mappings_df = external_ids.external_id_mappings(TableFolder(spark, data_dir))
    return external_ids.resolve_external_ids(
        mappings_df, open_catalogue(spark, data_dir)
    )


def implied_skill_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the implications, with each pair's distance and highest confidence."""
    return implications.implied_skills(open_catalogue(spark, data_dir)[IMPLIES.name])


def implication_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of skills that form cycles in the implication graph."""
    return implications.implication_cycles(
        open_catalogue(spark, data_dir)[IMPLIES.name]
    )


def redundant_implications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transitively redundant implications that could be pruned."""
    return implications.redundant_implications(
        open_catalogue(spark, data_dir)[IMPLIES.name]
    )


def foundational_skill_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each skill with PageRank to measure how much of the catalogue depends on it."""
    catalogue = open_catalogue(spark, data_dir)
    return implications.compute_skill_pagerank(
        skill_ids(catalogue), catalogue[IMPLIES.name]
    )
