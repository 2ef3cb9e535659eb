"""Catalogue usage queries: mention resolution, profile scoring and profile matching."""

from pyspark.sql import DataFrame, SparkSession

from skillweave import model
from skillweave.analysis import (
    coverage,
    implications,
    matching,
    mentions,
    profiles,
    tenants,
)
from skillweave.analysis.vocabulary import served_terms
from skillweave.plans.catalogue import Catalogue
from skillweave.plans.ledger import get_lineage
from skillweave.queries.inputs import open_catalogue
from skillweave.sources.table_folder import TableFolder


def _load_mentions_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Catalogue]:
    folder = TableFolder(spark, data_dir)
    return folder["skill_mentions"], Catalogue.from_raw(folder)


def tenant_catalogue_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skills and capabilities visible to each tenant after applying its overrides."""
    return tenants.catalogue_sizes(open_catalogue(spark, data_dir))


def resolve_skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mention to its canonical skill using synonyms and redirects."""
    mentions_df, catalogue = _load_mentions_and_catalogue(spark, data_dir)
    return mentions.resolve_mentions(mentions_df, mentions.term_lookup(catalogue))


def tag_skills_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the positions of skill terms in each mention's text, regardless of text length."""
    mentions_df, catalogue = _load_mentions_and_catalogue(spark, data_dir)
    return mentions.tag_skills(mentions_df, served_terms(catalogue))


def suggest_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved terms that are one edit away from a known synonym."""
    mentions_df, catalogue = _load_mentions_and_catalogue(spark, data_dir)
    return mentions.suggest_synonyms(mentions_df, served_terms(catalogue))


def mentions_as_of_feed_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mention against the feed version as of its timestamp, and add the skill's current name."""
    folder = TableFolder(spark, data_dir)
    return mentions.resolve_as_of(
        folder["skill_mentions"],
        folder["feed_snapshots"],
        get_lineage(folder["feed_batches"]),
    )


def approx_skill_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct profiles and tenants using each skill, per month and overall."""
    mentions_df, catalogue = _load_mentions_and_catalogue(spark, data_dir)
    return profiles.skill_reach(mentions_df, mentions.term_lookup(catalogue))


def tenant_resolution_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's monthly mention resolution rate."""
    mentions_df, catalogue = _load_mentions_and_catalogue(spark, data_dir)
    return coverage.resolution_rates(mentions_df, mentions.term_lookup(catalogue))


def skill_retirement_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find served skills with no mentions and no incoming edges from other skills."""
    return coverage.unused_skills(*_load_mentions_and_catalogue(spark, data_dir))


def profile_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical skills stated in each profile, with tenant visibility applied."""
    return profiles.stated_skills(*_load_mentions_and_catalogue(spark, data_dir))


def expand_profile_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's stated and implied skills with confidence scores."""
    return profiles.expanded_skills(*_load_mentions_and_catalogue(spark, data_dir))


def score_profile_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each profile's coverage of each published capability, based on its stated and implied skills."""
    mentions_df, catalogue = _load_mentions_and_catalogue(spark, data_dir)
    return profiles.score_capabilities(
        profiles.expanded_skills(mentions_df, catalogue), catalogue
    )


def match_people_to_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five people for each vacancy within its tenant, ranked by skill overlap."""
    mentions_df, catalogue = _load_mentions_and_catalogue(spark, data_dir)
    return matching.match_people(
        profiles.stated_skills(mentions_df, catalogue),
        matching.vacancy_profiles(mentions_df),
    )


def suggest_implications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest implications missing from the catalogue, based on skill co-occurrence in profiles."""
    mentions_df, catalogue = _load_mentions_and_catalogue(spark, data_dir)
    return implications.suggest_implications(
        profiles.stated_skills(mentions_df, catalogue), catalogue[model.IMPLIES.name]
    )
