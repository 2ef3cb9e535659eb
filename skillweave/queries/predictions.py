"""Machine learning queries over the catalogue. Models with a holdout metric store and log it."""

from pyspark.sql import DataFrame, SparkSession

from skillweave import model
from skillweave.analysis.profiles import stated_skills
from skillweave.analysis.tenants import hidden_entities
from skillweave.learning import discovery, duplicates, recommendations, skill_labels
from skillweave.plans.catalogue import Catalogue
from skillweave.plans.merge import merge_skills
from skillweave.queries.inputs import read_current_batch
from skillweave.sources.table_folder import TableFolder
from skillweave.storage.store import Store


def predict_skill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current feed skill's category, to label uncategorised skills and detect misclassified ones."""
    return skill_labels.predict_categories(
        read_current_batch(TableFolder(spark, data_dir)), Store.temporary(spark)
    )


def predict_skill_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each curated skill as hard or soft, using a model trained on the feed."""
    folder = TableFolder(spark, data_dir)
    curated_df = merge_skills(
        Catalogue.from_raw(folder)
        .candidates(model.SKILLS.name)
        .filter("input_name = 'curated'")
    )
    return skill_labels.predict_types(
        read_current_batch(folder), curated_df, Store.temporary(spark)
    )


def recommend_profile_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten additional skills per profile and flag whether they include its holdout skill."""
    folder = TableFolder(spark, data_dir)
    catalogue = Catalogue.from_raw(folder)
    stated_df = stated_skills(folder["skill_mentions"], catalogue)
    hidden_df = hidden_entities(catalogue[model.SKILL_VISIBILITY.name])
    return recommendations.recommend_with_holdout(
        stated_df, hidden_df, Store.temporary(spark)
    )


def discover_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose draft capabilities with weighted members by clustering skills on usage, implications and description."""
    folder = TableFolder(spark, data_dir)
    catalogue = Catalogue.from_raw(folder)
    return discovery.discover_capabilities(
        catalogue, stated_skills(folder["skill_mentions"], catalogue)
    )


def learn_duplicate_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose redirects between likely duplicate skills, using a model trained on curator-labelled pairs."""
    folder = TableFolder(spark, data_dir)
    catalogue = Catalogue.from_raw(folder)
    return duplicates.propose_redirects(
        catalogue, Store.temporary(spark), folder["distinct_skill_pairs"]
    )
