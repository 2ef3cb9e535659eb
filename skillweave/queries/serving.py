"""Queries that build the serving tables and report how they change between feed batches."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from skillweave import model
from skillweave.analysis.builds import table_changes, table_sizes
from skillweave.analysis.mentions import proposal_source
from skillweave.frames import union_all
from skillweave.jobs.build import DOCUMENTS, build, export_documents, merge_skills_into
from skillweave.jobs.deploy import promote_and_rebuild
from skillweave.jobs.serving_names import register_serving_views
from skillweave.operators.profiling import profile_columns
from skillweave.plans import ledger
from skillweave.plans.catalogue import Catalogue
from skillweave.plans.feed import feed_source
from skillweave.plans.merge import merge_skills
from skillweave.queries.inputs import open_catalogue
from skillweave.sources.table_folder import TableFolder
from skillweave.storage.keyed import KeyedTable
from skillweave.storage.scratch import materialize
from skillweave.storage.store import Store

NAMESPACE = "skills_marts"


def _with_previous_batch(catalogue: Catalogue, folder: TableFolder) -> Catalogue:
    _, previous_id = ledger.get_current_and_previous_ids(folder["feed_batches"])
    return catalogue.with_source(
        feed_source(lambda: ledger.get_snapshot(folder["feed_snapshots"], previous_id))
    )


def _publish_and_read(
    spark: SparkSession, data_dir: str, table: model.ServingTable
) -> DataFrame:
    store = Store.temporary(spark)
    store.publish({table.name: open_catalogue(spark, data_dir)[table.name]})
    return store[table.name]


def dim_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per skill, taking all columns from its highest-priority source."""
    return _publish_and_read(spark, data_dir, model.SKILLS)


def dim_skill_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each skill's synonyms, taking the preferred flag from the highest-priority source."""
    return _publish_and_read(spark, data_dir, model.SYNONYMS)


def dim_skill_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned redirects from retired ids. Chains are not collapsed."""
    return _publish_and_read(spark, data_dir, model.REDIRECTS)


def bridge_skill_implies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated and ontology implications where both endpoints are known skills."""
    return _publish_and_read(spark, data_dir, model.IMPLIES)


def dim_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per capability, from curated data, feed subcategories, and ontology domains and concepts."""
    return _publish_and_read(spark, data_dir, model.CAPABILITIES)


def bridge_capability_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one link per capability-skill pair, with the maximum weight across sources."""
    return _publish_and_read(spark, data_dir, model.LINKS)


def dim_skill_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each skill's earliest record in each source system."""
    return _publish_and_read(spark, data_dir, model.SKILL_SOURCES)


def dim_capability_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each capability's ids in each source system."""
    return _publish_and_read(spark, data_dir, model.CAPABILITY_SOURCES)


def tenant_skill_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned tenant overrides for skills. Skills without an override are enabled."""
    return _publish_and_read(spark, data_dir, model.SKILL_VISIBILITY)


def tenant_capability_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned tenant overrides for capabilities. Capabilities without an override are enabled."""
    return _publish_and_read(spark, data_dir, model.CAPABILITY_VISIBILITY)


def merged_implications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the implications from all sources, including those not served because of an unknown endpoint."""
    return open_catalogue(spark, data_dir).merged(model.IMPLIES.name)


def build_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten serving tables together and return the row and key counts of each."""
    store = Store.temporary(spark)
    build(store, open_catalogue(spark, data_dir))
    return table_sizes(store)


def serve_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the previous feed batch, then the current one, profiling the serving views after each build."""
    folder = TableFolder(spark, data_dir)
    store = Store.temporary(spark)
    catalogue = Catalogue.from_raw(folder)
    profiles = []
    register_serving_views(store, NAMESPACE)
    for build_number, batch_catalogue in enumerate(
        [_with_previous_batch(catalogue, folder), catalogue], 1
    ):
        build(store, batch_catalogue)
        profile_df = profile_columns(
            {name: spark.table(f"{NAMESPACE}.{name}") for name in model.SERVING_TABLES}
        )
        profiles.append(
            materialize(
                profile_df.selectExpr(
                    f"{build_number} AS build_number", "* EXCEPT (char_count)"
                )
            )
        )
    return union_all(profiles)


def promote_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest loaded batch, rebuild, and count the rows added to and removed from each serving table."""
    folder = TableFolder(spark, data_dir)
    store = Store.temporary(spark)
    store.publish(
        ChainMap({"feed_batches": folder["feed_batches"]}, Catalogue.from_raw(folder))
    )
    baseline_store = Store(spark, store.root)
    if batches := ledger.read_batches(store["feed_batches"]).values():
        latest_batch = max(
            batches, key=lambda batch: (batch.imported_micros, batch.batch_id)
        )
        promote_and_rebuild(store, latest_batch.batch_id, inputs=folder)
    return table_changes(baseline_store, store)


def incremental_skill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current skills into a table built from the previous feed batch and return each row's merge action."""
    folder = TableFolder(spark, data_dir)
    store = Store.temporary(spark)
    table = model.SKILLS
    catalogue = Catalogue.from_raw(folder)
    previous_catalogue = _with_previous_batch(catalogue, folder)
    store.commit(
        {
            table.name: KeyedTable(store, table.name, table.key).stage(
                previous_catalogue[table.name]
            )
        }
    )
    return merge_skills_into(store, catalogue[table.name])


def merge_fourth_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in draft skills from frequent mentions at the lowest priority and report each skill's selected source."""
    folder = TableFolder(spark, data_dir)
    catalogue = Catalogue.from_raw(folder)
    extended = catalogue.with_source(
        proposal_source(folder["skill_mentions"], catalogue[model.SYNONYMS.name])
    )
    merged_df = merge_skills(extended.candidates(model.SKILLS.name))
    return merged_df.selectExpr(*model.SKILLS.columns, "input_name AS winning_input")


def export_skill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested JSON document per served skill, then read the documents back."""
    store = Store.temporary(spark)
    export_documents(store, open_catalogue(spark, data_dir))
    return store[DOCUMENTS]
