"""Queries for pending feed versions and for changes between loaded batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from skillweave.concurrency import run_concurrently
from skillweave.plans import (
    feed_changes,
    feed_records,
    ledger,
    skill_ids,
    waiting_versions,
)
from skillweave.queries.inputs import read_current_batch
from skillweave.sources.schemas import FEED_ATTRIBUTIONS
from skillweave.sources.table_folder import TableFolder
from skillweave.storage.scratch import materialize
from skillweave.storage.store import Store


def feed_export_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every element that would fail a pending version's import, with the reason."""
    return waiting_versions.violations(TableFolder(spark, data_dir)["feed_exports"])


def flatten_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the skill records of valid pending versions into typed columns."""
    exports = TableFolder(spark, data_dir)["feed_exports"]
    accepted = waiting_versions.get_accepted_elements(
        exports, *feed_records.SKILL_FIELDS, "payload"
    )
    return feed_records.extract_skill_records(
        accepted, "version_label", "file_position"
    )


def feed_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributions that consumers should display for each valid pending version."""
    exports = TableFolder(spark, data_dir)["feed_exports"]
    return feed_records.extract_attributions(
        waiting_versions.get_accepted_elements(exports, *FEED_ATTRIBUTIONS)
    )


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields of each feed version to detect schema drift: added, removed or retyped fields."""
    tables = TableFolder(spark, data_dir)
    return feed_records.profile_schema_drift(
        tables["feed_snapshots"], tables["feed_exports"]
    )


def assign_stable_skill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing or newly allocated stable skill id for each record in the valid pending versions."""
    tables = TableFolder(spark, data_dir)
    records = waiting_versions.records_with_skill_ids(
        tables["feed_exports"], tables["feed_snapshots"]
    )
    return records.select("version_label", "source_id", "name", "skill_id", "is_new")


def upsert_skill_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the id map of the loaded batches, upsert each valid pending version in order, and return the map."""
    tables = TableFolder(spark, data_dir)
    store = Store.temporary(spark)
    records, _ = run_concurrently(
        lambda: materialize(
            waiting_versions.records_with_skill_ids(
                tables["feed_exports"], tables["feed_snapshots"]
            )
        ),
        lambda: store.publish(
            {"feed_id_map": skill_ids.build_id_map(tables["feed_snapshots"])}
        ),
    )
    # Collects only one row per version to the driver.
    for _, label in sorted(
        records.select(unix_micros("imported_at"), "version_label").distinct().collect()
    ):
        version_records = records.filter(col("version_label") == label)
        store.publish(
            {
                "feed_id_map": skill_ids.upsert_id_map(
                    store["feed_id_map"], version_records
                )
            }
        )
    return store["feed_id_map"]


def feed_import_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between each version due for promotion and the batch it would replace, without importing."""
    tables = TableFolder(spark, data_dir)
    return waiting_versions.promotion_diffs(
        tables["feed_exports"], tables["feed_snapshots"], tables["feed_batches"]
    )


def feed_batch_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between each loaded batch, including trial versions, and the batch current at its load time."""
    tables = TableFolder(spark, data_dir)
    batches = ledger.read_batches(tables["feed_batches"]).values()
    predecessors = {
        batch.batch_id: batch.previous_id
        for batch in batches
        if batch.previous_id is not None
    }
    return feed_changes.count_changes_by_batch(tables["feed_snapshots"], predecessors)


def current_feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of the current feed batch, which is not necessarily the latest."""
    return read_current_batch(TableFolder(spark, data_dir))


def feed_batch_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two batches compared by the version diff, with the stored skill count of each."""
    tables = TableFolder(spark, data_dir)
    is_compared = col("import_batch_id").isin(
        *ledger.get_current_and_previous_ids(tables["feed_batches"])
    )
    skill_counts = (
        tables["feed_snapshots"].filter(is_compared).groupBy("import_batch_id").count()
    )
    batch_pair = ledger.get_batch_pair(tables["feed_batches"])
    return (
        batch_pair.join(
            skill_counts.toDF("import_batch_id", "skill_count"),
            "import_batch_id",
            "left",
        )
        .join(
            skill_counts.toDF("previous_batch_id", "previous_skill_count"),
            "previous_batch_id",
            "left",
        )
        .select(*batch_pair.columns, "skill_count", "previous_skill_count")
        .fillna(0)
    )


def feed_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills that changed between the previous and current batches, with one change type per skill."""
    tables = TableFolder(spark, data_dir)
    return feed_changes.diff_snapshots(
        tables["feed_snapshots"],
        *ledger.get_current_and_previous_ids(tables["feed_batches"])
    )


def feed_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between the previous and current batches by change type."""
    return feed_changes.summarize_diff(feed_version_diff(spark, data_dir)).orderBy(
        "change_type"
    )


def feed_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all column-level changes between the previous and current batches, not just the first per skill."""
    tables = TableFolder(spark, data_dir)
    return feed_changes.find_column_changes(
        tables["feed_snapshots"],
        *ledger.get_current_and_previous_ids(tables["feed_batches"])
    )


def feed_skill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the full feed snapshots into validity intervals per skill (SCD Type 2)."""
    tables = TableFolder(spark, data_dir)
    return feed_changes.build_skill_history(
        tables["feed_snapshots"], ledger.get_lineage(tables["feed_batches"])
    )
