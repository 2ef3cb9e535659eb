"""Publish the serving tables with a full rebuild or an incremental merge."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skillweave.analysis.documents import skill_documents
from skillweave.frames import Tables, null_safe_join_condition
from skillweave.model import SKILLS
from skillweave.operators.diff import align_by_key, change_label
from skillweave.plans.catalogue import Catalogue
from skillweave.storage.keyed import KeyedTable
from skillweave.storage.scratch import materialize
from skillweave.storage.store import Store

DOCUMENTS = "skill_documents"


def build(store: Store, catalogue: Catalogue, recreate: bool = False) -> None:
    """Overwrite all ten serving tables in one atomic commit."""
    catalogue = catalogue.for_all_tables()
    # Stage skills first so that implication endpoints are looked up there instead of rescanning every source.
    staged_skills = store.stage(SKILLS.name, catalogue[SKILLS.name])
    catalogue = catalogue.with_written(
        {SKILLS.name: store.read(SKILLS.name, staged_skills)}
    )
    store.publish(catalogue, recreate, staged={SKILLS.name: staged_skills})


def plan_skill_merge(existing_df: DataFrame, desired_df: DataFrame) -> DataFrame:
    """Return each skill in either table with its ``merge_action``: ``insert``, ``update``, ``delete`` or ``keep``.

    Timestamp-only differences do not count as updates, and updates preserve the existing ``created_at``.
    """
    action = change_label(
        "insert", "delete", dict.fromkeys(SKILLS.content_columns, "update"), same="keep"
    )
    merged_row = (
        when(col("merge_action") == "insert", col("after"))
        .when(
            col("merge_action") == "update",
            col("after").withField("created_at", col("before.created_at")),
        )
        .otherwise(col("before"))
    )
    plan_df = (
        align_by_key(existing_df, desired_df, SKILLS.key)
        .withColumn("merge_action", action)
        .withColumn("row", merged_row)
    )
    return plan_df.select(*SKILLS.key, "row.*", "merge_action")


def apply_skill_merge(store: Store, plan_df: DataFrame) -> None:
    """Apply a merge plan to the stored skills table. This operation is idempotent."""
    changes_df = plan_df.filter("merge_action != 'keep'")

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        join_condition = null_safe_join_condition("stored", "changed", SKILLS.key)
        unchanged_df = existing_df.alias("stored").join(
            changes_df.alias("changed"), join_condition, "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter("merge_action != 'delete'").drop("merge_action")
        )

    table = KeyedTable(store, SKILLS.name, SKILLS.key)
    store.commit(
        {
            SKILLS.name: table.stage_change(
                changes_df.drop("merge_action"), apply_changes
            )
        }
    )


def merge_skills_into(store: Store, desired_df: DataFrame) -> DataFrame:
    """Incrementally update the stored skills table to match ``desired_df`` and return the merge plan."""
    plan_df = materialize(plan_skill_merge(store[SKILLS.name], desired_df))
    apply_skill_merge(store, plan_df)
    return plan_df


def export_documents(store: Store, serving: Tables) -> str:
    """Export the skill documents as JSON Lines, replacing the previous export, and return the output directory."""
    store.commit(
        {
            DOCUMENTS: store.stage(
                DOCUMENTS, skill_documents(serving), file_format="json"
            )
        },
        recreate=True,
    )
    (output_dir,) = store.paths(DOCUMENTS)
    return output_dir
