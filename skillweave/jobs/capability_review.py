"""Apply the capability analysis results, persisting decisions in the curated file so that they survive rebuilds."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from skillweave.analysis import capabilities as analyses
from skillweave.frames import Tables
from skillweave.functions.text import normalize_text
from skillweave.jobs.deploy import CheckOutcome, deploy
from skillweave.model import CAPABILITIES, CAPABILITY_SOURCES, LINKS
from skillweave.plans.catalogue import Catalogue
from skillweave.sources.curated_files import read_curated, replace_curated
from skillweave.storage.scratch import materialize, materialize_counted
from skillweave.storage.store import Store

MIN_SKILLS = 5

_NEW_STATE = (
    "CASE review_action WHEN 'publish' THEN 'published' WHEN 'demote' THEN 'draft' END"
)


@dataclass(frozen=True)
class Review:
    """The review decision and resulting state for each capability, plus the redeployment's check results."""

    decisions: DataFrame
    checks: CheckOutcome


def decide_review_actions(serving: Tables, min_skills: int = MIN_SKILLS) -> DataFrame:
    """Return each capability that has a non-empty id, with its ``skill_count`` and ``review_action``.

    Published capabilities with no links get ``demote``. Drafts with at least ``min_skills`` skills get ``publish``, or
    ``hold`` if they are near duplicates of a capability that would survive a merge. All others get ``keep``.
    """
    capabilities_df = serving[CAPABILITIES.name]
    links_df = serving[LINKS.name]
    candidates_by_flag = {
        "is_empty": analyses.depublish_candidates(
            capabilities_df, links_df, serving[CAPABILITY_SOURCES.name]
        ),
        "is_mature": analyses.publish_candidates(capabilities_df, links_df).filter(
            col("skill_count") >= min_skills
        ),
        "is_duplicate": analyses.duplicate_clusters(capabilities_df, links_df).filter(
            "survivor_id != capability_id"
        ),
    }
    counts_df = links_df.groupBy("capability_id").agg(
        count("skill_id").alias("skill_count")
    )
    df = (
        capabilities_df.filter("capability_id != ''")
        .join(counts_df, "capability_id", "left")
        .fillna(0, "skill_count")
    )
    for flag, candidates_df in candidates_by_flag.items():
        df = df.join(
            candidates_df.select("capability_id", lit(True).alias(flag)).distinct(),
            "capability_id",
            "left",
        )
    action_sql = """CASE WHEN is_empty AND lifecycle_state = 'published' THEN 'demote'
                     WHEN is_mature THEN if(is_duplicate, 'hold', 'publish')
                     ELSE 'keep' END AS review_action"""
    return df.selectExpr(*CAPABILITIES.columns, "skill_count", action_sql)


def review_capabilities(
    store: Store,
    curated_dir: str,
    min_skills: int = MIN_SKILLS,
    reviewed_at: datetime | None = None,
    earlier: Catalogue | None = None,
) -> Review:
    """Review the deployed capabilities, upsert the changed ones into the curated file, and redeploy.

    Other rows are preserved, and the file is not rewritten if nothing changes. A run that fails after the rewrite is
    safe to retry: it makes the same decisions and overwrites the same rows. See ``deploy`` for ``earlier``.
    """
    actions_df, change_count = materialize_counted(
        decide_review_actions(store, min_skills), expr(_NEW_STATE).isNotNull()
    )
    if change_count:
        updates = {
            "lifecycle_state": expr(_NEW_STATE),
            "updated_at": lit(reviewed_at or datetime.now(UTC)),
        }
        changed_df = (
            actions_df.withColumns(updates)
            .filter("lifecycle_state IS NOT NULL")
            .select(*CAPABILITIES.columns)
        )
        changed_ids_df = changed_df.selectExpr("capability_id AS replaced_id")
        existing_df = read_curated(store.spark, curated_dir, CAPABILITIES)
        unchanged_df = existing_df.join(
            changed_ids_df,
            normalize_text("capability_id") == col("replaced_id"),
            "left_anti",
        )
        replace_curated(unchanged_df.unionByName(changed_df), curated_dir, CAPABILITIES)
    check_outcome = deploy(store, curated_dir, earlier=earlier)

    curated_ids_df = (
        store[CAPABILITIES.curated_file]
        .select(normalize_text("capability_id"), lit(True))
        .distinct()
    )
    decisions_df = (
        actions_df.selectExpr(
            "capability_id",
            "skill_count",
            "review_action",
            "lifecycle_state AS previous_state",
        )
        .join(
            store[CAPABILITIES.name].select("capability_id", "lifecycle_state"),
            "capability_id",
            "left",
        )
        .join(
            curated_ids_df.toDF("capability_id", "is_curated"), "capability_id", "left"
        )
        .fillna(False, "is_curated")
    )
    return Review(materialize(decisions_df), check_outcome)
