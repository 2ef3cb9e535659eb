"""Rules for merging candidate rows from multiple sources into the serving tables.

Entities match on exact ids only. Priority is determined by the input a row came from, not its ``source`` label.
Remaining ties are broken on the other columns, so results are deterministic for any input order or partitioning.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillweave import model
from skillweave.frames import union_all
from skillweave.functions.sql import quoted
from skillweave.model import ServingTable
from skillweave.operators.ranking import first_per_key, nulls_last

# Sorts published first, then draft, then any other state or null.
STATE_RANK = (
    "CASE lifecycle_state WHEN 'published' THEN 0 WHEN 'draft' THEN 1 ELSE 2 END"
)


def union_inputs(table: ServingTable, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named inputs, given in descending priority, tagging each row with ``input_name`` and ``input_rank``."""
    return union_all(
        df.selectExpr(
            *table.columns, f"{quoted(name)} AS input_name", f"{rank} AS input_rank"
        )
        for rank, (name, df) in enumerate(inputs.items())
    )


def merge_skills(candidates: DataFrame) -> DataFrame:
    """Keep the highest-priority row per skill id. Its nulls are not filled from other inputs."""
    return _deduplicate_by_priority(candidates, model.SKILLS, "input_rank")


def merge_synonyms(candidates: DataFrame) -> DataFrame:
    """Keep the highest-priority row per skill and synonym, so a curator can demote an imported preferred synonym."""
    return _deduplicate_by_priority(candidates, model.SYNONYMS, "input_rank")


def merge_capabilities(candidates: DataFrame) -> DataFrame:
    """Keep one row per capability id, chosen by input priority and then by lifecycle state (``STATE_RANK``)."""
    return _deduplicate_by_priority(
        candidates, model.CAPABILITIES, "input_rank", STATE_RANK
    )


def link_aggregates() -> list[Column]:
    """Return the aggregates for a merged link: the maximum weight and, independently, the minimum source label."""
    return [F.max("weight").alias("weight"), F.min("source").alias("source")]


def merge_links(candidates: DataFrame) -> DataFrame:
    """Aggregate to one link per capability and skill, ignoring input priority."""
    return candidates.groupBy(*model.LINKS.key).agg(*link_aggregates())


def merge_skill_sources(candidates: DataFrame) -> DataFrame:
    """Keep the earliest record per skill and source system, ignoring input priority."""
    return _deduplicate_by_priority(
        candidates, model.SKILL_SOURCES, "imported_at NULLS LAST"
    )


def merge_capability_sources(candidates: DataFrame) -> DataFrame:
    """Return one row per capability, source system and source id, with its earliest import time."""
    return candidates.groupBy("capability_id", "source", "source_id").agg(
        F.min("imported_at").alias("imported_at")
    )


def keep_all(candidates: DataFrame) -> DataFrame:
    """Return all rows unchanged. Duplicate keys are left for the quality checks to report."""
    return candidates


MERGE_RULES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    model.SKILLS.name: merge_skills,
    model.SYNONYMS.name: merge_synonyms,
    model.REDIRECTS.name: keep_all,
    model.IMPLIES.name: keep_all,
    model.CAPABILITIES.name: merge_capabilities,
    model.LINKS.name: merge_links,
    model.SKILL_SOURCES.name: merge_skill_sources,
    model.CAPABILITY_SOURCES.name: merge_capability_sources,
    model.SKILL_VISIBILITY.name: keep_all,
    model.CAPABILITY_VISIBILITY.name: keep_all,
}


def _deduplicate_by_priority(
    candidates: DataFrame, table: ServingTable, *sort_keys: str
) -> DataFrame:
    return first_per_key(
        candidates, table.key, [*sort_keys, *nulls_last(*table.value_columns)]
    )
