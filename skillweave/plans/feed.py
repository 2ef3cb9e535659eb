"""Transform a feed batch into catalogue rows. Feed subcategories map to capabilities."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillweave import model
from skillweave.concurrency import once
from skillweave.functions.sql import quoted
from skillweave.functions.text import normalize_sql, slug_sql
from skillweave.plans.source import Source

SOURCE_LABEL = "feed"
# The feed's type name for soft skills. Any other type, including null, maps to a hard skill.
SOFT_TYPE_NAME = "Common Skill"
# Weight of the link between a skill and the capability derived from its subcategory.
SUBCATEGORY_WEIGHT = 1.00

SKILL_TYPE = f"if(type_name = {quoted(SOFT_TYPE_NAME)}, 'soft', 'hard')"

_SOURCE = f"{quoted(SOURCE_LABEL)} AS source"
_HAS_SUBCATEGORY = "subcategory_id IS NOT NULL"
_CAPABILITY_ID = f"{slug_sql('subcategory_name')} AS capability_id"
_SUBCATEGORY_SOURCE_ID = "string(subcategory_id) AS source_id"


def feed_skills(batch: DataFrame, lifecycle_state: str = "published") -> DataFrame:
    """Map each row to a skill in the given lifecycle state, keeping the publisher's columns for diagnostics."""
    return batch.selectExpr(
        "skill_id",
        "name",
        "description",
        f"{SKILL_TYPE} AS skill_type",
        f"{quoted(lifecycle_state)} AS lifecycle_state",
        "imported_at AS created_at",
        "imported_at AS updated_at",
        _SOURCE,
        "source_id",
        "category_id",
        "category_name",
        "subcategory_id",
        "subcategory_name",
        "description_source",
        "is_software",
        "is_language",
    )


def feed_synonyms(batch: DataFrame) -> DataFrame:
    """Return each skill's normalized name as its only synonym, marked as preferred."""
    return batch.selectExpr(
        "skill_id",
        f"{normalize_sql('name')} AS synonym",
        "true AS is_preferred",
        _SOURCE,
    )


def feed_skill_sources(batch: DataFrame) -> DataFrame:
    """Return the publisher's id and URL for each skill."""
    return batch.selectExpr(
        "skill_id", _SOURCE, "source_id", "info_url AS source_uri", "imported_at"
    )


def feed_capabilities(batch: DataFrame) -> DataFrame:
    """Return one published capability per subcategory, with its category as the group. Identical names share an id."""
    subcategories = (
        batch.filter(_HAS_SUBCATEGORY)
        .groupBy("subcategory_id", "subcategory_name", "category_name")
        .agg(
            F.min("imported_at").alias("created_at"),
            F.max("imported_at").alias("updated_at"),
        )
    )
    return subcategories.selectExpr(
        _CAPABILITY_ID,
        "subcategory_name AS name",
        "string(NULL) AS description",
        "category_name AS group_name",
        "'published' AS lifecycle_state",
        "created_at",
        "updated_at",
        _SOURCE,
        _SUBCATEGORY_SOURCE_ID,
    )


def feed_capability_skills(batch: DataFrame) -> DataFrame:
    """Link each skill to its subcategory's capability with full weight."""
    weight_sql = f"CAST({SUBCATEGORY_WEIGHT} AS {model.WEIGHT}) AS weight"
    return batch.filter(_HAS_SUBCATEGORY).selectExpr(
        _CAPABILITY_ID, "skill_id", weight_sql, _SOURCE
    )


def feed_capability_sources(batch: DataFrame) -> DataFrame:
    """Return the subcategory ids that each capability is derived from."""
    return (
        batch.filter(_HAS_SUBCATEGORY)
        .selectExpr(_CAPABILITY_ID, _SOURCE, _SUBCATEGORY_SOURCE_ID, "imported_at")
        .groupBy("capability_id", "source", "source_id")
        .agg(F.min("imported_at").alias("imported_at"))
    )


def feed_source(
    load_batch: Callable[[], DataFrame], lifecycle_state: str = "published"
) -> Source:
    """Build a source from a feed batch. The batch is loaded once, when a table first needs it."""
    get_batch = once(load_batch)
    return Source(
        SOURCE_LABEL,
        {
            model.SKILLS.name: lambda: feed_skills(get_batch(), lifecycle_state),
            model.SYNONYMS.name: lambda: feed_synonyms(get_batch()),
            model.CAPABILITIES.name: lambda: feed_capabilities(get_batch()),
            model.LINKS.name: lambda: feed_capability_skills(get_batch()),
            model.SKILL_SOURCES.name: lambda: feed_skill_sources(get_batch()),
            model.CAPABILITY_SOURCES.name: lambda: feed_capability_sources(get_batch()),
        },
        shuffled=[model.CAPABILITIES.name, model.CAPABILITY_SOURCES.name],
    )
