"""Transform ontology skill and concept records into catalogue rows.

A record's id is the slug of its name. Records that share a slug are merged into one skill, which combines
their synonyms, implications and links.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, from_json

from skillweave import model
from skillweave.concurrency import once
from skillweave.frames import Tables, with_computed
from skillweave.functions.json_values import (
    allow_duplicate_json_keys,
    list_items,
    unquoted_json,
)
from skillweave.functions.sql import quoted, quoted_list
from skillweave.functions.text import normalize_sql, slug, slug_sql
from skillweave.operators.partitioning import spread_out
from skillweave.operators.ranking import first_per_key
from skillweave.plans.source import Source
from skillweave.storage.scratch import materialize

LABEL = "ontology"
SOURCE_URI = "https://ontology.example"

SYNONYM_LIST = "synonyms"

# Implication strength for each list field that references other skills.
IMPLICATION_STRENGTHS = {
    "impliesKnowingSkills": 0.90,
    "supportedProgrammingLanguages": 0.95,
}

# Link weight for each list field that references capabilities.
LINK_WEIGHTS = {
    "solvesApplicationTasks": 1.00,
    "associatedToApplicationDomains": 0.80,
    "architecturalPatterns": 0.70,
    "implementsPatterns": 0.70,
    "conceptualAspects": 0.60,
    "technicalDomains": 0.50,
    "impliesKnowingConcepts": 0.40,
}

# Domains are defined implicitly by the skills that list them. All other link lists must reference a concept record.
DOMAIN_LIST = "technicalDomains"
DOMAIN_GROUP = "Technical Domains"
CONCEPT_LISTS = tuple(name for name in LINK_WEIGHTS if name != DOMAIN_LIST)
CATEGORY_SEPARATOR = " | "

ALL_LISTS = (SYNONYM_LIST, *IMPLICATION_STRENGTHS, *LINK_WEIGHTS)

_SOURCE = f"{quoted(LABEL)} AS source"
_PUBLISHED = "'published' AS lifecycle_state"
_NO_DESCRIPTION = "string(NULL) AS description"
_TIMESTAMP_EXPRS = ("imported_at AS created_at", "imported_at AS updated_at")


def explode_lists(records: DataFrame, lists: Iterable[str]) -> DataFrame:
    """Explode the given list fields into ``field_name`` and ``element`` rows, keeping the other columns.

    Each payload is parsed once, regardless of how many lists are read. Records from ``with_list_columns`` are
    already parsed. Elements are JSON text without outer quotes.
    """
    lists = list(lists)
    passthrough_cols = [
        column for column in records.columns if column not in ("payload", *ALL_LISTS)
    ]
    if "payload" in records.columns:
        records = _parse_payload(records, lists)
        columns_sql = "lists.*"
        items_sql = list_items("list")
        element_sql = unquoted_json("item")
    else:
        columns_sql = ", ".join(lists)
        items_sql = "list"
        element_sql = "item"
    field_map_sql = (
        f"map_from_arrays(array({quoted_list(lists)}), array({columns_sql}))"
    )
    return (
        records.selectExpr(
            *passthrough_cols, f"explode({field_map_sql}) AS (field_name, list)"
        )
        .selectExpr(*passthrough_cols, "field_name", f"explode({items_sql}) AS item")
        .selectExpr(*passthrough_cols, "field_name", f"{element_sql} AS element")
    )


def with_list_columns(records: DataFrame) -> DataFrame:
    """Replace the payload with one array column per list field to allow column pruning on read."""
    list_cols = {
        name: expr(f"transform({list_items(name)}, item -> {unquoted_json('item')})")
        for name in ALL_LISTS
    }
    return (
        _parse_payload(records, ALL_LISTS)
        .selectExpr("* EXCEPT (payload, lists)", "lists.*")
        .withColumns(list_cols)
    )


def _parse_payload(records: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse the given payload fields into a ``lists`` struct of variants."""
    schema = ", ".join(f"{name} variant" for name in fields)
    return with_computed(
        allow_duplicate_json_keys(spread_out(records)),
        "lists",
        from_json("payload", schema),
    )


def _get_list_elements(
    skills: DataFrame, lists: Iterable[str], parsed: DataFrame | None
) -> DataFrame:
    """Explode the given list fields of the skill records, reusing ``parsed`` (all lists pre-parsed) if provided."""
    return explode_lists(with_skill_id(skills) if parsed is None else parsed, lists)


def ontology_skills(skills: DataFrame) -> DataFrame:
    """Return one published hard skill per slug, keeping the name that sorts first."""
    return _as_skills(_deduplicate_by_slug(skills))


def _as_skills(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "skill_id",
        "name",
        _NO_DESCRIPTION,
        "'hard' AS skill_type",
        _PUBLISHED,
        *_TIMESTAMP_EXPRS,
        _SOURCE,
    )


def ontology_synonyms(skills: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Return normalized names as preferred synonyms, plus the listed synonyms, lowercased but not trimmed."""
    names = with_skill_id(skills).selectExpr(
        "skill_id", f"{normalize_sql('name')} AS synonym", "true AS is_name"
    )
    synonyms = _get_list_elements(skills, [SYNONYM_LIST], parsed).selectExpr(
        "skill_id", "lower(element)", "false"
    )
    return (
        names.union(synonyms)
        .groupBy("skill_id", "synonym")
        .agg(bool_or("is_name").alias("is_preferred"), expr(_SOURCE))
        .filter("is_preferred OR synonym != ''")
    )


def ontology_implications(
    skills: DataFrame,
    strengths: Mapping[str, float] = IMPLICATION_STRENGTHS,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Return one published edge per pair of distinct slugs, with its maximum strength. Unknown targets are kept."""
    return (
        with_computed(
            _get_list_elements(skills, strengths, parsed),
            "to_skill_id",
            slug("element"),
        )
        .filter("skill_id != to_skill_id")
        .groupBy("skill_id", "to_skill_id")
        .agg(
            expr(f"max({_list_weight_sql(strengths)}) AS strength"),
            F.min("imported_at").alias("imported_at"),
        )
        .selectExpr(
            "skill_id AS from_skill_id",
            "to_skill_id",
            "strength",
            _SOURCE,
            _PUBLISHED,
            *_TIMESTAMP_EXPRS,
        )
    )


def ontology_skill_sources(
    skills: DataFrame, source_uri: str = SOURCE_URI
) -> DataFrame:
    """Return one provenance row per skill, using its ontology name as ``source_id``."""
    return _deduplicate_by_slug(skills).selectExpr(
        "skill_id",
        _SOURCE,
        "name AS source_id",
        f"{quoted(source_uri)} AS source_uri",
        "imported_at",
    )


def extract_domains(skills: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Return each distinct technical domain as ``name``, with the earliest ``imported_at`` of its skills."""
    domains = _get_list_elements(skills, [DOMAIN_LIST], parsed).filter("element != ''")
    return domains.groupBy(col("element").alias("name")).agg(
        F.min("imported_at").alias("imported_at")
    )


def ontology_capabilities(
    skills: DataFrame, concepts: DataFrame, parsed: DataFrame | None = None
) -> DataFrame:
    """Return domains as published capabilities and concepts as drafts, preferring the domain on a slug collision."""
    categories_sql = list_items(
        "from_json(payload, 'category variant').category", "string"
    )
    group_name_sql = (
        f"concat_ws({quoted(CATEGORY_SEPARATOR)}, {categories_sql}) AS group_name"
    )
    candidates = (
        concepts.selectExpr(
            "name", "imported_at", group_name_sql, "'draft' AS lifecycle_state"
        )
        .union(
            extract_domains(skills, parsed).selectExpr(
                "*", quoted(DOMAIN_GROUP), _PUBLISHED
            )
        )
        .selectExpr("*", f"{slug_sql('name')} AS capability_id")
    )
    return first_per_key(
        candidates, ["capability_id"], ["lifecycle_state = 'draft'", "name"]
    ).selectExpr(
        "capability_id",
        "name",
        _NO_DESCRIPTION,
        "group_name",
        "lifecycle_state",
        *_TIMESTAMP_EXPRS,
        _SOURCE,
    )


def ontology_capability_links(
    skills: DataFrame,
    concepts: DataFrame,
    weights: Mapping[str, float] = LINK_WEIGHTS,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Return one link per capability and skill, with its maximum weight.

    Concept names must match exactly: links that differ in case or whitespace are dropped.
    """
    links = _extract_links(skills, concepts, weights, parsed)
    return links.groupBy(*model.LINKS.key).agg(
        F.max("weight").alias("weight"), expr(_SOURCE)
    )


def _extract_links(
    skills: DataFrame,
    concepts: DataFrame,
    weights: Mapping[str, float],
    parsed: DataFrame | None,
) -> DataFrame:
    return (
        _get_list_elements(skills, weights, parsed)
        .join(
            concepts.selectExpr("name AS element", "true AS is_concept"),
            "element",
            "left",
        )
        .filter(f"if(field_name = {quoted(DOMAIN_LIST)}, element != '', is_concept)")
        .selectExpr(
            f"{slug_sql('element')} AS capability_id",
            "skill_id",
            f"{_list_weight_sql(weights)} AS weight",
            _SOURCE,
        )
    )


def ontology_capability_sources(
    skills: DataFrame, concepts: DataFrame, parsed: DataFrame | None = None
) -> DataFrame:
    """Return one provenance row per capability, using the domain or concept name that sorts first."""
    candidates = (
        concepts.select("name", "imported_at")
        .union(extract_domains(skills, parsed))
        .selectExpr(
            f"{slug_sql('name')} AS capability_id",
            _SOURCE,
            "name AS source_id",
            "imported_at",
        )
    )
    return first_per_key(candidates, ["capability_id"], ["source_id", "imported_at"])


def ontology_source(raw: Tables) -> Source:
    """Create a ``Source`` from the two raw ontology tables. A full build parses all lists once into a scratch table."""

    def read_skills() -> DataFrame:
        return raw["ontology_skills"]

    def read_inputs() -> tuple[DataFrame, DataFrame]:
        return read_skills(), raw["ontology_concepts"]

    def parse_all_lists() -> DataFrame:
        records = with_skill_id(read_skills()).select(
            "skill_id", "imported_at", "payload"
        )
        return materialize(with_list_columns(records))

    def build_source(
        parsed: Callable[[], DataFrame | None], for_all_tables: Source | None = None
    ) -> Source:
        tables = {
            model.SKILLS.name: lambda: ontology_skills(read_skills()),
            model.SYNONYMS.name: lambda: ontology_synonyms(read_skills(), parsed()),
            model.IMPLIES.name: lambda: ontology_implications(
                read_skills(), parsed=parsed()
            ),
            model.CAPABILITIES.name: lambda: ontology_capabilities(
                *read_inputs(), parsed()
            ),
            model.LINKS.name: lambda: ontology_capability_links(
                *read_inputs(), parsed=parsed()
            ),
            model.SKILL_SOURCES.name: lambda: ontology_skill_sources(read_skills()),
            model.CAPABILITY_SOURCES.name: lambda: ontology_capability_sources(
                *read_inputs(), parsed()
            ),
        }
        unreduced = {
            model.SKILLS.name: lambda: _as_skills(with_skill_id(read_skills())),
            model.LINKS.name: lambda: _extract_links(
                *read_inputs(), LINK_WEIGHTS, parsed()
            ),
        }
        # Leave skill deduplication to the merge, which breaks ties between records with the same name.
        shuffled = [name for name in tables if name != model.SKILLS.name]
        return Source(LABEL, tables, unreduced, for_all_tables, shuffled)

    return build_source(
        lambda: None, for_all_tables=build_source(once(parse_all_lists))
    )


def with_skill_id(skills: DataFrame) -> DataFrame:
    """Add a ``skill_id`` column containing the slug of ``name``."""
    return with_computed(skills, "skill_id", slug("name"))


def _deduplicate_by_slug(skills: DataFrame) -> DataFrame:
    return first_per_key(with_skill_id(skills), ["skill_id"], ["name"])


def _list_weight_sql(weights: Mapping[str, float]) -> str:
    when_clauses = " ".join(
        f"WHEN {quoted(name)} THEN {weight}" for name, weight in weights.items()
    )
    return f"CAST(CASE field_name {when_clauses} END AS {model.WEIGHT})"
