"""Schemas of the ten serving tables: columns, keys, accepted values and foreign keys.

These definitions drive loading, cleaning, merging and validation.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

TEXT = "string"
TIME = "timestamp"
WEIGHT = "decimal(3,2)"

SKILL_TYPES = ("hard", "soft")
ENTITY_STATES = ("draft", "published", "deprecated", "suppressed")
EDGE_STATES = ("published", "deprecated", "suppressed")
REDIRECT_REASONS = ("duplicate", "renamed", "merged", "standardised")
VISIBILITY_STATES = ("enabled", "hidden")

# Skills and capabilities in these lifecycle states are visible to applications.
SERVED_STATES = ("published", "deprecated")

# Nullable columns. All other serving table columns are required.
OPTIONAL_COLUMNS = ("description", "group_name", "source_uri", "updated_by")


@dataclass(frozen=True)
class ServingTable:
    """Definition of a published table. Constraints are not enforced; data-quality checks report violations."""

    name: str
    curated_file: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    accepted_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: Mapping[str, "ServingTable"] = field(default_factory=dict)

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns, in output order."""
        return [column for column in self.columns if column not in self.key]

    @property
    def content_columns(self) -> list[str]:
        """The columns used for change detection: all non-key columns except timestamps."""
        return [column for column in self.value_columns if self.columns[column] != TIME]

    @property
    def required_columns(self) -> list[str]:
        """The columns that must not be null."""
        return [column for column in self.columns if column not in OPTIONAL_COLUMNS]


SKILLS = ServingTable(
    name="dim_skills",
    curated_file="skills",
    columns={
        "skill_id": TEXT,
        "name": TEXT,
        "description": TEXT,
        "skill_type": TEXT,
        "lifecycle_state": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    key=("skill_id",),
    accepted_values={"skill_type": SKILL_TYPES, "lifecycle_state": ENTITY_STATES},
)

SYNONYMS = ServingTable(
    name="dim_skill_synonyms",
    curated_file="skill_synonyms",
    columns={
        "skill_id": TEXT,
        "synonym": TEXT,
        "is_preferred": "boolean",
        "source": TEXT,
    },
    key=("skill_id", "synonym"),
    foreign_keys={"skill_id": SKILLS},
)

REDIRECTS = ServingTable(
    name="dim_skill_redirects",
    curated_file="skill_redirects",
    columns={
        "from_skill_id": TEXT,
        "to_skill_id": TEXT,
        "reason": TEXT,
        "created_at": TIME,
    },
    key=("from_skill_id",),
    accepted_values={"reason": REDIRECT_REASONS},
    foreign_keys={"to_skill_id": SKILLS},
)

IMPLIES = ServingTable(
    name="bridge_skill_implies",
    curated_file="skill_implies",
    columns={
        "from_skill_id": TEXT,
        "to_skill_id": TEXT,
        "strength": WEIGHT,
        "source": TEXT,
        "lifecycle_state": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    key=("from_skill_id", "to_skill_id"),
    accepted_values={"lifecycle_state": EDGE_STATES},
    foreign_keys={"from_skill_id": SKILLS, "to_skill_id": SKILLS},
)

CAPABILITIES = ServingTable(
    name="dim_capabilities",
    curated_file="capabilities",
    columns={
        "capability_id": TEXT,
        "name": TEXT,
        "description": TEXT,
        "group_name": TEXT,
        "lifecycle_state": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    key=("capability_id",),
    accepted_values={"lifecycle_state": ENTITY_STATES},
)

LINKS = ServingTable(
    name="bridge_capability_skills",
    curated_file="capability_skills",
    columns={"capability_id": TEXT, "skill_id": TEXT, "weight": WEIGHT, "source": TEXT},
    key=("capability_id", "skill_id"),
    foreign_keys={"capability_id": CAPABILITIES, "skill_id": SKILLS},
)

SKILL_SOURCES = ServingTable(
    name="dim_skill_sources",
    curated_file="skill_sources",
    columns={
        "skill_id": TEXT,
        "source": TEXT,
        "source_id": TEXT,
        "source_uri": TEXT,
        "imported_at": TIME,
    },
    key=("skill_id", "source"),
    foreign_keys={"skill_id": SKILLS},
)

CAPABILITY_SOURCES = ServingTable(
    name="dim_capability_sources",
    curated_file="capability_sources",
    columns={
        "capability_id": TEXT,
        "source": TEXT,
        "source_id": TEXT,
        "imported_at": TIME,
    },
    key=("capability_id", "source"),
    foreign_keys={"capability_id": CAPABILITIES},
)

SKILL_VISIBILITY = ServingTable(
    name="tenant_skill_visibility",
    curated_file="skill_visibility",
    columns={
        "tenant_id": TEXT,
        "skill_id": TEXT,
        "visibility_state": TEXT,
        "updated_at": TIME,
        "updated_by": TEXT,
    },
    key=("tenant_id", "skill_id"),
    accepted_values={"visibility_state": VISIBILITY_STATES},
    foreign_keys={"skill_id": SKILLS},
)

CAPABILITY_VISIBILITY = ServingTable(
    name="tenant_capability_visibility",
    curated_file="capability_visibility",
    columns={
        "tenant_id": TEXT,
        "capability_id": TEXT,
        "visibility_state": TEXT,
        "updated_at": TIME,
        "updated_by": TEXT,
    },
    key=("tenant_id", "capability_id"),
    accepted_values={"visibility_state": VISIBILITY_STATES},
    foreign_keys={"capability_id": CAPABILITIES},
)

SERVING_TABLES = {
    table.name: table
    for table in (
        SKILLS,
        SYNONYMS,
        REDIRECTS,
        IMPLIES,
        CAPABILITIES,
        LINKS,
        SKILL_SOURCES,
        CAPABILITY_SOURCES,
        SKILL_VISIBILITY,
        CAPABILITY_VISIBILITY,
    )
}
