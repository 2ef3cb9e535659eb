"""Small sample inputs for the catalogue. All names and text values are synthetic test data."""

import csv
import json
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame

from skillweave.model import SERVING_TABLES
from skillweave.sources.schemas import FOLDER_TABLES, RAW_TABLES
from tests.support import make_timestamp, make_df

SAMPLE_TIMESTAMP = "2025-01-01 00:00:00"

# Curated files that pass every validation check.
CLEAN_FILES = {
    "skills": [
        (
            "baking",
            "Baking",
            None,
            "hard",
            "published",
            SAMPLE_TIMESTAMP,
            SAMPLE_TIMESTAMP,
        ),
        (
            "kneading",
            "Kneading",
            "By hand",
            "hard",
            "published",
            SAMPLE_TIMESTAMP,
            SAMPLE_TIMESTAMP,
        ),
    ],
    "skill_synonyms": [
        ("baking", "baking", "true", "manual"),
        ("kneading", "kneading", "true", "manual"),
    ],
    "skill_redirects": [("oven-work", "baking", "renamed", SAMPLE_TIMESTAMP)],
    "skill_implies": [
        (
            "baking",
            "kneading",
            "0.8",
            "manual",
            "published",
            SAMPLE_TIMESTAMP,
            SAMPLE_TIMESTAMP,
        )
    ],
    "capabilities": [
        ("bread", "Bread", None, "Kitchen", "draft", SAMPLE_TIMESTAMP, SAMPLE_TIMESTAMP)
    ],
    "capability_skills": [
        ("bread", "baking", "1", "manual"),
        ("bread", "kneading", "0.125", "manual"),
    ],
    "skill_sources": [("baking", "manual", "B-1", None, SAMPLE_TIMESTAMP)],
    "capability_sources": [("bread", "manual", "C-1", SAMPLE_TIMESTAMP)],
    "skill_visibility": [("north", "kneading", "hidden", SAMPLE_TIMESTAMP, "Editor")],
    "capability_visibility": [],
}


def make_raw_tables(**rows: Iterable[tuple | dict]) -> dict[str, DataFrame]:
    """Build the curated, feed and ontology tables, empty by default. Feed rows form the current batch."""
    schemas = {
        table.curated_file: table.columns for table in SERVING_TABLES.values()
    } | RAW_TABLES
    rows.setdefault(
        "feed_batches",
        [
            {
                "import_batch_id": "b1",
                "imported_at": make_timestamp(1),
                "is_current": True,
            }
        ],
    )
    return {
        name: make_df(columns, rows.get(name, [])) for name, columns in schemas.items()
    }


def make_serving_tables(**rows: Iterable[tuple | dict]) -> dict[str, DataFrame]:
    """Build the ten serving tables, empty by default."""
    return {
        name: make_df(table.columns, rows.get(name, []))
        for name, table in SERVING_TABLES.items()
    }


def skill(
    skill_id: str | None,
    name: str | None = None,
    description: str | None = None,
    state="published",
) -> tuple:
    """Build a row for the skills table."""
    return (
        skill_id,
        name or skill_id,
        description,
        "hard",
        state,
        make_timestamp(1),
        make_timestamp(1),
    )


def make_link_row(
    capability_id: str | None,
    skill_id: str | None,
    weight: str | None = "1",
    source="manual",
) -> tuple:
    """Build a row for the capability-skill bridge table."""
    return capability_id, skill_id, weight and Decimal(weight), source


def make_feed_row(skill_id: str | None, batch_id: str = "b1", **columns) -> dict:
    """Build a row for the feed snapshots table."""
    row = {
        "import_batch_id": batch_id,
        "source_id": f"F-{skill_id}",
        "skill_id": skill_id,
        "name": skill_id,
    }
    return row | {"payload": "{}", "imported_at": make_timestamp(1)} | columns


def ontology_record(name: str | None, **lists) -> dict:
    """Build a row for an ontology table."""
    return {
        "name": name,
        "payload": json.dumps({"name": name, **lists}),
        "imported_at": make_timestamp(2),
    }


def make_malformed_imports() -> dict[str, list[dict]]:
    """Build invalid feed and ontology rows: null and duplicate keys, malformed lists and unparseable payloads."""
    orb_record = ontology_record(
        "Orb",
        synonyms=["o", "", None, 7],
        technicalDomains=["Web"],
        conceptualAspects=["Idea"],
    )
    subcategory_row = make_feed_row("orb", subcategory_id=1, subcategory_name="Web")
    return {
        "feed_snapshots": [
            subcategory_row,
            subcategory_row,
            make_feed_row("a", name=None, subcategory_id=2),
            make_feed_row(None),
        ],
        "ontology_skills": [
            orb_record,
            orb_record,
            ontology_record(
                "Cog",
                impliesKnowingSkills=["Orb", "Cog", "Unknown", {"a": [1]}],
                synonyms=None,
            ),
            ontology_record("Cog", synonyms=[]) | {"imported_at": make_timestamp(1)},
            ontology_record(
                None,
                synonyms=["nameless"],
                technicalDomains=["", "Web"],
                impliesKnowingSkills=["Orb"],
            ),
            ontology_record("Torn") | {"payload": '{"synonyms": ['},
            ontology_record("Blank") | {"payload": None, "imported_at": None},
        ],
        "ontology_concepts": [
            ontology_record("Idea"),
            ontology_record("Idea"),
            ontology_record(None),
        ],
    }


def make_mentions_df(
    profiles: dict[tuple[str, int], Iterable[str | None]], kind: str = "person"
) -> DataFrame:
    """Build a skill mentions DataFrame with one row for each text in each profile."""
    mentions = [
        (*profile, kind, text, make_timestamp(1), make_timestamp(2))
        for profile, texts in profiles.items()
        for text in texts
    ]
    return make_df(
        FOLDER_TABLES["skill_mentions"],
        [(mention_id, *row) for mention_id, row in enumerate(mentions)],
    )


def write_curated_files(
    folder: Path, line_terminator: str = "\n", **rows: Iterable[tuple]
) -> str:
    """Write ``CLEAN_FILES`` as CSV, applying any per-file overrides in ``rows``."""
    folder.mkdir(exist_ok=True)
    for table in SERVING_TABLES.values():
        with open(
            folder / f"{table.curated_file}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_terminator).writerows(
                [table.columns, *(CLEAN_FILES | rows)[table.curated_file]]
            )
    return str(folder)


def write_export(folder: Path, version: str, content: dict | str) -> str:
    """Write a feed export, and return the path of its metadata file."""
    text = content if isinstance(content, str) else json.dumps(content, indent=2)
    (folder / f"{version}.json").write_text(text, encoding="utf-8")
    metadata_path = folder / f"{version}.meta.json"
    metadata_path.write_text(
        json.dumps({"version": version, "filename": f"{version}.json"})
    )
    return str(metadata_path)


def make_feed_export(**names: str) -> dict:
    """Build a feed export with one record per ``source_id=name`` argument."""
    return {
        "data": [{"id": source_id, "name": name} for source_id, name in names.items()]
    }
