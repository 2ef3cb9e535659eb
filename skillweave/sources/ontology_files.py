"""Readers for an ontology version: two JSON arrays of records, each a single file or a folder of part files."""

from pyspark.sql import DataFrame, SparkSession

from skillweave.functions.json_values import allow_duplicate_json_keys, member
from skillweave.sources.json_documents import read_elements, read_metadata
from skillweave.storage import files

# The publisher's file names for the raw tables and the optional metadata file.
ONTOLOGY_FILES = {
    "ontology_skills": "__aggregated_skills.json",
    "ontology_concepts": "__aggregated_concepts.json",
}
METADATA_FILE = "import_meta.json"


def read_ontology_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per array element, with its ``name`` and its raw JSON as ``payload``.

    A file that is not a well-formed array produces a single all-null row, which every import rejects.
    """
    elements = allow_duplicate_json_keys(read_elements(spark, path))
    return elements.selectExpr(
        f"{member('try_parse_json(payload)', 'name', 'string')} AS name", "payload"
    )


def read_version_ref(spark: SparkSession, folder: str) -> str | None:
    """Return the ``ref`` from the folder's metadata file, if present."""
    path = f"{folder}/{METADATA_FILE}"
    return read_metadata(spark, path).get("ref") if files.exists(spark, path) else None
