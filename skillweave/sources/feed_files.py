"""Readers for raw feed exports.

An export is a JSON document ``{"attributions": [...], "data": [...]}``, or a directory of such documents
ordered by path. Its metadata file is ``{"version": ..., "filename": ...}``. A feed version may also arrive as
table rows, one per array element.
"""

import posixpath
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from skillweave.errors import ImportRejected
from skillweave.frames import literal_frame
from skillweave.functions.numbers import floor_div
from skillweave.functions.times import from_unix_micros
from skillweave.sources.json_documents import (
    combined_digest,
    fingerprint_files,
    read_elements,
    read_metadata,
)

ARRAY_FIELDS = ("attributions", "data")
BATCH_PREFIX = "feed"
METADATA_PATTERN = "*meta.json"

# Table rows are hashed in blocks of this many positions, so no single task has to hash an entire version.
_DIGEST_BLOCK_SIZE = 100_000


@dataclass(frozen=True)
class FeedExport:
    """A lazily loaded feed version.

    ``elements`` has one row per array element: ``piece``, ``array_name``, ``file_position`` and ``payload``.
    ``digest`` has one row and one column, holding the SHA-256 content hash.
    """

    version_label: str
    file_path: str
    imported_at: datetime
    set_current: bool
    elements: DataFrame
    digest: DataFrame

    @property
    def batch_id(self) -> str:
        """The batch id used to record this version in the ledger."""
        return f"{BATCH_PREFIX}_{self.version_label}_{self.imported_at.astimezone(UTC):%Y%m%d%H%M%S}"


def open_export(
    spark: SparkSession, metadata_path: str, imported_at: datetime, set_current: bool
) -> FeedExport:
    """Open the export referenced by a metadata file, relative to that file. Raise if either is missing."""
    metadata = read_metadata(spark, metadata_path)
    if missing_fields := [
        field for field in ("version", "filename") if metadata.get(field) in (None, "")
    ]:
        raise ImportRejected(
            f"{metadata_path} gives no {' and no '.join(missing_fields)}."
        )
    path = posixpath.join(posixpath.dirname(metadata_path), str(metadata["filename"]))
    digest_df = fingerprint_files(spark, path).agg(
        combined_digest("file_path", "file_sha256")
    )
    return FeedExport(
        str(metadata["version"]),
        path,
        imported_at,
        set_current,
        read_feed_elements(spark, path),
        digest_df,
    )


def make_unreadable_export(
    spark: SparkSession, metadata_path: str, imported_at: datetime
) -> FeedExport:
    """Create a placeholder for an unreadable export: one element with a null payload, which imports always reject."""
    columns = {
        "piece": "string",
        "array_name": "string",
        "file_position": "bigint",
        "payload": "string",
    }
    elements_df = literal_frame(spark, [(metadata_path, "data", 0, None)], columns)
    return FeedExport(
        metadata_path,
        metadata_path,
        imported_at,
        False,
        elements_df,
        elements_df.select("payload"),
    )


def read_feed_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read the elements of both arrays in an export, with their positions and raw JSON text.

    A malformed part file produces one data element with a null payload, which imports always reject.
    """
    array_name = lit(list(ARRAY_FIELDS))[col("array_index")].alias("array_name")
    return read_elements(spark, path, ARRAY_FIELDS).select(
        "piece", array_name, "file_position", "payload"
    )


def read_metadata_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the metadata files that arrive in a directory, each with its ``path`` and ``modificationTime``."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("pathGlobFilter", METADATA_PATTERN)
    )
    # By default Spark ignores files over a week older than the latest one, which could skip moved files.
    return (
        reader.option("recursiveFileLookup", True)
        .option("maxFileAge", "36500d")
        .load(landing_dir)
    )


def exports_in(rows: DataFrame) -> list[FeedExport]:
    """Group rows of the ``feed_exports`` table into one export per version, in import order."""
    # Only one row per version is collected to the driver.
    versions_df = rows.select(
        unix_micros("received_at"), "version_label", "file_name", "set_current"
    ).distinct()
    exports = []
    for received_at, label, file_name, set_current in sorted(versions_df.collect()):
        elements_df = rows.filter(col("version_label") == label).select(
            col("file_name").alias("piece"), "array_name", "file_position", "payload"
        )
        digest_df = (
            elements_df.groupBy(
                "array_name",
                floor_div(col("file_position"), _DIGEST_BLOCK_SIZE).alias("block"),
            )
            .agg(combined_digest("file_position", "sha2(payload, 256)").alias("digest"))
            .agg(combined_digest("struct(array_name, block)", "digest"))
        )
        exports.append(
            FeedExport(
                label,
                file_name,
                from_unix_micros(received_at),
                set_current,
                elements_df,
                digest_df,
            )
        )
    return exports
