"""The feed batch ledger, which tracks the current batch and each batch's predecessor.

The ledger has one row per import regardless of feed size, so batch ids are collected eagerly and embedded in
plans as literals. This enables partition pruning when scanning the snapshots.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from skillweave.frames import conform_to_schema, single_row
from skillweave.sources.feed_files import FeedExport
from skillweave.sources.schemas import FEED_BATCHES


@dataclass(frozen=True)
class Batch:
    """A ledger entry. ``imported_micros`` is its import time in microseconds since the epoch."""

    batch_id: str
    previous_id: str | None
    is_current: bool
    imported_micros: int


def read_batches(ledger: DataFrame) -> dict[str, Batch]:
    """Collect all ledger entries, keyed by batch id."""
    entries = ledger.select(
        "import_batch_id", "previous_batch_id", "is_current", unix_micros("imported_at")
    )
    return {entry.import_batch_id: Batch(*entry) for entry in entries.collect()}


def get_batch_pair(ledger: DataFrame) -> DataFrame:
    """Return one row with the current and previous batch ids, or no rows if no batch is current."""
    return ledger.filter("is_current").select("import_batch_id", "previous_batch_id")


def get_current_and_previous_ids(ledger: DataFrame) -> tuple[str | None, str | None]:
    """Return the current and previous batch ids, with None for a batch that does not exist."""
    return next(map(tuple, get_batch_pair(ledger).collect()), (None, None))


def get_lineage(ledger: DataFrame) -> list[Batch]:
    """Return the current batch and its chain of predecessors, oldest first. Trial batches are excluded."""
    batches = read_batches(ledger)
    batch_id = next(
        (batch.batch_id for batch in batches.values() if batch.is_current), None
    )
    lineage = []
    while batch := batches.pop(batch_id, None):
        lineage.append(batch)
        batch_id = batch.previous_id
    return lineage[::-1]


def get_snapshot(snapshots: DataFrame, batch_id: str | None) -> DataFrame:
    """Return the rows of one batch, or an empty DataFrame if ``batch_id`` is None."""
    return snapshots.filter(col("import_batch_id") == lit(batch_id))


def get_current_snapshot(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the current batch's rows. Empty if no batch is current, so a catalogue can be built without a feed."""
    current_id, _ = get_current_and_previous_ids(ledger)
    return get_snapshot(snapshots, current_id)


def register_batch(
    ledger: DataFrame, export: FeedExport, skill_count: int, attribution_count: int
) -> DataFrame:
    """Return the ledger with a new, non-current entry for the export, whose predecessor is the current batch."""
    entry = single_row(ledger.sparkSession).withColumns(
        {
            "import_batch_id": lit(export.batch_id),
            "version_label": lit(export.version_label),
            "file_path": lit(export.file_path),
            "file_sha256": export.digest.scalar(),
            "imported_at": lit(export.imported_at),
            "skill_count": lit(skill_count),
            "attribution_count": lit(attribution_count),
            "is_current": lit(False),
            "previous_batch_id": get_batch_pair(ledger)
            .select("import_batch_id")
            .scalar(),
        }
    )
    return ledger.unionByName(conform_to_schema(entry, FEED_BATCHES))


def promote_batch(ledger: DataFrame, batch_id: str) -> DataFrame:
    """Return the ledger with only the given batch marked as current."""
    return ledger.withColumn("is_current", col("import_batch_id") == batch_id)
