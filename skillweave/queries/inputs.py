"""Shared input helpers for queries."""

from pyspark.sql import DataFrame, SparkSession

from skillweave.jobs.feed_import import adopt_history
from skillweave.plans.catalogue import Catalogue
from skillweave.plans.ledger import get_current_snapshot
from skillweave.sources.table_folder import TableFolder
from skillweave.storage.store import Store


def open_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Return a catalogue of query plans for the serving tables, built on the inputs in ``data_dir``."""
    return Catalogue.from_raw(TableFolder(spark, data_dir))


def read_current_batch(folder: TableFolder) -> DataFrame:
    """Return the snapshot rows of the folder's current feed batch."""
    return get_current_snapshot(folder["feed_snapshots"], folder["feed_batches"])


def create_store_with_history(folder: TableFolder) -> Store:
    """Create a temporary store seeded with the folder's feed batch history."""
    store = Store.temporary(folder.spark)
    adopt_history(store, folder["feed_batches"], folder["feed_snapshots"])
    return store
