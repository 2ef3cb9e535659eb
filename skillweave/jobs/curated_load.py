"""Load the manually curated CSV files into typed tables."""

from pyspark.sql import DataFrame

from skillweave.frames import Tables
from skillweave.model import SERVING_TABLES
from skillweave.operators.profiling import profile_columns
from skillweave.sources.curated_files import read_curated
from skillweave.storage.store import Store


def load_curated(store: Store, curated_dir: str, recreate: bool = False) -> None:
    """Atomically overwrite all ten curated tables from ``curated_dir``. If any file is invalid, no table changes."""
    tables = {
        table.curated_file: read_curated(store.spark, curated_dir, table)
        for table in SERVING_TABLES.values()
    }
    store.publish(tables, recreate)


def profile_curated_tables(tables: Tables) -> DataFrame:
    """Return row, null and distinct counts per curated table and column, plus the total length of string columns."""
    curated_tables = {
        table.curated_file: tables[table.curated_file]
        for table in SERVING_TABLES.values()
    }
    return profile_columns(curated_tables).drop("column_position", "data_type")
