"""Clean the manually curated tables. Row counts are preserved; invalid values are left for the quality checks."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from skillweave.frames import Tables
from skillweave.functions.text import normalize_sql
from skillweave.model import SERVING_TABLES, TEXT, ServingTable
from skillweave.plans.source import Source

# Display text and values from external systems keep their case. All other text is normalized for matching.
CASE_PRESERVING_COLUMNS = (
    "name",
    "description",
    "group_name",
    "source_id",
    "source_uri",
    "updated_by",
)


def clean_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Normalize ids, synonyms and enum values, trim other text, and cast non-text columns to their types."""

    def clean_column_sql(column: str) -> str:
        if column_types[column] != TEXT:
            return f"CAST({column} AS {column_types[column]})"
        return (
            f"trim({column})"
            if column in CASE_PRESERVING_COLUMNS
            else normalize_sql(column)
        )

    return df.selectExpr(
        *(f"{clean_column_sql(column)} AS {column}" for column in column_types)
    )


def clean_curated(df: DataFrame, table: ServingTable) -> DataFrame:
    """Clean a curated table and conform it to the schema of its serving table."""
    return clean_columns(df, table.columns)


def curated_source(raw_tables: Tables) -> Source:
    """Build a source for all ten serving tables from the curated tables."""

    def make_loader(table: ServingTable) -> Callable[[], DataFrame]:
        return lambda: clean_curated(raw_tables[table.curated_file], table)

    return Source(
        "curated", {name: make_loader(table) for name, table in SERVING_TABLES.items()}
    )
