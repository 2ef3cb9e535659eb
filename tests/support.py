"""Helpers for building small test tables and comparing results."""

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillweave.frames import ddl
from skillweave.operators.joins import tiled_join
from skillweave.queries.plain_sql import render_sql
from skillweave.sources.schemas import FOLDER_TABLES


def get_data_folder(name: str) -> str:
    """Return the path of a generated test dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def setting(name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value for the duration of a ``with`` block."""
    conf = SparkSession.active().conf
    previous_value = conf.get(name, None)
    conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    conf.set(name, value)
    try:
        yield
    finally:
        conf.unset(name)
        if previous_value is not None:
            conf.set(name, previous_value)


def make_timestamp(day: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in January 2025."""
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def make_arrow_table(
    schema: str | Mapping[str, str], rows: Iterable[tuple | dict]
) -> pa.Table:
    """Build an Arrow table from a Spark schema and rows. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else ddl(schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str | Mapping[str, str], rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a DataFrame from the same inputs as ``make_arrow_table``."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples ordered by ``sort_rows``, optionally selecting only ``columns``."""
    if columns:
        table = table.select(list(columns))
    if isinstance(table, DataFrame):
        table = table.toArrow()
    arrays = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in arrays), strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns, nulls last. Floats are compared last because they may differ slightly."""

    def sort_key(row: tuple) -> list[tuple]:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is None, repr(value) if isinstance(value, list | dict) else value)
            for value in values
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, pa.Table)
        else sort_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if row != expected_row:
            approx_values = (
                (
                    pytest.approx(value, rel=1e-9, abs=0)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert row == tuple(approx_values), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def record_join_row_counts(
    monkeypatch: pytest.MonkeyPatch, *modules: ModuleType
) -> list[int]:
    """Spy on ``tiled_join`` in the given modules and return a list that collects each join's output row count."""
    counts = []

    def tiled_join_spy(*args: object) -> DataFrame:
        joined_df = tiled_join(*args)
        counts.append(joined_df.count())
        return joined_df

    for module in modules:
        monkeypatch.setattr(module, "tiled_join", tiled_join_spy)
    return counts


def record_arguments(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, name: str
) -> list[tuple]:
    """Spy on a function in ``module`` and return a list that collects each call's positional arguments."""
    calls, original_func = [], getattr(module, name)

    def spy(*args: object, **kwargs: object) -> object:
        calls.append(args)
        return original_func(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


def find_string_columns(*dfs: DataFrame) -> list[str]:
    """Return the names of columns that contain strings, including within nested types."""
    return [
        name for df in dfs for name, data_type in df.dtypes if "string" in data_type
    ]


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node: dict[object, frozenset] = {}
    for edge in edges:
        component = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node |= dict.fromkeys(component, component)
    return set(component_by_node.values())


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in FOLDER_TABLES:
        path = Path(folder) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql_file(folder: str, name: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB against the tables in ``folder``."""
    return connect_duckdb(folder).sql(render_sql(name)).to_arrow_table()
