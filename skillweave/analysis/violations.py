"""Report the rows and values that fail data quality checks, so that they can be fixed."""

from collections import ChainMap
from collections.abc import Callable

from pyspark.sql import DataFrame

from skillweave.concurrency import map_concurrently
from skillweave.frames import Tables
from skillweave.model import CAPABILITIES, SERVING_TABLES, SKILLS, ServingTable
from skillweave.operators.checks import Check, find_failing_rows, find_failing_values
from skillweave.plans.quality import PREFERRED_SYNONYM_CHECK, serving_checks
from skillweave.storage.scratch import materialize, union_in_parallel


def missing_required_values(tables: Tables) -> DataFrame:
    """Return one row for each null in a required column, with the source row's key."""

    def find_violations(table: ServingTable) -> DataFrame:
        null_exprs = ", ".join(
            f"if({column} IS NULL, '{column}', '')" for column in table.required_columns
        )
        incomplete = tables[table.name].filter(
            " OR ".join(f"{column} IS NULL" for column in table.required_columns)
        )
        return incomplete.selectExpr(
            _table_name_expr(table),
            f"explode(array_remove(array({null_exprs}), '')) AS column_name",
            *_key_exprs(table),
        )

    return union_in_parallel(find_violations, SERVING_TABLES.values())


def duplicate_keys(tables: Tables) -> DataFrame:
    """Return the duplicate keys in each table, with their row counts."""

    def find_violations(table: ServingTable, check: Check) -> DataFrame:
        return find_failing_values(tables, table.name, check).selectExpr(
            _table_name_expr(table), *_key_exprs(table), "row_count"
        )

    return _collect_check_rows("unique", find_violations)


def unaccepted_values(tables: Tables) -> DataFrame:
    """Return values that are not among their column's accepted values."""
    return _values_by_column(tables, "accepted_values", "bad_value")


def orphan_references(tables: Tables) -> DataFrame:
    """Return foreign key values with no matching skill or capability."""

    def materialize_keys(parent: ServingTable) -> tuple[str, DataFrame]:
        return parent.name, materialize(tables[parent.name].select(*parent.key))

    parent_keys = dict(map_concurrently(materialize_keys, [SKILLS, CAPABILITIES]))
    return _values_by_column(
        ChainMap(parent_keys, tables), "relationship", "missing_id"
    )


def out_of_range_weights(tables: Tables) -> DataFrame:
    """Return links and implications whose weight or strength is outside [0, 1]."""

    def find_violations(table: ServingTable, check: Check) -> DataFrame:
        failing_rows = find_failing_rows(tables, table.name, check).selectExpr(
            _table_name_expr(table), *table.key, *check.columns
        )
        return failing_rows.toDF("table_name", "from_id", "to_id", "bad_value")

    return _collect_check_rows("range", find_violations)


def self_loops(tables: Tables) -> DataFrame:
    """Return implications and redirects from a skill to itself."""

    def find_violations(table: ServingTable, check: Check) -> DataFrame:
        return find_failing_rows(tables, table.name, check).selectExpr(
            _table_name_expr(table), "from_skill_id", "to_skill_id"
        )

    return _collect_check_rows("self_loop", find_violations)


def skills_without_preferred_synonym(tables: Tables) -> DataFrame:
    """Return published and deprecated skills that have no preferred synonym to display."""
    return find_failing_rows(tables, SKILLS.name, PREFERRED_SYNONYM_CHECK).select(
        "skill_id", "name"
    )


def _collect_check_rows(
    check_name: str, find_violations: Callable[[ServingTable, Check], DataFrame]
) -> DataFrame:
    """Union the results of ``find_violations`` for every serving check named ``check_name``."""
    checks = [
        (table, check)
        for table in SERVING_TABLES.values()
        for check in serving_checks(table)
    ]
    return union_in_parallel(
        lambda pair: find_violations(*pair),
        [(table, check) for table, check in checks if check.name == check_name],
    )


def _values_by_column(tables: Tables, check_name: str, value_alias: str) -> DataFrame:
    def find_violations(table: ServingTable, check: Check) -> DataFrame:
        (column,) = check.columns
        values = find_failing_values(tables, table.name, check)
        return values.selectExpr(
            _table_name_expr(table),
            f"'{column}' AS column_name",
            f"{column} AS {value_alias}",
            "row_count",
        )

    return _collect_check_rows(check_name, find_violations)


def _table_name_expr(table: ServingTable) -> str:
    return f"'{table.name}' AS table_name"


def _key_exprs(table: ServingTable) -> list[str]:
    first, second = [*table.key, "string(NULL)"][:2]
    return [f"{first} AS key_1", f"{second} AS key_2"]
