"""Declarative data-quality checks.

Each check can be used in two ways: ``find_failing_rows`` and ``find_failing_values`` return its violations, and
``run_checks`` evaluates any number of checks with one scan per table and a single shuffle of keys overall.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct

from skillweave.frames import Tables, literal_frame, union_all
from skillweave.functions.sql import quoted_list
from skillweave.operators.joins import lookup_join
from skillweave.storage.scratch import materialize_counted


class FailureUnit(StrEnum):
    """The unit in which a check's failures are counted."""

    ROW = "row"
    VALUE = "value"
    REPEATED_VALUE = "repeated_value"


_FAILURE_COUNT_EXPRS = {
    FailureUnit.ROW: "sum(row_count)",
    FailureUnit.VALUE: "count(*)",
    FailureUnit.REPEATED_VALUE: "count_if(row_count > 1)",
}


@dataclass(frozen=True)
class ParentReference:
    """The parent side of a foreign key check. A row passes if its value is in ``column`` of the filtered table."""

    table: str
    column: str
    where: str = "true"


@dataclass(frozen=True)
class Check:
    """A constraint on one or more columns. ``where`` is the SQL predicate that selects potential violations."""

    name: str
    columns: tuple[str, ...]
    where: str = "true"
    failure: FailureUnit = FailureUnit.ROW
    parent: ParentReference | None = None


def not_null(column: str) -> Check:
    """Check that the column has no nulls."""
    return Check("not_null", (column,), f"`{column}` IS NULL")


def unique(*columns: str) -> Check:
    """Check that the key is unique. Single-column keys ignore nulls; composite keys treat nulls as equal."""
    where = f"`{columns[0]}` IS NOT NULL" if len(columns) == 1 else "true"
    return Check("unique", columns, where, FailureUnit.REPEATED_VALUE)


def one_row_per_id(column: str) -> Check:
    """Check that the column is unique, counting repeated nulls as duplicates."""
    return Check("one_row_per_id", (column,), failure=FailureUnit.REPEATED_VALUE)


def at_most_one(flag: str) -> Check:
    """Check that at most one row has the flag set."""
    return Check("at_most_one", (flag,), f"`{flag}`", FailureUnit.REPEATED_VALUE)


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Check that every non-null value is in ``values``."""
    return Check(
        "accepted_values",
        (column,),
        f"`{column}` NOT IN ({quoted_list(values)})",
        FailureUnit.VALUE,
    )


def relationship(column: str, parent: ParentReference) -> Check:
    """Check referential integrity: every non-null value must exist in the parent table."""
    return Check("relationship", (column,), f"`{column}` IS NOT NULL", parent=parent)


def in_range(column: str, low: float, high: float) -> Check:
    """Check that every non-null value is between ``low`` and ``high``, inclusive."""
    return Check("range", (column,), f"`{column}` < {low} OR `{column}` > {high}")


def no_self_loop(from_column: str, to_column: str) -> Check:
    """Check that no edge has the same source and destination."""
    return Check("self_loop", (from_column,), f"`{from_column}` = `{to_column}`")


def find_failing_rows(tables: Tables, table: str, check: Check) -> DataFrame:
    """Return the rows that fail a row-level check, including duplicates."""
    if check.failure is FailureUnit.REPEATED_VALUE:
        raise ValueError(
            f"{check.name} judges groups of rows; list its offending values instead."
        )
    return _find_orphans(tables[table].filter(check.where), tables, check)


def find_failing_values(tables: Tables, table: str, check: Check) -> DataFrame:
    """Return the distinct failing values of the checked columns, each with its ``row_count``."""
    values = (
        tables[table]
        .filter(check.where)
        .groupBy(*check.columns)
        .agg(count("*").alias("row_count"))
    )
    if check.failure is FailureUnit.REPEATED_VALUE:
        values = values.filter("row_count > 1")
    return _find_orphans(values, tables, check)


def explode_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed check, with ``check_name``, ``column_names`` and any unaccepted ``bad_value``.

    All rows with a duplicate key fail the corresponding check. Checks with a parent reference are not supported.

    Duplicate keys are computed first and, if there are few, broadcast to avoid shuffling the input. If there are none,
    the remaining checks reduce to a filter that can be pushed down to a Parquet scan to skip valid rows.
    """
    flagged_df = df
    conditions = []
    violation_exprs = []
    for index, check in enumerate(checks):
        condition = check.where
        if check.failure is FailureUnit.REPEATED_VALUE:
            # Wrap the join key in a struct for null-safe equality.
            key = struct(*check.columns).alias("_key")
            condition = f"_repeats_{index}"
            duplicate_keys = find_failing_values({"rows": df}, "rows", check).select(
                key, lit(True).alias(condition)
            )
            duplicate_keys, duplicate_count = materialize_counted(duplicate_keys)
            if duplicate_count:
                flagged_df = lookup_join(
                    flagged_df.select("*", key), duplicate_keys, "_key", "left"
                ).drop("_key")
            else:
                condition = "false"
        conditions.append(f"({condition})")
        value_sql = (
            f"`{check.columns[0]}`" if check.failure is FailureUnit.VALUE else "NULL"
        )
        metadata_sql = (
            f"'{check.name}' AS check_name, '{','.join(check.columns)}' AS column_names"
        )
        violation_exprs.append(
            f"if({condition}, struct({metadata_sql}, string({value_sql}) AS bad_value), NULL)"
        )
    invalid_df = flagged_df.filter(" OR ".join(conditions))
    return invalid_df.selectExpr(
        *df.columns, f"inline(array({', '.join(violation_exprs)}))"
    ).filter("check_name IS NOT NULL")


def _find_orphans(df: DataFrame, tables: Tables, check: Check) -> DataFrame:
    if check.parent is None:
        return df
    (column,) = check.columns
    parent_df = tables[check.parent.table].filter(check.parent.where)
    return df.join(
        parent_df.select(col(check.parent.column).alias(column)).distinct(),
        column,
        "left_anti",
    )


def run_checks(tables: Tables, checks: Mapping[str, Sequence[Check]]) -> DataFrame:
    """Return one row per table and check with its number of ``failures``, including checks that pass.

    Each input row emits a small record for every check in which it is a potential violation or a parent row. Records
    are partially aggregated by check and value before the shuffle, so hot keys do not cause skew.
    """
    check_metadata = []
    exprs_by_table = defaultdict(list)
    for table, check in ((table, check) for table in checks for check in checks[table]):
        index = len(check_metadata)
        check_metadata.append(
            (index, check.failure, table, check.name, ",".join(check.columns))
        )
        needs_value = check.failure is not FailureUnit.ROW or check.parent is not None
        exprs_by_table[table].append(
            _check_struct_sql(
                index, check.where, check.columns if needs_value else (), False
            )
        )
        if parent := check.parent:
            where = f"({parent.where}) AND `{parent.column}` IS NOT NULL"
            exprs_by_table[parent.table].append(
                _check_struct_sql(index, where, (parent.column,), True)
            )

    failure_counts = (
        union_all(
            tables[table].selectExpr(f"inline(array({', '.join(exprs)}))")
            for table, exprs in exprs_by_table.items()
        )
        .filter("check_index IS NOT NULL")
        .groupBy("check_index", "checked")
        .agg(count("*").alias("row_count"), bool_or("is_parent").alias("is_excused"))
        .filter("NOT is_excused")
        .groupBy("check_index")
        .agg(
            *(
                expr(count_sql).alias(unit)
                for unit, count_sql in _FAILURE_COUNT_EXPRS.items()
            )
        )
    )
    metadata_columns = ["table_name", "check_name", "column_names"]
    schema = {"check_index": "int"} | dict.fromkeys(
        ["failure", *metadata_columns], "string"
    )
    when_clauses = " ".join(f"WHEN '{unit}' THEN `{unit}`" for unit in FailureUnit)
    return (
        literal_frame(failure_counts.sparkSession, check_metadata, schema)
        .join(failure_counts, "check_index", "left")
        .selectExpr(
            *metadata_columns,
            f"coalesce(CASE failure {when_clauses} END, 0) AS failures",
        )
        .withColumn("passed", col("failures") == 0)
    )


def _check_struct_sql(
    index: int, where: str, columns: Sequence[str], is_parent: bool
) -> str:
    values_sql = ", ".join(f"CAST(`{column}` AS string)" for column in columns)
    array_sql = f"CAST(array({values_sql}) AS array<string>)"
    return f"if({where}, struct({index} AS check_index, {array_sql} AS checked, {is_parent} AS is_parent), NULL)"
