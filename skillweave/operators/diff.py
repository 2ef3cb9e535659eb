"""Compare two snapshots of a table using exact, null-safe equality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, lit, when

from skillweave.frames import null_safe_join_condition
from skillweave.functions.sql import quoted


def align_by_key(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots, packing their non-key columns into ``before`` and ``after`` structs.

    A struct is null if the key is missing from that snapshot. Each snapshot must have at most one row per key.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        value_cols_sql = ", ".join(
            column for column in df.columns if column not in key_cols
        )
        return df.selectExpr(*key_cols, f"struct({value_cols_sql}) AS {name}").alias(
            f"{name}_side"
        )

    joined = pack_values(before, "before").join(
        pack_values(after, "after"),
        null_safe_join_condition("before_side", "after_side", key_cols),
        "full",
    )
    key_exprs = (
        f"coalesce(before_side.{column}, after_side.{column}) AS {column}"
        for column in key_cols
    )
    return joined.selectExpr(*key_exprs, "before", "after")


def first_changed_column_label(labels: Mapping[str, str]) -> Column:
    """Return the label of the first column in ``labels`` that changed in an aligned row, or null if none did."""
    cases = (
        f"WHEN before.{name} IS DISTINCT FROM after.{name} THEN {quoted(label)}"
        for name, label in labels.items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def change_label(
    added: str, removed: str, column_labels: Mapping[str, str], same: str | None = None
) -> Column:
    """Label an aligned row by change type. ``column_labels`` maps tracked columns to labels, in priority order."""
    return (
        when(col("before").isNull(), added)
        .when(col("after").isNull(), removed)
        .otherwise(coalesce(first_changed_column_label(column_labels), lit(same)))
    )


def count_row_changes(before: DataFrame, after: DataFrame, group_col: str) -> DataFrame:
    """Count ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_removed`` per value of ``group_col``.

    Snapshots are compared as multisets of rows, so duplicates count and an update is one removal plus one addition.
    """
    combined = before.withColumn("_is_new", lit(False)).unionByName(
        after.withColumn("_is_new", lit(True))
    )
    row_counts = combined.groupBy(*before.columns).agg(
        count_if(~col("_is_new")).alias("_old"), count_if("_is_new").alias("_new")
    )
    count_diff = col("_new") - col("_old")
    return row_counts.groupBy(group_col).agg(
        F.sum("_old").alias("rows_before"),
        F.sum("_new").alias("rows_after"),
        F.sum(greatest(count_diff, lit(0))).alias("rows_added"),
        F.sum(greatest(-count_diff, lit(0))).alias("rows_removed"),
    )
