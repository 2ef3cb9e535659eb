"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, from_json, inline, lit

Tables = Mapping[str, DataFrame]


def ddl(schema: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def single_row(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Embed a few config rows in the query plan as literals, so that reading them does not start a Python worker."""
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    return single_row(spark).select(
        inline(from_json(lit(records_json), f"array<struct<{ddl(schema)}>>"))
    )


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return literal_frame(spark, [], schema).limit(0)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, frames)


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it exactly once per row.

    The optimizer inlines a projected expression into every filter that uses it, but does not inline generator output.
    """
    return df.withColumn(name, explode(array(expr)))


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``join_keys`` between two aliased DataFrames."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}" for name in join_keys
        )
    )
