"""Profile the columns of multiple tables with one scan per table and a single shuffle of their values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from skillweave.frames import Tables, literal_frame, union_all

_METADATA_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "column_position": "int",
    "data_type": "string",
}


def profile_columns(tables: Tables) -> DataFrame:
    """Return each column's position, data type, and row, null and distinct counts, plus character count for strings."""
    column_metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        column_metadata += [
            (name, column, position, dtype)
            for position, (column, dtype) in enumerate(df.dtypes, 1)
        ]
        # Use epoch microseconds because distinct timestamps can format to the same local time.
        casts = {
            column: (
                f"string(unix_micros({column}))"
                if dtype == "timestamp"
                else f"string({column})"
            )
            for column, dtype in df.dtypes
        }
        structs = ", ".join(
            f"struct('{column}' AS column_name, {expr} AS value)"
            for column, expr in casts.items()
        )
        unpivoted_dfs.append(
            df.selectExpr(f"'{name}' AS table_name", f"inline(array({structs}))")
        )

    value_counts = (
        union_all(unpivoted_dfs).groupBy("table_name", "column_name", "value").count()
    )
    column_stats = value_counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(count) FILTER (WHERE value IS NULL)").alias("null_count"),
        count("value").alias("distinct_count"),
        F.expr("sum(count * length(value))").alias("char_count"),
    )
    return (
        literal_frame(column_stats.sparkSession, column_metadata, _METADATA_COLUMNS)
        .join(column_stats, ["table_name", "column_name"], "left")
        .fillna(0)
        .withColumn("char_count", when(col("data_type") == "string", col("char_count")))
    )
