"""Corpus table schemas, readers and helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from skillweave.frames import ddl
from skillweave.operators.partitioning import spread_out

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``table_dir``."""
    return spark.read.schema(ddl(DOCUMENT_COLUMNS)).parquet(
        f"{table_dir}/documents.parquet"
    )


def read_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the ``labels`` table, which holds binary quality and toxicity labels for a subset of the documents."""
    return spark.read.schema(ddl(LABEL_COLUMNS)).parquet(f"{table_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a composite key that identifies a row across shuffles, even if its id is null or shared by other texts.

    Keys sort by ``doc_id``, nulls first. Rows with the same id and text have the same key.
    """
    key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return key.alias("row_key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and ``text`` (empty if null) for every row, partitioned to use all cores."""
    return spread_out(docs.select(row_key(), text_or_empty().alias("text")))


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting only columns with the same names."""
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    df = docs.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: df[temp_col][name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
