"""I/O for the ten curated CSVs. Each ``<name>.csv`` is a file or a directory of part files, all with a header."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from skillweave.concurrency import map_concurrently
from skillweave.frames import Tables, ddl
from skillweave.model import SERVING_TABLES, TEXT, WEIGHT, ServingTable
from skillweave.sources.pieces import load_part_files, get_part_file_sizes
from skillweave.storage import files

# Standard CSV: quotes are doubled, backslashes and surrounding whitespace are preserved, and naive timestamps are UTC.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Hadoop's local file system writes a checksum next to each file, so a manually edited file would fail verification.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_curated(spark: SparkSession, folder: str, table: ServingTable) -> DataFrame:
    """Read a serving table's curated CSV using that table's schema. Empty fields are read as null.

    A missing file or a hidden or empty part file raises immediately. A header or type mismatch raises when the
    DataFrame is evaluated.
    """
    path = f"{folder}/{table.curated_file}.csv"
    get_part_file_sizes(spark, path)
    # Spark's CSV reader strips commas from decimals and would parse 0,5 as 5, so read weights as strings.
    weight_columns = [
        column for column, data_type in table.columns.items() if data_type == WEIGHT
    ]
    reader = spark.read.schema(
        ddl({**table.columns, **dict.fromkeys(weight_columns, TEXT)})
    ).options(**_CSV_OPTIONS)
    df = load_part_files(
        spark,
        reader.format("csv").options(
            multiLine=True, enforceSchema=False, mode="FAILFAST"
        ),
        path,
    )
    return df.withColumns(
        {column: _cast_weight(column, path) for column in weight_columns}
    )


def _cast_weight(column: str, path: str) -> Column:
    cast_error = raise_error(
        concat(lit(f"{path} has a {column} that is no {WEIGHT}: "), column)
    )
    return when(
        col(column).isNotNull(), coalesce(col(column).try_cast(WEIGHT), cast_error)
    )


def write_curated(spark: SparkSession, tables: Tables, folder: str) -> None:
    """Write the ten curated tables to a new directory as CSV that curators can edit and reload."""
    map_concurrently(
        lambda table: _write_csv(
            tables[table.curated_file], f"{folder}/{table.curated_file}.csv", table
        ),
        SERVING_TABLES.values(),
    )


def replace_curated(df: DataFrame, folder: str, table: ServingTable) -> None:
    """Replace a curated file with ``df``, which may itself read from that file.

    Rows are written to a sibling staging path and renamed into place once complete. The old file is backed up with
    an ``.old`` suffix. A single file is replaced by a single file, so curators can continue to edit it.
    """
    spark = df.sparkSession
    path = f"{folder}/{table.curated_file}.csv"
    backup_id = uuid.uuid4().hex
    is_single_file = files.is_file(spark, path)
    staging_path, cleanup_staging = files.make_unique_path(
        spark, folder, f"{table.curated_file}.csv.draft-"
    )
    try:
        _write_csv(df.repartition(1) if is_single_file else df, staging_path, table)
        output_path = (
            f"{staging_path}/{max(files.list_names(spark, staging_path))}"
            if is_single_file
            else staging_path
        )
        files.rename(spark, path, f"{path}.{backup_id}.old")
        try:
            files.rename(spark, output_path, path)
        except BaseException:
            files.rename(spark, f"{path}.{backup_id}.old", path)
            raise
    finally:
        cleanup_staging()


def _write_csv(df: DataFrame, path: str, table: ServingTable) -> None:
    writer = df.select(*table.columns).write.options(
        **_CSV_OPTIONS, **_NO_CHECKSUM_OPTIONS
    )
    writer.csv(path, quoteAll=True, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
