"""Readers for whole-file JSON documents, as opposed to JSON Lines.

A small file is read by a single task. A large file is first split into task-sized parts, on any file system. Both
paths produce the same rows and digest, and neither sends file contents through the driver.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    bool_and,
    bool_or,
    col,
    expr,
    flatten,
    forall,
    lit,
    ltrim,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from skillweave.errors import ImportRejected
from skillweave.frames import union_all, with_computed
from skillweave.functions.json_text import (
    is_well_formed,
    items_of,
    member_name,
    member_value,
)
from skillweave.sources.json_splitting import (
    BYTE_ORDER_MARK,
    read_blocks,
    split_documents,
)
from skillweave.sources.pieces import load_part_files, get_part_file_sizes
from skillweave.storage import files
from skillweave.storage.scratch import materialize

# Parsing a document takes several times its size in memory, so files above this threshold are split first.
LARGE_FILE_BYTES = 16 * 2**20


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Parse a small file containing a single JSON object."""
    files.require_non_empty(spark, path)
    try:
        metadata = json.loads(files.read_text(spark, path))
    except ValueError as error:
        raise ImportRejected(f"{path} is not valid JSON: {error}") from error
    if not isinstance(metadata, dict):
        raise ImportRejected(f"{path} is not a JSON object.")
    return metadata


def read_elements(
    spark: SparkSession, path: str, arrays: Sequence[str] = ()
) -> DataFrame:
    """Return one row per array element: ``piece`` (its file), ``array_index``, ``file_position`` and raw ``payload``.

    Each file must be an object with at least one of the named ``arrays``, or a top-level array if none are named.
    Any other file, including malformed JSON, produces a single element with a null payload in the last array.
    """
    indexes, parsed_dfs = range(len(arrays) or 1), []
    small_files_df, blocks_df = _open(spark, path)
    if small_files_df is not None:
        initial_offsets = {
            "first_positions": array_repeat(lit(0), len(indexes)),
            "part": lit(0),
        }
        parsed_dfs.append(
            _parse_arrays(small_files_df, arrays).withColumns(initial_offsets)
        )
    if blocks_df is not None:
        parsed_dfs.append(
            _aggregate_across_parts(
                materialize(
                    _parse_arrays(split_documents(blocks_df, bool(arrays)), arrays)
                ),
                indexes,
            )
        )

    error_placeholder = when(
        col("part") == 0, array(*(array() for _ in indexes[1:]), array(lit(None)))
    )
    element_arrays = when(col("is_intact") & col("has_array"), col("lists")).otherwise(
        error_placeholder
    )
    return (
        union_all(parsed_dfs)
        .select(
            "piece",
            "first_positions",
            posexplode(element_arrays).alias("array_index", "items"),
        )
        .selectExpr(
            "piece",
            "array_index",
            "first_positions[array_index] AS first",
            "posexplode(items)",
        )
        .selectExpr(
            "piece",
            "array_index",
            "bigint(first + pos) AS file_position",
            "col AS payload",
        )
    )


def fingerprint_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file at ``path``, with its ``file_path`` and hex SHA-256 digest, ``file_sha256``.

    SHA-256 cannot be parallelized, so a large file's blocks are streamed through a single task in constant memory.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = {}
        for batch in batches:
            for file_path, content in zip(
                batch["piece"].to_pylist(), batch["content"], strict=True
            ):
                hashers.setdefault(file_path, hashlib.sha256()).update(
                    content.as_buffer()
                )
        for file_path, hasher in hashers.items():
            yield pa.record_batch(
                {"file_path": [file_path], "file_sha256": [hasher.hexdigest()]}
            )

    small_files_df, blocks_df = _open(spark, path)
    digest_dfs = (
        []
        if small_files_df is None
        else [
            small_files_df.selectExpr(
                "piece AS file_path", "sha2(text, 256) AS file_sha256"
            )
        ]
    )
    if blocks_df is not None:
        sorted_df = blocks_df.repartition("piece").sortWithinPartitions(
            "piece", "block"
        )
        contents_df = sorted_df.selectExpr("piece", "binary(text) AS content")
        digest_dfs.append(
            contents_df.mapInArrow(
                hash_partition, "file_path string, file_sha256 string"
            )
        )
    return union_all(digest_dfs)


def combined_digest(order_sql: str, digest_sql: str) -> Column:
    """Aggregate SHA-256 digests by hashing their ordered concatenation. A single digest is returned unchanged."""
    concat_sql = f"array_join(sort_array(collect_list(struct({order_sql} AS place, {digest_sql} AS hex))).hex, '')"
    return expr(f"if(count(*) = 1, {concat_sql}, sha2({concat_sql}, 256))")


def _open(spark: SparkSession, path: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the full ``text`` of small files and the blocks of large files. Either is ``None`` if it has no files."""
    file_sizes = get_part_file_sizes(spark, path)
    small_files_df = None
    blocks_df = None
    decoded_path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    path_col = (lit(path) if files.is_file(spark, path) else decoded_path).alias(
        "piece"
    )
    is_large = col("_metadata.file_size") > LARGE_FILE_BYTES
    if min(file_sizes) <= LARGE_FILE_BYTES:
        contents_df = load_part_files(
            spark, spark.read.format("binaryFile"), path
        ).filter(~is_large)
        small_files_df = contents_df.select(
            path_col, col("content").cast("string").alias("text")
        )
    if max(file_sizes) > LARGE_FILE_BYTES:
        fragments_df = load_part_files(
            spark, spark.read.format("text").option("lineSep", ","), path
        ).filter(is_large)
        blocks_df = read_blocks(
            fragments_df.select(
                path_col, "_metadata.file_size", "_metadata.file_block_start", "value"
            )
        )
    return small_files_df, blocks_df


def _parse_arrays(documents_df: DataFrame, arrays: Sequence[str]) -> DataFrame:
    """Replace ``text`` with its parsed ``lists``, one per array, and add the ``is_intact`` and ``has_array`` flags."""
    text = ltrim("text", lit(BYTE_ORDER_MARK))
    items_df = with_computed(
        documents_df, "items", when(is_well_formed(text, bool(arrays)), items_of(text))
    ).drop("text")
    if not arrays:
        output_columns = {
            "lists": array("items"),
            "is_intact": col("items").isNotNull(),
            "has_array": lit(True),
        }
        return items_df.withColumns(output_columns).drop("items")

    members = transform(
        "items",
        lambda item: struct(
            member_name(item).alias("name"), member_value(item).alias("value")
        ),
    )
    selected_members = F.filter(
        members,
        lambda member: member["name"].isin(*arrays) & (member["value"] != "null"),
    )

    def extract_elements(name: str) -> Column:
        return flatten(
            transform(
                F.filter("items", lambda member: member["name"] == name)["value"],
                items_of,
            )
        )

    output_columns = {
        "lists": array(*map(extract_elements, arrays)),
        "is_intact": forall(
            "items.value", lambda value: value.startswith("[")
        ).eqNullSafe(True),
        "has_array": array_size("items") > 0,
    }
    return (
        with_computed(items_df, "items", selected_members)
        .withColumns(output_columns)
        .drop("items")
    )


def _aggregate_across_parts(parts_df: DataFrame, indexes: range) -> DataFrame:
    """Aggregate the validity flags per file and add each part's starting array offsets as ``first_positions``."""
    file_window = Window.partitionBy("piece")
    preceding_window = file_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        zeroifnull(F.sum(array_size(col("lists")[index])).over(preceding_window))
        for index in indexes
    )
    part_metadata_df = parts_df.select(
        "piece",
        "part",
        bool_and("is_intact").over(file_window).alias("is_intact"),
        bool_or("has_array").over(file_window).alias("has_array"),
        array(*offsets).alias("first_positions"),
    )
    return parts_df.select("piece", "part", "lists").join(
        part_metadata_df, ["piece", "part"]
    )
