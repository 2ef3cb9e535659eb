"""Read a single file or a folder of part files, guarding against data loss from files that Spark silently skips."""

import re
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from skillweave.errors import ImportRejected
from skillweave.storage import files

# File names that Spark treats as hidden, and the marker files that it writes alongside the data.
_HIDDEN_FILE_PATTERN = re.compile(r"(^|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)")
_MARKER_FILE_PATTERN = re.compile(r"(^|/)(_SUCCESS|\.[^/]*\.crc)$")


def get_part_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """The bytes in each piece of an input. A missing input is an error, and so is a hidden or empty piece."""
    files.require_non_empty(spark, path)
    if files.is_file(spark, path):
        return [files.size(spark, path)]
    sizes = {
        name: size
        for name, size in files.list_file_sizes(spark, path).items()
        if not _MARKER_FILE_PATTERN.search(name)
    }
    if skipped := sorted(
        name
        for name, size in sizes.items()
        if not size or _HIDDEN_FILE_PATTERN.search(name)
    ):
        raise ImportRejected(
            f"{path} has {len(skipped)} hidden or empty pieces, such as {skipped[0]}."
        )
    if not sizes:
        raise FileNotFoundError(f"Input holds only markers: {path}")
    return list(sizes.values())


def load_part_files(
    spark: SparkSession, reader: DataFrameReader, path: str
) -> DataFrame:
    """Recursively load all part files of an input.

    A single file with a hidden name is mounted under a visible name using Hadoop ViewFs. No data is copied, and
    the mount exists only in this reader's options.
    """
    if _HIDDEN_FILE_PATTERN.search(path.rpartition("/")[2]) and files.is_file(
        spark, path
    ):
        mount_table = f"m{uuid.uuid4().hex}"
        options = {
            f"fs.viewfs.mounttable.{mount_table}.link./piece": files.qualify_path(
                spark, path, as_uri=True
            )
        }
        return reader.options(**options).load(f"viewfs://{mount_table}/piece")
    return reader.option("recursiveFileLookup", True).load(
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
    )
