"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark does."""

import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str, as_uri: bool = False) -> str:
    """Return the absolute path including its file system scheme. ``as_uri`` also escapes special characters."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return (qualified_path.toUri() if as_uri else qualified_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def require_non_empty(spark: SparkSession, path: str) -> None:
    """Raise if the path is missing or empty, since Spark would read an empty input as zero rows."""
    if not size(spark, path):
        raise FileNotFoundError(f"Input is missing or empty: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list file sizes in bytes, keyed by relative path. Includes hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    sizes, stack = {}, [("", hadoop_path)]
    while stack:
        prefix, hadoop_path = stack.pop()
        for status in fs.listStatus(hadoop_path):
            relative_path = prefix + status.getPath().getName()
            if status.isDirectory():
                stack.append((f"{relative_path}/", status.getPath()))
            else:
                sizes[relative_path] = status.getLen()
    return sizes


def find_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files. Avoids ``DataFrame.inputFiles``, which fetches names from the JVM one by one."""
    return len(df._jdf.inputFiles())


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's source tables, before filtering."""
    relations = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(relations.apply(index).stats().sizeInBytes()))
        for index in range(relations.size())
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file atomically. Return False if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode("utf-8"))
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system. The target must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Cannot rename {source} to {target}.")


def make_unique_path(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], None]]:
    """Return a unique path and a cleanup callback that deletes anything written to it."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex}"

    def cleanup() -> None:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)

    return path, cleanup


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
