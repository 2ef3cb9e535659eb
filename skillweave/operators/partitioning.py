"""Partitioning helpers that parallelize expensive per-row work across all cores."""

from pyspark.sql import DataFrame

from skillweave.storage import files

# Below this size, shuffling an input takes longer than processing it.
_MIN_REPARTITION_BYTES = 2**20


def spread_out(df: DataFrame) -> DataFrame:
    """Repartition ``df`` evenly if it has too few input files to use all cores.

    A JSON document or Parquet row group is read by a single task regardless of its size. Tables with many files,
    which includes all large tables, are returned unchanged without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        not 0 < files.input_file_count(df) < parallelism
        or files.input_bytes(df) < _MIN_REPARTITION_BYTES
    ):
        return df
    return df.repartition(parallelism)


def estimate_partition_count(df: DataFrame, total_work: int, work_per_task: int) -> int:
    """Estimate the number of partitions needed to use every core and keep each task within ``work_per_task``.

    AQE sizes partitions by shuffle bytes, which is a poor estimate when rows fan out after the shuffle.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism, total_work // work_per_task + 1
    )
