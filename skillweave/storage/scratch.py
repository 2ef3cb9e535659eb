"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates its lineage, protects it from executor loss, and gives the planner its actual size.
Spark then broadcasts it only if it is small, and can otherwise split skewed keys when joining against it.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from skillweave.concurrency import Item, map_concurrently
from skillweave.errors import SkillweaveError
from skillweave.frames import union_all
from skillweave.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tables are always read from the path that their writer returns, so _SUCCESS files are not needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# The cleanup callback for each table written by ``materialize``.
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
# Tables materialized in the innermost ``scratch_scope``.
_scope: ContextVar[list[DataFrame]] = ContextVar("scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    # The driver's temp folder is visible to all tasks only in local mode.
    if sc.master.partition("[")[0] != "local":
        raise SkillweaveError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_app_scratch_folder(spark: SparkSession, shared_folder: str) -> str:
    return files.make_temporary_folder(spark, shared_folder, "skillweave-")


def _make_scratch_path(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], None]]:
    return files.make_unique_path(
        spark, _get_app_scratch_folder(spark, _get_scratch_root(spark)), f"{prefix}-"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application exits."""
    return _make_scratch_path(spark, prefix)[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch table and return a DataFrame that scans it."""
    spark = rows.sparkSession
    path, cleanup = _make_scratch_path(spark, "table")
    rows.write.options(**WRITE_OPTIONS).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized] = cleanup
    _scope.get([]).append(materialized)
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete the files of ``materialize`` results that no plan will read again. Other DataFrames are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table materialized by the ``with`` block, including those written concurrently.

    These tables must not be read after the block exits. Unrelated threads, such as other streams, are unaffected.
    """
    tables: list[DataFrame] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        release(*tables)


def materialize_step(build_df: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize the result of ``build_df(*args)`` and release its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df(*args))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    return map_concurrently(materialize, dfs)


def union_in_parallel(
    build_df: Callable[[Item], DataFrame], items: Iterable[Item]
) -> DataFrame:
    """Build and materialize one DataFrame per item concurrently, then union the results.

    Adaptive query execution replans the whole query after each stage, so many independent branches with small
    results run faster as separate jobs than as a single union.
    """
    return union_all(map_concurrently(lambda item: materialize(build_df(item)), items))


def materialize_measured(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute the named aggregates in the same job."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed), observation.get


def materialize_counted(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count the rows in the same job. If ``where`` is given, count only matching rows."""
    materialized, metrics = materialize_measured(
        rows, count=count("*") if where is None else count_if(where)
    )
    return materialized, metrics["count"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows on the executors for a ``with`` block. Unlike a scratch table, this leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
