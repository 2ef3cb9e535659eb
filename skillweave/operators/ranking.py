"""Ranking and running totals per key, designed so that no group has to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

# Range bucket width for running totals: the maximum number of distinct order values that one task sorts.
SLICE_WIDTH = 1_000_000


def nulls_last(*columns: str) -> list[str]:
    """Return SQL sort keys that order the columns ascending, with nulls last."""
    return [f"{column} NULLS LAST" for column in columns]


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    count: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``count`` rows per key by the SQL sort keys ``order_by``, numbered from 1 in column ``rank``.

    Spark applies the limit in every input partition before the shuffle, so a hot key shuffles only ``count``
    rows per partition.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return rows.selectExpr("*", f"{row_number_sql} AS {rank}").filter(
        f"{rank} <= {count}"
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, with all its columns. Null keys are grouped like any other value."""
    return top_per_key(rows, key, order_by, 1, "_rank").drop("_rank")


def with_running_total(
    rows: DataFrame,
    name: str,
    value_sql: str,
    key: Sequence[str],
    order_by: Sequence[str],
    tie_breakers: Sequence[str] = (),
    row_bound: int | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_sql`` per key, up to and including the current row.

    The last ``order_by`` column must be a non-negative integer with few duplicates per key. Each key is split into
    range buckets on that column; buckets are summed independently, then offset by the totals of earlier buckets.
    Bucketing reads ``rows`` twice, and is skipped if ``row_bound`` shows that the entire input fits in one bucket.
    """

    def running_sum_sql(
        expression: str, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> str:
        partition_by = (
            f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
        )
        return f"sum({expression}) OVER ({partition_by} ORDER BY {', '.join(sort_keys)} ROWS UNBOUNDED PRECEDING)"

    if row_bound is not None and row_bound <= SLICE_WIDTH:
        return rows.selectExpr(
            "*",
            f"{running_sum_sql(value_sql, key, [*order_by, *tie_breakers])} AS {name}",
        )

    *leading_columns, range_column = order_by
    bucketed = rows.withColumn(
        "_slice", struct(*leading_columns, expr(f"{range_column} DIV {SLICE_WIDTH}"))
    )
    bucket_key = [*key, "_slice"]
    offsets = (
        bucketed.groupBy(*bucket_key)
        .agg(expr(f"sum({value_sql}) AS _total"))
        .selectExpr(
            *bucket_key,
            f"{running_sum_sql('_total', key, ['_slice'])} - _total AS _offset",
        )
    )
    bucket_sum_sql = running_sum_sql(value_sql, bucket_key, [*order_by, *tie_breakers])
    return bucketed.join(offsets, bucket_key).selectExpr(
        *rows.columns, f"_offset + {bucket_sum_sql} AS {name}"
    )


def with_free_slot(
    rows: DataFrame,
    reserved_slots: DataFrame,
    key: Sequence[str],
    row_bound: int | None = None,
) -> DataFrame:
    """Add ``slot``: the n-th positive integer not reserved for the row's key, where n is the row's ``turn``.

    ``rows`` has one row per key and ``turn``, and ``reserved_slots`` one per key and ``slot``. ``row_bound`` is an
    upper bound on their combined row count; see ``with_running_total``.
    """
    # A reserved slot with n free slots below it shifts every row with turn >= n + 1 up by one slot.
    shifts = (
        with_running_total(
            reserved_slots, "_nth", "1", key, ["slot"], row_bound=row_bound
        )
        .groupBy(*key, expr("slot - _nth + 1 AS turn"))
        .agg(F.count("*").alias("_push"), lit(False).alias("_is_row"))
    )
    rows_and_shifts = rows.selectExpr(
        "*", "0L AS _push", "true AS _is_row"
    ).unionByName(shifts, allowMissingColumns=True)
    with_offsets = with_running_total(
        rows_and_shifts, "_pushed", "_push", key, ["turn"], ["_is_row"], row_bound
    )
    return with_offsets.filter("_is_row").selectExpr(
        *rows.columns, "turn + _pushed AS slot"
    )
