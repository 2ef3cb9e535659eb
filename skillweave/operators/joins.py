"""Skew-aware joins that distribute hot keys across the cluster.

Adaptive query execution (AQE) splits keys that are skewed by input size, but only for certain query plans, which
``lookup_join`` ensures. AQE does not detect keys with small inputs and a huge join output, which are typical of
similarity joins and high-degree graph nodes. ``tiled_join`` salts those keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skillweave.functions.numbers import ceil_div
from skillweave.storage.scratch import materialize

# Approximate number of rows from each side of the join in one tile.
TILE_SIDE = 1_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has at most a few rows per key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. An aggregation on the join key, before or after, would prevent that, so the key
    is wrapped in an identity expression that is opaque to the planner. A small lookup table is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    opaque_key = expr(f"greatest({join_keys[0]}, {join_keys[0]})")
    return rows.join(
        lookup.withColumn(join_keys[0], opaque_key), join_keys, how
    ).withColumn(join_keys[0], opaque_key)


def count_rows_per_join_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count ``left_rows``, ``right_rows`` and the resulting output ``pairs`` for each join key."""
    tagged = left.selectExpr(*on, "true AS is_left").union(
        right.selectExpr(*on, "false")
    )
    sizes = tagged.groupBy(*on).agg(
        expr("count_if(is_left) AS left_rows"), expr("count_if(!is_left) AS right_rows")
    )
    return sizes.selectExpr("*", "double(left_rows) * right_rows AS pairs")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pair_bound: float | None = None,
) -> DataFrame:
    """Inner equi-join two DataFrames, salting each hot key into a grid of independently joined tiles.

    Hot key detection scans both inputs an extra time, so they should be cheap to rescan. Detection is skipped if
    ``pair_bound``, a known upper bound on the output rows per key, fits in one tile.
    """
    on, pairs_per_tile = list(on), TILE_SIDE**2
    if pair_bound is not None and pair_bound <= pairs_per_tile:
        return left.join(right, on)
    sizes = count_rows_per_join_key(left, right, on)
    # An unmatched key produces no pairs, but its rows are still shuffled.
    is_hot = greatest("pairs", "left_rows", "right_rows") > pairs_per_tile
    pair_count, hot_key_count = sizes.agg(F.sum("pairs"), count_if(is_hot)).first()
    # An explicit partition count stops AQE from coalescing small partitions that produce many pairs.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not hot_key_count:
        return (
            left.repartition(num_partitions, *on)
            if (pair_count or 0) > pairs_per_tile
            else left
        ).join(right, on)

    salt_counts = (
        greatest(ceil_div(col(column), TILE_SIDE), lit(1))
        for column in ("left_rows", "right_rows")
    )
    tile_keys = [*on, "_row", "_column"]
    grid_sizes = materialize(
        sizes.filter(is_hot).select(*on, *salt_counts).toDF(*tile_keys)
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Hash each row to a ``salt_col`` value and replicate it across all ``replica_col`` values of its key."""
        with_grid_size = df.join(grid_sizes, on, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid_size.withColumn(
            salt_col, pmod(xxhash64(*df.columns), col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated.repartition(num_partitions, *tile_keys)

    # Force a sort-merge join: size estimates ignore the replicated rows, so the planner could wrongly broadcast.
    joined = (
        add_salt(left, "_row", "_column")
        .hint("merge")
        .join(add_salt(right, "_column", "_row"), tile_keys)
    )
    return joined.drop("_row", "_column")
