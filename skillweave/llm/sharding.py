"""Partition a corpus into contiguous shards, minimizing the largest shard while keeping identical texts together.

Groups of identical texts occupy consecutive byte ranges. A shard capacity is feasible if greedy packing fits all
groups into the available shards, and the minimum feasible capacity is found by binary search.

The search avoids collecting all groups. It tracks a subset of group boundaries and allows splits anywhere in the
unexplored intervals, which gives a lower bound on the capacity. Spark then fetches groups from the intervals that
contain split points, and the search repeats. Once every split point is a real group boundary, the partitioning is
optimal. Only built-in functions run on executors.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from skillweave.llm.corpus import (
    keyed_texts,
    row_key,
    shuffle_partitions,
    text_or_empty,
)
from skillweave.operators.joins import lookup_join
from skillweave.storage.scratch import materialize

# Number of groups to fetch per pass: the total across all intervals, and the minimum per interval.
GROUPS_PER_PASS = 8_192
_MIN_GROUPS_PER_STRETCH = 16


def assign_shards(
    docs: DataFrame, shard_count: int, extra_cols: Sequence[Column] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, the named expressions in ``extra_cols``, ``size``, ``shard`` and ``slot``.

    The size is the UTF-8 length of the full text plus one for a separator. Identical texts form a group, and groups
    are ordered by their smallest id. Null texts count as empty, null ids sort first, and ties are broken by text
    digest. Slots are zero-based within a shard, and duplicate rows each get their own. A group larger than the target
    shard size gets its own shard, and trailing shards stay empty if the groups do not fill them. Empty input produces
    no rows. Other columns are not returned, so their names cannot conflict.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    size = (octet_length(text_or_empty()).cast("bigint") + 1).alias("size")
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    rows = materialize(
        docs.select("doc_id", digest, size, struct("doc_id", *extra_cols).alias("row"))
    )
    offsets_df, total_size, row_count = _with_global_offsets(rows)
    boundaries = _Boundaries(total_size, row_count)
    splits = _optimal_cuts(
        materialize(_group_spans(offsets_df)), boundaries, shard_count
    )

    sharded = offsets_df.withColumn("shard", _bisect_right(col("start"), splits))
    first_rank = _long_array_literal(
        [0, *(boundaries.rows_before[split] for split in splits)]
    )[col("shard")]
    return sharded.select(
        "row.*", "size", "shard", (col("rank") - first_rank).alias("slot")
    )


def write_shards(docs: DataFrame, shard_count: int, folder: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet to new ``<folder>/shard=<n>`` partition directories.

    Multiple tasks may write one shard; each file holds a sorted, contiguous slot range. Null texts are written as
    empty strings.
    """
    assignments = assign_shards(docs, shard_count, [row_key()])
    sharded = lookup_join(
        assignments, keyed_texts(docs).dropDuplicates(["row_key"]), "row_key"
    )
    ordered = sharded.select("shard", "slot", "doc_id", "text").orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)


def _with_global_offsets(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Add each row's global byte offset (``start``) and index (``rank``); also return the total bytes and rows.

    Prefix sums are computed per range partition, then offset by the totals of the preceding partitions. A large group
    can span several partitions.
    """
    first_ids = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    sort_cols = ["first_id", "digest", "doc_id"]
    num_partitions = shuffle_partitions(rows)
    partitioned = lookup_join(rows, first_ids, "digest").repartitionByRange(
        num_partitions, *sort_cols
    )
    with_range_id = partitioned.withColumn(
        "range", spark_partition_id()
    ).repartitionById(num_partitions, "range")
    window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = {
        "start": F.sum("size").over(window) - col("size"),
        "rank": F.count("*").over(window) - 1,
    }
    prefix_sums = materialize(with_range_id.withColumns(local_offsets))
    sizes = [0] * num_partitions
    counts = [0] * num_partitions
    for index, size, count in (
        prefix_sums.groupBy("range").agg(F.sum("size"), F.count("*")).collect()
    ):
        sizes[index], counts[index] = size, count
    global_offsets = {
        name: col(name)
        + _long_array_literal(list(accumulate(totals, initial=0)))[col("range")]
        for name, totals in (("start", sizes), ("rank", counts))
    }
    return prefix_sums.withColumns(global_offsets), sum(sizes), sum(counts)


def _group_spans(offsets_df: DataFrame) -> DataFrame:
    """Return each group's start and end, as byte offsets and as row indices."""
    bounds = [
        "min(start) AS start",
        "max(start + size) AS end",
        "min(rank) AS start_rank",
        "max(rank) + 1 AS end_rank",
    ]
    return offsets_df.groupBy("digest").agg(*map(expr, bounds)).drop("digest")


class _Boundaries:
    """The group boundaries discovered so far. Adjacent boundaries enclose one group or an unexplored interval."""

    def __init__(self, total_size: int, row_count: int):
        self.total_size = total_size
        self.rows_before = {0: 0, total_size: row_count}
        self._group_starts: set[int] = set()
        self._positions = sorted(self.rows_before)

    def learn(self, groups: Sequence[tuple[int, int, int, int]]) -> None:
        for start, end, start_rank, end_rank in groups:
            self.rows_before |= {start: start_rank, end: end_rank}
            self._group_starts.add(start)
        self._positions = sorted(self.rows_before)

    def around(self, offset: int) -> tuple[int, int]:
        index = bisect_right(self._positions, offset)
        return self._positions[index - 1], self._positions[index]

    def greedy_cuts(self, capacity: int, shard_count: int) -> list[int]:
        """Return the split points from greedy packing. ``shard_count`` splits mean the capacity is infeasible."""
        splits, offset = [], 0
        while len(splits) < shard_count and offset + capacity < self.total_size:
            start, end = self.around(offset + capacity)
            if start in self._group_starts:
                offset = start if start > offset else end
            else:
                offset += capacity
            if offset < self.total_size:
                splits.append(offset)
        return splits


def _optimal_cuts(groups: DataFrame, known: _Boundaries, shard_count: int) -> list[int]:
    """Return the starting byte offset of every shard after the first."""
    capacities = range(1, known.total_size + 2)
    while True:
        min_index = bisect_left(
            capacities,
            True,
            key=lambda c: len(known.greedy_cuts(c, shard_count)) < shard_count,
        )
        splits = known.greedy_cuts(capacities[min_index], shard_count)
        intervals = sorted(
            {known.around(split) for split in splits if split not in known.rows_before}
        )
        if not intervals:
            return splits
        known.learn(_probe_boundaries(groups, intervals))


def _probe_boundaries(
    groups: DataFrame, intervals: Sequence[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Divide each interval into equal-width buckets and collect the last group that starts in each bucket."""
    num_buckets = max(_MIN_GROUPS_PER_STRETCH, GROUPS_PER_PASS // len(intervals))
    starts = [start for start, _ in intervals]
    indexed = groups.withColumn("stretch", _bisect_right(col("start"), starts[1:]))
    offset = col("start") - _long_array_literal(starts)[col("stretch")]
    width = _long_array_literal([end - start for start, end in intervals])[
        col("stretch")
    ]
    bucketed = indexed.filter((offset >= 0) & (offset < width)).groupBy(
        "stretch", floor(offset / width * num_buckets)
    )
    return (
        bucketed.agg(*(F.max(name).alias(name) for name in groups.columns))
        .select(*groups.columns)
        .collect()
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _bisect_right(value: Column, bounds: Sequence[int], base_index: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` less than or equal to ``value``."""
    if not bounds:
        return lit(base_index)
    middle = len(bounds) // 2
    left = _bisect_right(value, bounds[:middle], base_index)
    right = _bisect_right(value, bounds[middle + 1 :], base_index + middle + 1)
    return when(value < bounds[middle], left).otherwise(right)
