"""Exact edit-distance join that uses segment blocking to avoid a cross join.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact and near its original position
(Li, Deng, Wang and Feng, VLDB 2012), so only strings that share a segment are compared. Oversized blocks, such as
those for a common suffix, are split recursively by removing the shared segment and segmenting the remainder.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    levenshtein,
    substr,
    when,
    xxhash64,
)

from skillweave.frames import union_all, with_computed
from skillweave.functions.numbers import floor_div
from skillweave.operators.joins import count_rows_per_join_key, tiled_join
from skillweave.storage.scratch import materialize, materialize_counted

# A block is split again if it would need more than this many comparisons per string.
COMPARISONS_PER_TEXT = 64


def edit_distance_join(
    texts: DataFrame, other_texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return all (``text``, ``other``) pairs within ``max_edits`` edits, with their ``edit_distance``.

    Each input must be a single column of distinct non-null strings and should be cheap to rescan. An edit inserts,
    deletes or replaces one code point.
    """
    candidates = _candidates(
        texts, other_texts, max_edits, range(-max_edits, max_edits + 1)
    )
    return _verify_candidates(candidates, max_edits)


def edit_distance_self_join(texts: DataFrame, max_edits: int) -> DataFrame:
    """Self-join variant of ``edit_distance_join`` that returns each unordered pair of distinct strings once."""
    candidates = _candidates(texts, texts, max_edits, range(max_edits + 1))
    return _verify_candidates(
        candidates.filter("length(text) < length(other) OR text < other"), max_edits
    )


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    with_distance = with_computed(
        candidates, "edit_distance", levenshtein("text", "other", max_edits)
    )
    return with_distance.filter("edit_distance >= 0").distinct()


def _candidates(
    texts: DataFrame,
    other_texts: DataFrame,
    max_edits: int,
    length_diffs: Iterable[int],
) -> DataFrame:
    """Return pairs that share a block. ``length_diffs`` lists allowed values of ``length(other) - length(text)``."""

    def assign_root_block(df: DataFrame, is_other: bool) -> DataFrame:
        return df.toDF("whole").selectExpr(
            "whole", "whole AS rest", f"{is_other} AS is_other", "0L AS block"
        )

    segment_specs = _segment_specs(max_edits, length_diffs)
    pending = assign_root_block(texts, False).unionByName(
        assign_root_block(other_texts, True)
    )
    finalized = []
    while True:
        blocked = _explode_segments(pending, segment_specs, max_edits + 1)
        sizes = count_rows_per_join_key(
            blocked.filter("NOT is_other"),
            blocked.filter("is_other"),
            ["block", "can_cut"],
        )
        oversized, oversized_count = materialize_counted(
            sizes.filter(
                col("pairs")
                > (col("left_rows") + col("right_rows")) * COMPARISONS_PER_TEXT
            )
        )
        if not oversized_count:
            break
        blocks_to_split = oversized.filter("can_cut")
        finalized.append(blocked.join(blocks_to_split, "block", "left_anti"))
        pending = materialize(
            blocked.join(blocks_to_split, "block", "left_semi")
            .drop("can_cut")
            .distinct()
        )

    blocks = (
        materialize(union_all([*finalized, blocked]).drop("rest"))
        if finalized
        else blocked
    )
    left = blocks.filter("NOT is_other").selectExpr("block", "whole AS text")
    right = blocks.filter("is_other").selectExpr("block", "whole AS other")
    joined = (
        tiled_join(left, right, ["block"]) if finalized else left.join(right, "block")
    )
    return joined.drop("block")


def _segment_specs(max_edits: int, length_diffs: Iterable[int]) -> Column:
    """Build each row's segment specs: index segments for ``text``, and probes of all possible matches for ``other``.

    Some intact segment ``i`` has at most ``i`` edits before it and ``max_edits - i`` after it, which bounds
    its shift relative to either end of the string.
    """
    index_specs = [(0, segment, 0) for segment in range(max_edits + 1)]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in length_diffs
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]

    def to_array_literal(specs: list[tuple[int, int, int]]) -> Column:
        structs = (
            f"struct({diff} AS extra, {index} AS segment, {shift} AS shift)"
            for diff, index, shift in specs
        )
        return expr(f"array({', '.join(structs)})")

    return when(col("is_other"), to_array_literal(probe_specs)).otherwise(
        to_array_literal(index_specs)
    )


def _explode_segments(
    rows: DataFrame, segment_specs: Column, segment_count: int
) -> DataFrame:
    """Explode each row into one sub-block per segment, removing that segment from ``rest``."""
    length = col("rest_length") - col("extra")
    start = floor_div(length * col("segment"), segment_count) + col("shift")
    end = floor_div(length * (col("segment") + 1), segment_count) + col("shift")
    segment = substr("rest", start + 1, end - start)
    return (
        rows.withColumn("rest_length", F.length("rest").cast("bigint"))
        .select("*", inline(segment_specs))
        .filter((length >= 0) & (start >= 0) & (end <= col("rest_length")))
        .select(
            "whole",
            concat(F.left("rest", start), substr("rest", end + 1)).alias("rest"),
            "is_other",
            xxhash64("block", length, "segment", segment).alias("block"),
            (length - (end - start) >= segment_count).alias("can_cut"),
        )
    )
