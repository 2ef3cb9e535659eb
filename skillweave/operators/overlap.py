"""Exact set overlap join: find pairs of sets from two tables that share a minimum number of members.

Joining on the member alone pairs up all sets that contain a frequent member. However, a set that requires ``r``
shared members can exclude up to ``r - 1`` from the join and still find every match through the rest. Each set
therefore defers its most frequent members, which are looked up only for the resulting candidate pairs. This is
prefix filtering (Bayardo, Ma and Srikant, WWW 2007), with the overlap counted in the join. If the left sets have
more frequent members than they can defer, the right sets defer theirs as well. Both sides defer in the same
order, so the rarest member that a pair shares is still included in the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from skillweave.functions.numbers import ceil_div
from skillweave.operators.joins import lookup_join, tiled_join
from skillweave.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# A member is frequent if it occurs in more than this many sets. This bounds the join fan-out of all other members.
POPULAR_ABOVE = 64

# A set that cannot defer all its frequent members must match at least 1 / _LOOKUP_FACTOR of its required members in
# the join itself. This limits deferred member lookups to _LOOKUP_FACTOR times the join's output size.
_LOOKUP_FACTOR = 12

# The right sets also defer members if frequent members would produce more than this many pairs per left row.
PAIRS_PER_ROW = 4

# Number of hash buckets used to break ties between members of similar frequency.
_BUCKETS_PER_LEVEL = 4_096


@dataclass(frozen=True)
class SetMembership:
    """Sets stored as one row per (set, member), with no duplicates or nulls. ``rows`` should be cheap to rescan.

    ``columns`` identify a set and may include set-level attributes, such as its size.
    """

    rows: DataFrame
    columns: Sequence[str]


def find_frequent_members(
    sets: SetMembership, member: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the frequent members with their frequency (``holders``), and the number of such members."""
    frequencies = sets.rows.groupBy(*member).agg(count("*").alias("holders"))
    return materialize_counted(frequencies.filter(col("holders") > POPULAR_ABOVE))


def overlap_join(
    left: SetMembership,
    right: SetMembership,
    member: Sequence[str],
    where: Column | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Return all pairs of left and right sets that share at least ``required`` members.

    ``required`` must be one of the left set's columns and at least 1. ``where`` filters pairs on set-level
    columns. The result has the columns of both sets, the overlap count ``shared`` and, if ``weight`` is given, its
    sum ``shared_weight``. ``weight`` is evaluated on the joined row of each shared member.
    """
    frequent, frequent_count = find_frequent_members(right, member)
    if not frequent_count:
        matches = left.rows.join(right.rows, list(member))
        return _count_matches(
            matches, _pair_columns(left, right), where, weight
        ).filter("shared >= required")

    required = col("required")
    left_marked, metrics = materialize_measured(
        _mark_deferred_members(
            left, frequent, required, required - ceil_div(required, _LOOKUP_FACTOR)
        ),
        rows=count("*"),
        pairs=zeroifnull(F.sum(when(~col("is_deferred"), col("holders")))),
        least_required=F.min("required"),
    )
    defer_right = metrics["pairs"] > PAIRS_PER_ROW * metrics["rows"]
    if defer_right:
        min_required = lit(metrics["least_required"])
        right_marked = _mark_deferred_members(
            right, frequent, min_required, min_required - 1
        )
        right = SetMembership(materialize(right_marked.drop("holders")), right.columns)
    left_sets = SetMembership(left_marked.drop("holders"), left.columns)
    return deferred_overlap_join(
        left_sets, right, member, where, weight, metrics["pairs"], defer_right
    )


def _mark_deferred_members(
    sets: SetMembership, frequent: DataFrame, required: Column, limit: Column
) -> DataFrame:
    """Add each member's frequency (``holders``), its ``is_deferred`` flag and its set's ``deferred_count``.

    A set defers all its frequent members if there are fewer than ``required``. Otherwise it defers up to ``limit``
    in a global order: by descending frequency level, then by the member's hash bucket.
    The window processes one row per level and bucket, regardless of set size.
    """
    member = frequent.drop("holders").columns
    rank = floor(log2("holders")) * _BUCKETS_PER_LEVEL + pmod(
        xxhash64(*member), lit(_BUCKETS_PER_LEVEL)
    )
    ranked = sets.rows.join(frequent.withColumn("_rank", rank), member, "left")
    set_window = Window.partitionBy(*sets.columns)
    cutoffs = (
        ranked.filter("_rank IS NOT NULL")
        .groupBy(*sets.columns, "_rank")
        .agg(count("*").alias("_members"))
        .withColumn(
            "deferred_count", F.sum("_members").over(set_window.orderBy(desc("_rank")))
        )
        .withColumn("_all_fit", F.sum("_members").over(set_window) < required)
        .filter(col("_all_fit") | (col("deferred_count") <= limit))
        .groupBy(*sets.columns)
        .agg(
            F.min("_rank").alias("_lowest_rank"),
            F.max("deferred_count").alias("deferred_count"),
        )
    )
    return lookup_join(ranked, cutoffs, sets.columns, "left").select(
        *sets.rows.columns,
        "holders",
        coalesce(col("_rank") >= col("_lowest_rank"), lit(False)).alias("is_deferred"),
        coalesce("deferred_count", lit(0)).alias("deferred_count"),
    )


def deferred_overlap_join(
    left: SetMembership,
    right: SetMembership,
    member: Sequence[str],
    where: Column | None = None,
    weight: Column | None = None,
    pair_bound: float | None = None,
    defer_right: bool = False,
) -> DataFrame:
    """Like ``overlap_join``, but limited to pairs that share at least one member the caller has not deferred.

    The left rows must have ``is_deferred`` and their set's ``deferred_count``. If ``defer_right`` is set, so must the
    right rows, and both sides must use the same deferral order. See ``tiled_join`` for ``pair_bound``.
    """
    pair_cols = _pair_columns(left, right)
    deferral_cols = ["is_deferred", "deferred_count"]
    left_prefix = left.rows.filter("NOT is_deferred")
    if defer_right:
        right_prefix = right.rows.filter("NOT is_deferred").withColumnRenamed(
            "deferred_count", "_also_deferred"
        )
        matches = tiled_join(
            left_prefix, right_prefix.drop("is_deferred"), member, pair_bound
        )
        matches = matches.withColumn(
            "deferred_count", greatest("deferred_count", "_also_deferred")
        )
    else:
        matches = tiled_join(left_prefix, right.rows, member, pair_bound)
    pairs = _count_matches(
        matches, [*pair_cols, "deferred_count"], where, weight
    ).filter("shared + deferred_count >= required")

    def add_deferred_matches(
        candidates: DataFrame, probe_side: SetMembership, lookup_side: SetMembership
    ) -> DataFrame:
        """Add the deferred members of ``probe_side`` that occur in ``lookup_side`` to each pair's totals."""
        deferred = probe_side.rows.filter("is_deferred").drop(*deferral_cols)
        lookup = lookup_side.rows.drop(*deferral_cols).withColumn("_hit", lit(True))
        joined = candidates.join(deferred, list(probe_side.columns), "left").join(
            lookup, _deduplicate_names(*lookup_side.columns, *member), "left"
        )
        agg_exprs = [(F.max("shared") + count("_hit")).alias("shared")]
        if weight is not None:
            deferred_weight = F.sum(when(col("_hit"), weight).otherwise(0))
            agg_exprs.append(
                (F.max("shared_weight") + deferred_weight).alias("shared_weight")
            )
        return joined.groupBy(*pair_cols).agg(*agg_exprs)

    pairs = add_deferred_matches(pairs, left, right)
    if defer_right:
        pairs = add_deferred_matches(
            pairs, right, SetMembership(left_prefix, left.columns)
        )
    return pairs.filter("shared >= required")


def _count_matches(
    matches: DataFrame,
    pair_cols: Sequence[str],
    where: Column | None,
    weight: Column | None,
) -> DataFrame:
    agg_exprs = [count("*").alias("shared")]
    if weight is not None:
        agg_exprs.append(F.sum(weight).alias("shared_weight"))
    return (
        (matches if where is None else matches.filter(where))
        .groupBy(*pair_cols)
        .agg(*agg_exprs)
    )


def _pair_columns(left: SetMembership, right: SetMembership) -> list[str]:
    return _deduplicate_names(*left.columns, *right.columns)


def _deduplicate_names(*names: str) -> list[str]:
    return list(dict.fromkeys(names))
