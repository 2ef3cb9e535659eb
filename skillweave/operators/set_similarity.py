"""Set similarity joins on a Jaccard threshold, either exact or approximated with MinHash sketches.

Identical sets are deduplicated before comparison and expanded again at the end. Thresholds are fractions and
are evaluated in integer arithmetic. Every result has one row per pair, with ``set_a`` < ``set_b``, the
intersection size (``shared``) and the union size (``combined``).
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from skillweave.concurrency import run_concurrently
from skillweave.frames import union_all
from skillweave.functions.numbers import ceil_div
from skillweave.operators.joins import lookup_join, tiled_join
from skillweave.operators.overlap import SetMembership, overlap_join
from skillweave.operators.ranking import first_per_key, top_per_key
from skillweave.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Bottom-k sketch size: each sketch keeps this many of a set's members, those with the smallest hashes.
SKETCH_SIZE = 64
# Maximum false negative probability of the sketches for a pair exactly at the similarity threshold.
MISS_RATE = 0.04


def set_fingerprint(member: Column | str) -> Column:
    """Return an aggregate that computes an order-independent 128-bit hash of a set without collecting its members."""
    return struct(
        *(bit_xor(xxhash64(lit(seed), member)).alias(seed) for seed in ("low", "high"))
    )


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` must have one row per ``set_id`` and ``member``, and be cheap to rescan. A null member counts
    toward the size of its set but never toward an intersection.
    """
    duplicate_groups, canonical_members = _deduplicate_sets(members)
    pair_dfs = run_concurrently(
        lambda: _find_single_overlap_pairs(canonical_members, threshold),
        lambda: _find_multi_overlap_pairs(canonical_members, threshold),
    )
    return duplicate_groups.expand(union_all(pair_dfs), threshold)


def find_similar_sets_by_sketch(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Approximate ``find_similar_sets``, generating candidates from at most ``SKETCH_SIZE`` rows per set.

    Every returned pair is verified on the full sets. Identical sets, and sets that fit in a sketch, are never missed.
    """
    duplicate_groups, canonical_members = _deduplicate_sets(members)

    def find_verified_multi_overlap_pairs() -> DataFrame:
        sketches = top_per_key(
            canonical_members, ["set_id"], ["xxhash64(member)", "member"], SKETCH_SIZE
        )
        candidates = _find_multi_overlap_pairs(
            materialize(sketches), threshold, _sketch_overlap_threshold(threshold)
        )
        return (
            tiled_join(
                materialize(candidates),
                _alias_join_side(canonical_members, "a"),
                ["set_a", "size_a"],
            )
            .join(
                _alias_join_side(canonical_members, "b"),
                ["set_b", "member"],
                "left_semi",
            )
            .groupBy("set_a", "size_a", "set_b", "size_b")
            .agg(count("*").alias("shared"))
        )

    pair_dfs = run_concurrently(
        lambda: _find_single_overlap_pairs(canonical_members, threshold),
        find_verified_multi_overlap_pairs,
    )
    return duplicate_groups.expand(union_all(pair_dfs), threshold)


def similarity_edges(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as the pairs from ``find_similar_sets``.

    Cliques of identical sets, or of small sets that share one member, are reduced to star graphs.
    """
    duplicate_groups, canonical_members = _deduplicate_sets(members)
    max_size_sum = _max_single_overlap_size(threshold)
    small_sets = canonical_members.filter(col("size") < max_size_sum)
    smallest_per_member = first_per_key(small_sets, ["member"], ["size", "set_id"])
    star_pairs = lookup_join(
        _alias_join_side(small_sets, "a"),
        _alias_join_side(smallest_per_member, "b"),
        "member",
    ).filter(f"size_a + size_b <= {max_size_sum}")
    multi_overlap_pairs = _find_multi_overlap_pairs(
        canonical_members, threshold
    ).filter(_is_similar(threshold))
    inter_group_edges = materialize(
        union_all(
            pairs.selectExpr("set_a AS src", "set_b AS dst")
            for pairs in (star_pairs, multi_overlap_pairs)
        ).filter("src != dst")
    )
    # Duplicate sets containing a null may fall below the threshold, and are then connected only through a third set.
    connected_ids = inter_group_edges.select(
        explode(array("src", "dst")).alias("original")
    ).union(
        duplicate_groups.self_pairs().filter(_is_similar(threshold)).select("set_a")
    )
    intra_group_edges = lookup_join(
        duplicate_groups.rows.filter("set_id != original"),
        connected_ids.distinct(),
        "original",
        "left_semi",
    )
    return inter_group_edges.union(intra_group_edges.select("set_id", "original"))


@dataclass(frozen=True)
class _Copies:
    """Mapping from each set to its canonical id (``original``), the smallest id among identical sets."""

    rows: DataFrame
    largest_group: int

    @classmethod
    def find(cls, sets: DataFrame) -> "_Copies":
        """Group sets by ``fingerprint``. Each set also needs a ``size`` and a non-null member count, ``sharable``."""
        sets = materialize(sets)
        groups = sets.groupBy("fingerprint").agg(
            F.min("set_id").alias("original"), count("*").alias("copies")
        )
        canonical_mapping, metrics = materialize_measured(
            lookup_join(sets, groups, "fingerprint").drop("fingerprint"),
            largest_group=F.max("copies"),
        )
        return cls(canonical_mapping, metrics["largest_group"] or 0)

    def self_pairs(self) -> DataFrame:
        """Pair each canonical set that has duplicates with itself, to represent the pairs within its group."""
        return self.rows.filter("set_id = original AND copies > 1").selectExpr(
            "set_id AS set_a",
            "size AS size_a",
            "set_id AS set_b",
            "size AS size_b",
            "sharable AS shared",
        )

    def expand(self, pairs: DataFrame, threshold: Fraction) -> DataFrame:
        """Filter canonical pairs by the threshold and expand them to the pairs of all their duplicates."""
        pairs, pair_bound = materialize_counted(
            pairs.unionByName(self.self_pairs()).filter(_is_similar(threshold))
        )
        for side in "ab":
            pair_bound *= self.largest_group
            duplicates = self.rows.selectExpr(
                f"original AS set_{side}", f"set_id AS copy_{side}"
            )
            pairs = tiled_join(pairs, duplicates, [f"set_{side}"], pair_bound)
        return pairs.filter("set_a != set_b OR copy_a < copy_b").selectExpr(
            "least(copy_a, copy_b) AS set_a",
            "greatest(copy_a, copy_b) AS set_b",
            "shared",
            "size_a + size_b - shared AS combined",
        )


def _deduplicate_sets(members: DataFrame) -> tuple[_Copies, DataFrame]:
    """Return the groups of identical sets, and the non-null members of each canonical set with its ``size``."""
    duplicate_groups = _Copies.find(
        members.groupBy("set_id").agg(
            count("*").alias("size"),
            count("member").alias("sharable"),
            set_fingerprint("member").alias("fingerprint"),
        )
    )
    canonical_sets = duplicate_groups.rows.filter("set_id = original").select(
        "set_id", "size"
    )
    return duplicate_groups, materialize(
        members.filter("member IS NOT NULL").join(canonical_sets, "set_id")
    )


def _alias_join_side(members: DataFrame, side: str) -> DataFrame:
    return members.selectExpr(f"set_id AS set_{side}", f"size AS size_{side}", "member")


def _is_ordered_pair() -> Column:
    return expr("size_a < size_b OR size_a = size_b AND set_a < set_b")


def _is_similar(threshold: Fraction) -> Column:
    return expr(
        f"shared * {threshold.denominator}L >= (size_a + size_b - shared) * {threshold.numerator}"
    )


def _max_single_overlap_size(threshold: Fraction) -> int:
    """Return the largest sum of two set sizes for which one shared member meets the threshold."""
    return int(1 + 1 / threshold)


def _find_single_overlap_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs with exactly one shared member. Size is in the join key, so every match meets the threshold."""
    max_size_sum = _max_single_overlap_size(threshold)
    smaller_sets = _alias_join_side(
        members.filter(col("size") * 2 <= max_size_sum), "a"
    ).withColumn("size_b", explode(sequence("size_a", max_size_sum - col("size_a"))))
    larger_sets = _alias_join_side(members.filter(col("size") < max_size_sum), "b")
    return (
        tiled_join(smaller_sets, larger_sets, ["member", "size_b"])
        .filter(_is_ordered_pair())
        .groupBy("set_a", "size_a", "set_b", "size_b")
        .agg(count("*").alias("shared"))
        .filter("shared = 1")
    )


def _find_multi_overlap_pairs(
    members: DataFrame, threshold: Fraction, sufficient_overlap: int | None = None
) -> DataFrame:
    """Find candidate pairs that share at least two members and meet the minimum overlap for the smaller set's size.

    For sketches, ``sufficient_overlap`` is the overlap that is accepted regardless of set size.
    """
    min_overlap_ratio = 2 * threshold / (1 + threshold)
    min_overlap = ceil_div(
        col("size_a") * min_overlap_ratio.numerator, min_overlap_ratio.denominator
    )
    if sufficient_overlap is not None:
        min_overlap = least(min_overlap, lit(sufficient_overlap))
    members = members.filter("size > 1")
    smaller_sets = _alias_join_side(members, "a").withColumn(
        "required", greatest(min_overlap, lit(2))
    )
    size_filter = (
        col("size_a") * threshold.denominator >= col("size_b") * threshold.numerator
    )
    pairs = overlap_join(
        SetMembership(smaller_sets, ["set_a", "size_a", "required"]),
        SetMembership(_alias_join_side(members, "b"), ["set_b", "size_b"]),
        member=["member"],
        where=_is_ordered_pair() & size_filter,
    )
    return pairs.drop("required")


def _sketch_overlap_threshold(threshold: Fraction) -> int:
    """Return the largest sketch overlap that a similar pair reaches with probability at least ``1 - MISS_RATE``.

    Each of the smallest hashes in the union of two sets is shared with probability equal to their similarity.
    """
    binomial_pmf = (
        comb(SKETCH_SIZE, overlap)
        * threshold**overlap
        * (1 - threshold) ** (SKETCH_SIZE - overlap)
        for overlap in range(SKETCH_SIZE + 1)
    )
    return sum(
        cumulative_probability <= MISS_RATE
        for cumulative_probability in accumulate(binomial_pmf)
    )
