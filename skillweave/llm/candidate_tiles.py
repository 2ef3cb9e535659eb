"""Group texts that share an LSH bucket into tiles of bounded size, without materializing candidate pairs as rows.

Near-duplicates share most of their buckets and would be shuffled once per bucket. To avoid this, each text is first
assigned a home group (``home``), which it shares with almost all of its near-duplicates. Texts in the same home group
are compared within that group. Texts in different home groups are compared in the buckets they share, so a bucket
whose texts all belong to one home group can be skipped.

Each home group or bucket is split into blocks, and a tile holds one or two blocks. A group of any size is therefore
distributed across the cluster, and no task processes more than two of its blocks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from skillweave.operators.joins import lookup_join
from skillweave.storage.scratch import materialize

# Sentinel band for tiles that compare texts within a home group.
HOME_BAND = -1

TILE_KEY = ["band", "bucket", "low_block", "high_block"]
TILE_KEY_TYPES = "band int, bucket bigint, low_block bigint, high_block bigint"

# A block holds 3 * sqrt(group size) texts, clamped to these limits, with an approximate cap on its word count.
MIN_BLOCK_TEXTS = 64
MAX_BLOCK_TEXTS = 2_048
MAX_BLOCK_WORDS = 500_000

# Minimum number of a text's buckets that must agree on its home group. Near-duplicates share about a third of theirs.
MIN_VOTES = 3

# Above this size, probing a home group is cheaper than comparing all pairs. Probing assigns blocks in several rounds.
CROWDED_ABOVE = 4_096
_BLOCK_ASSIGNMENT_ROUNDS = 2

_BUCKET = ["band", "bucket"]


@dataclass(frozen=True)
class Candidates:
    """The ``members`` of all shared buckets and their ``homes``. Pairs within an ``is_settled`` group are skipped."""

    members: DataFrame
    homes: DataFrame

    @classmethod
    def among(cls, nodes: DataFrame) -> "Candidates":
        """Build candidates from ``nodes``, which has the columns ``node``, ``n_words`` and ``buckets`` (one per band)."""
        entries = nodes.select("node", posexplode("buckets").alias("band", "bucket"))
        shared_buckets = (
            entries.groupBy(*_BUCKET).agg(count("*").alias("size")).filter("size > 1")
        )
        members = materialize(lookup_join(entries, shared_buckets, _BUCKET))
        homes = materialize(
            _choose_homes(members).join(nodes.select("node", "n_words"), "node")
        )
        return cls(members, homes.withColumn("is_settled", lit(False)))

    def tiles(self) -> DataFrame:
        """Return the tile key, ``block``, ``node`` and ``home`` for each tile member.

        Two nodes in the same unsettled home group are compared in exactly one ``HOME_BAND`` tile. Two nodes in
        different home groups are compared in one tile per shared bucket.
        """
        memberships = (
            self.members.drop("size")
            .join(self.homes, "node")
            .unionByName(self._at_home())
        )
        with_block_counts = lookup_join(
            memberships, _count_blocks(memberships), _BUCKET
        )

        # Pairs within the bucket's dominant home group (``host``) are already covered by that group, so its blocks,
        # which are numbered last, are paired only with the blocks of the remaining nodes.
        is_dominant = col("home").eqNullSafe(col("host"))
        other_blocks = col("guest_blocks")
        dominant_blocks = col("host_blocks")
        salt = xxhash64("node")
        block = when(is_dominant, other_blocks + pmod(salt, dominant_blocks)).otherwise(
            pmod(salt, other_blocks)
        )
        paired_blocks = sequence(
            lit(0), other_blocks + when(is_dominant, 0).otherwise(dominant_blocks) - 1
        )
        return _as_tiles(
            with_block_counts.withColumn("block", block).withColumn(
                "faced", explode(paired_blocks)
            )
        )

    def probes(self) -> DataFrame:
        """Return tiles that compare each node of an oversized home group with a small random sample of the others.

        The schema matches ``tiles``. The resulting edges connect almost all of a group of close duplicates, at a cost
        linear in its size.
        """
        sizes = self.homes.groupBy("home").agg(
            count("*").alias("texts"), F.sum("n_words").alias("words")
        )
        block_count = _num_blocks(
            col("texts"), col("words"), lit(MIN_BLOCK_TEXTS)
        ).alias("blocks")
        oversized_groups = sizes.filter(col("texts") > CROWDED_ABOVE).select(
            "home", block_count
        )
        block_ids = array(
            *(
                pmod(xxhash64("node", lit(round_index)), "blocks")
                * _BLOCK_ASSIGNMENT_ROUNDS
                + round_index
                for round_index in range(_BLOCK_ASSIGNMENT_ROUNDS)
            )
        )
        assignments = lookup_join(self._at_home(), oversized_groups, "home").withColumn(
            "block", explode(block_ids)
        )
        return _as_tiles(assignments.withColumn("faced", col("block")))

    def settled_by(self, components: DataFrame) -> "Candidates":
        """Return a copy in which each large connected component found so far becomes a settled home group."""
        large_components = components.filter(
            col("component_size") > MIN_BLOCK_TEXTS
        ).select("node", "component_id")
        is_settled = col("component_id").isNotNull()
        home = when(is_settled, xxhash64("component_id")).otherwise(col("home"))
        reassigned = self.homes.join(large_components, "node", "left").withColumns(
            {"home": home, "is_settled": is_settled}
        )
        return Candidates(self.members, materialize(reassigned))

    def _at_home(self) -> DataFrame:
        return self.homes.filter("NOT is_settled").withColumns(
            {"band": lit(HOME_BAND), "bucket": col("home")}
        )


def _as_tiles(assignments: DataFrame) -> DataFrame:
    block_pair = [
        "least(block, faced) AS low_block",
        "greatest(block, faced) AS high_block",
    ]
    return assignments.selectExpr(*_BUCKET, *block_pair, "block", "node", "home")


def _num_blocks(text_count: Column, word_count: Column, block_size: Column) -> Column:
    return least(
        text_count,
        ceil(greatest(text_count / block_size, word_count / MAX_BLOCK_WORDS)),
    )


def _choose_homes(members: DataFrame) -> DataFrame:
    """Assign each node a ``home``. Any assignment is correct; this one groups near-duplicates and separates the rest.

    Each bucket votes for the largest bucket that any of its nodes belongs to. A node with too few votes for any home
    group, such as one that shares only boilerplate with other texts, gets a singleton group.
    """
    largest_buckets = members.groupBy("node").agg(
        F.max(struct("size", "bucket")).alias("largest")
    )
    bucket_votes = (
        members.join(largest_buckets, "node")
        .groupBy(*_BUCKET)
        .agg(F.max("largest")["bucket"].alias("home"))
    )
    vote_counts = (
        lookup_join(members, bucket_votes, _BUCKET)
        .repartition("node")
        .groupBy("node", "home")
        .count()
    )
    top_home = F.max(when(col("count") >= MIN_VOTES, struct("count", "home")))["home"]
    return vote_counts.groupBy("node").agg(
        coalesce(top_home, xxhash64("node")).alias("home")
    )


def _count_blocks(memberships: DataFrame) -> DataFrame:
    """Compute block counts for each home group or bucket that has pairs to compare.

    ``host`` is the bucket's dominant (most frequent) home group. ``host_blocks`` is the block count for its nodes, and
    ``guest_blocks`` the count for all other nodes. ``HOME_BAND`` has no ``host``, so it uses only ``guest_blocks``.
    """
    per_home = memberships.groupBy(*_BUCKET, "home").agg(
        count("*").alias("texts"), F.sum("n_words").alias("words")
    )
    dominant = F.max(
        when(col("band") != HOME_BAND, struct("texts", "home", "words"))
    ).alias("hosts")
    totals = per_home.groupBy(*_BUCKET).agg(
        F.sum("texts").alias("texts"), F.sum("words").alias("words"), dominant
    )
    dominant_texts, dominant_words = (
        coalesce(col("hosts")[name], lit(0)) for name in ("texts", "words")
    )
    block_size = least(
        greatest(3 * sqrt("texts"), lit(MIN_BLOCK_TEXTS)), lit(MAX_BLOCK_TEXTS)
    )
    return totals.filter(col("texts") > greatest(dominant_texts, lit(1))).select(
        *_BUCKET,
        col("hosts.home").alias("host"),
        _num_blocks(
            col("texts") - dominant_texts, col("words") - dominant_words, block_size
        ).alias("guest_blocks"),
        _num_blocks(dominant_texts, dominant_words, block_size).alias("host_blocks"),
    )
