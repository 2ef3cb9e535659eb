"""Skill similarity based on co-occurrence in profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    sort_array,
    when,
    zeroifnull,
)

from skillweave.analysis.profiles import PROFILE_KEY
from skillweave.operators import joins
from skillweave.operators.joins import lookup_join, tiled_join
from skillweave.operators.partitioning import estimate_partition_count
from skillweave.storage.scratch import materialize, materialize_measured, release

# Target number of pairs per task, small enough to aggregate in memory.
PAIRS_PER_TASK = 2_000_000


def skill_neighbours(
    profile_skills_df: DataFrame, min_similarity: float = 0.1, min_support: int = 2
) -> DataFrame:
    """Return co-occurring skill pairs that meet both thresholds, in both directions, with their cosine ``similarity``.

    ``profile_skills_df`` should have one row per profile and skill and be cheap to rescan. Every pair in every profile
    is counted, and very large profiles are split across tasks. Pairs outnumber input rows, so large inputs should use
    integer-encoded ids, e.g. from a ``ProfileIdEncoding``.
    """
    support_df = profile_skills_df.groupBy("skill_id").agg(count("*").alias("holders"))
    support_df = materialize(support_df.filter(col("holders") >= min_support))
    filtered_df = lookup_join(
        profile_skills_df.select(*PROFILE_KEY, "skill_id").dropna(),
        support_df,
        "skill_id",
        "left_semi",
    )
    skill_count = array_size("skills").cast("bigint")
    is_large = skill_count > joins.TILE_SIDE
    profiles_df, metrics = materialize_measured(
        filtered_df.repartition(*PROFILE_KEY)
        .groupBy(*PROFILE_KEY)
        .agg(sort_array(collect_list("skill_id")).alias("skills")),
        large=count_if(is_large),
        pairs=zeroifnull(F.sum(when(~is_large, skill_count * (skill_count - 1) / 2))),
    )
    pairs_df = _pairs_by_row(profiles_df.filter(~is_large), int(metrics["pairs"]))
    if metrics["large"]:
        pairs_df = pairs_df.union(_pairs_by_tile(profiles_df.filter(is_large)))
    pair_counts_df = (
        pairs_df.filter("skill_id < neighbour_id")
        .groupBy("skill_id", "neighbour_id")
        .agg(count("*").alias("together"))
        .filter(col("together") >= min_support)
    )
    neighbour_support_df = support_df.toDF("neighbour_id", "neighbour_holders")
    similar_pairs_df = (
        lookup_join(
            lookup_join(pair_counts_df, support_df, "skill_id"),
            neighbour_support_df,
            "neighbour_id",
        )
        .withColumn(
            "similarity", expr("together / sqrt(double(holders) * neighbour_holders)")
        )
        .filter(col("similarity") >= min_similarity)
    )
    symmetric_pairs_sql = "stack(2, skill_id, neighbour_id, neighbour_id, skill_id) AS (skill_id, neighbour_id)"
    neighbours_df = materialize(
        similar_pairs_df.selectExpr(symmetric_pairs_sql, "similarity")
    )
    release(profiles_df, support_df)
    return neighbours_df


def _pairs_by_row(profiles_df: DataFrame, pair_count: int) -> DataFrame:
    """Pair each element of a profile's sorted ``skills`` array with every subsequent element."""
    repartitioned_df = profiles_df.select("skills").repartition(
        estimate_partition_count(profiles_df, pair_count, PAIRS_PER_TASK)
    )
    exploded_df = repartitioned_df.selectExpr(
        "skills", "posexplode(skills) AS (place, skill_id)"
    )
    return exploded_df.selectExpr(
        "skill_id",
        "explode(slice(skills, place + 2, array_size(skills))) AS neighbour_id",
    )


def _pairs_by_tile(profiles_df: DataFrame) -> DataFrame:
    """Generate all pairs of each profile's ``skills`` with a tiled self-join, for profiles too large for one task."""
    left_df = profiles_df.select(*PROFILE_KEY, explode("skills").alias("skill_id"))
    right_df = left_df.withColumnRenamed("skill_id", "neighbour_id")
    return tiled_join(left_df, right_df, PROFILE_KEY).select("skill_id", "neighbour_id")
