"""Recommend skills for a profile based on the nearest neighbours of its existing skills."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    collect_set,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from skillweave.analysis.profiles import PROFILE_KEY, ProfileIdEncoding
from skillweave.concurrency import run_concurrently
from skillweave.functions.numbers import MILLION, to_millionths
from skillweave.learning.co_usage import skill_neighbours
from skillweave.learning.metrics import report
from skillweave.operators.joins import lookup_join, tiled_join
from skillweave.operators.numbering import SurrogateKeyMap
from skillweave.operators.partitioning import estimate_partition_count
from skillweave.operators.ranking import top_per_key, with_free_slot, with_running_total
from skillweave.storage.scratch import (
    materialize,
    materialize_all,
    materialize_counted,
    materialize_step,
    release,
)
from skillweave.storage.store import Store

MODEL = "recommender"

# Target number of votes (neighbour similarities) per task, small enough to aggregate in memory.
VOTES_PER_TASK = 1_000_000

_PROFILE_SKILL_KEY = [*PROFILE_KEY, "skill_id"]
_HIDDEN_SKILL_KEY = ["tenant_id", "skill_id"]
# Sorting on the higher-cardinality id first lets Spark compare most rows by their sort prefix.
_BY_PROFILE = ["profile_id", "tenant_id"]


def recommend(
    profile_skills: DataFrame, hidden_skills: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` new skills per profile with rank and score, excluding those hidden by its tenant.

    A skill's score is the sum of its similarities to the profile's skills. Profiles with too few recommendations are
    backfilled with the most popular skills, which score at most 0.
    """
    profile_skills = materialize(profile_skills.select(*_PROFILE_SKILL_KEY))
    id_encoding = ProfileIdEncoding.of(profile_skills, profile_skills)
    own, hidden = materialize_all(
        id_encoding.encode(profile_skills).withColumn("is_withheld", lit(False)),
        id_encoding.encode(hidden_skills, "inner"),
    )
    release(profile_skills)
    recommendations, _ = _suggested_and_popular(own, hidden, id_encoding.skills, count)
    return id_encoding.decode(recommendations.drop("is_withheld"))


def recommend_with_holdout(
    profile_skills: DataFrame,
    hidden_skills: DataFrame,
    store: Store,
    count: int = 10,
    min_skills: int = 4,
) -> DataFrame:
    """Like ``recommend``, but hold out the latest skill of every profile with at least ``min_skills`` skills.

    ``is_withheld`` flags recommendations that match the held-out skill. The hit rate is written to the store, along
    with that of a popularity baseline.
    """
    profile_skills = materialize(
        profile_skills.select(*_PROFILE_SKILL_KEY, "first_observed_at")
    )
    id_encoding = ProfileIdEncoding.of(profile_skills, profile_skills)
    flagged, hidden = materialize_all(
        _flag_latest_skill(id_encoding.encode(profile_skills), min_skills),
        id_encoding.encode(hidden_skills, "inner"),
    )
    release(profile_skills)
    # Rows with a null id do not identify a profile, so they are never held out.
    own = flagged.selectExpr(
        *_PROFILE_SKILL_KEY,
        "is_latest AND tenant_id IS NOT NULL AND profile_id IS NOT NULL AS is_withheld",
    )
    recommendations, popular = _suggested_and_popular(
        own, hidden, id_encoding.skills, count
    )
    hits = {
        "hit_rate": recommendations.agg(count_if("is_withheld")).scalar(),
        "baseline_hit_rate": lit(_count_popularity_hits(own, popular, count)),
    }
    rates = {
        name: try_divide(hit_count, "profiles") for name, hit_count in hits.items()
    }
    report(
        store,
        MODEL,
        flagged.agg(count_if("is_latest").alias("profiles")).withColumns(rates),
    )
    return id_encoding.decode(recommendations)


def _flag_latest_skill(profile_skills: DataFrame, min_skills: int) -> DataFrame:
    """Set ``is_latest`` on the most recent skill of each profile with at least ``min_skills`` skills."""
    profile_window = Window.partitionBy(*_BY_PROFILE)
    rank = row_number().over(
        profile_window.orderBy(desc_nulls_last("first_observed_at"), "skill_id")
    )
    return profile_skills.select(
        *_PROFILE_SKILL_KEY,
        ((rank == 1) & (F.count("*").over(profile_window) >= min_skills)).alias(
            "is_latest"
        ),
    )


def _suggested_and_popular(
    own: DataFrame, hidden: DataFrame, skill_key_map: SurrogateKeyMap, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return all recommendations and the popular skills used to backfill them.

    ``own`` contains every profile's skills. Rows marked ``is_withheld`` are excluded from training and are only used
    to flag the matching recommendation.
    """
    neighbour_recs, popular = run_concurrently(
        lambda: materialize_step(_recommend_from_neighbours, own, hidden, count),
        lambda: _popular_skills(_training_skills(own), hidden, skill_key_map, count),
    )
    return _backfill_with_popular(neighbour_recs, popular, own, count), popular


def _training_skills(own: DataFrame) -> DataFrame:
    return own.filter("NOT is_withheld").select(*_PROFILE_SKILL_KEY)


def _recommend_from_neighbours(
    own: DataFrame, hidden: DataFrame, count: int
) -> DataFrame:
    """Return neighbour-based recommendations, with ``is_complete`` set for profiles that have ``count`` of them.

    Each skill's neighbours and votes are joined to its profiles as arrays. They are exploded only after the last
    shuffle, in the task that sums and ranks them.
    """
    neighbours = skill_neighbours(_training_skills(own))
    vote = struct(
        "neighbour_id", to_millionths(col("similarity")).cast("int").alias("vote")
    )
    neighbour_lists, hidden_neighbours = materialize_all(
        neighbours.groupBy("skill_id")
        .agg(sort_array(collect_list(vote)).alias("ballot"))
        .selectExpr(
            "skill_id", "ballot.neighbour_id AS neighbours", "ballot.vote AS votes"
        ),
        tiled_join(
            hidden.withColumnRenamed("skill_id", "neighbour_id"),
            neighbours,
            ["neighbour_id"],
        )
        .groupBy(*_HIDDEN_SKILL_KEY)
        .agg(collect_set("neighbour_id").alias("barred")),
    )
    skill_counts = (
        own.groupBy("skill_id").count().join(neighbour_lists, "skill_id", "left")
    )
    (vote_count,) = skill_counts.agg(
        expr("zeroifnull(sum(count * (1 + zeroifnull(array_size(votes)))))")
    ).first()
    # Position 0 holds the profile's own skill, which has no vote.
    exploded_skills = expr(
        "posexplode(concat(array(skill_id), coalesce(neighbours, array()))) AS (place, skill_id)"
    )
    votes = (
        lookup_join(
            lookup_join(own, hidden_neighbours, _HIDDEN_SKILL_KEY, "left"),
            neighbour_lists,
            "skill_id",
            "left",
        )
        .withColumns(
            {
                name: when(~col("is_withheld"), col(name))
                for name in ("neighbours", "votes")
            }
        )
        .repartition(
            estimate_partition_count(own, vote_count, VOTES_PER_TASK), *PROFILE_KEY
        )
        .select(*PROFILE_KEY, "is_withheld", "votes", "barred", exploded_skills)
        .filter("array_contains(barred, skill_id) IS NOT TRUE")
        .selectExpr(
            *_PROFILE_SKILL_KEY,
            "get(votes, place - 1) AS vote",
            "if(place = 0, is_withheld, NULL) AS is_withheld",
        )
    )
    is_complete = F.count("*").over(Window.partitionBy(*_BY_PROFILE)) == count
    return _top_k_skills(votes, F.sum("vote") / MILLION, count).withColumn(
        "is_complete", is_complete
    )


def _backfill_with_popular(
    neighbour_recs: DataFrame, popular: DataFrame, own: DataFrame, count: int
) -> DataFrame:
    """Append popular skills for profiles with fewer than ``count`` neighbour-based recommendations."""
    complete_recs = neighbour_recs.filter("is_complete").drop("is_complete")
    incomplete_profiles = materialize(
        own.join(complete_recs.filter("suggestion_rank = 1"), PROFILE_KEY, "left_anti")
    )
    incomplete_recs = neighbour_recs.filter("NOT is_complete").select(
        *_PROFILE_SKILL_KEY, "score"
    )
    candidates = incomplete_recs.union(
        _popular_candidates(_training_skills(incomplete_profiles), popular, count)
    ).unionByName(incomplete_profiles, allowMissingColumns=True)
    return complete_recs.unionByName(
        materialize(
            _top_k_skills(candidates.repartition(*PROFILE_KEY), F.max("score"), count)
        )
    )


def _top_k_skills(candidates: DataFrame, score: Column, count: int) -> DataFrame:
    """Return each profile's top candidates by the aggregate ``score``, excluding skills it already has.

    Rows with a non-null ``is_withheld`` are the profile's own skills and do not contribute to a score.
    """
    new_skills = (
        candidates.groupBy(*_PROFILE_SKILL_KEY)
        .agg(score.alias("score"), bool_and("is_withheld").alias("is_withheld"))
        .filter("score IS NOT NULL AND is_withheld IS NOT FALSE")
        .fillna(False, "is_withheld")
    )
    top_skills = top_per_key(
        new_skills,
        _BY_PROFILE,
        ["score DESC", "skill_id"],
        count,
        rank="suggestion_rank",
    )
    return top_skills.select(
        *PROFILE_KEY, "suggestion_rank", "skill_id", "score", "is_withheld"
    )


def _count_popularity_hits(own: DataFrame, popular: DataFrame, count: int) -> int:
    """Count the held-out skills that rank in the top ``count`` by popularity, ignoring their profile's other skills."""
    preceding_count = (
        row_number().over(Window.partitionBy(*_BY_PROFILE).orderBy("turn")) - 1
    )
    ranked = lookup_join(own, popular, _HIDDEN_SKILL_KEY).withColumn(
        "rank", col("turn") - preceding_count
    )
    return ranked.filter(col("is_withheld") & (col("rank") <= count)).count()


def _popular_skills(
    profile_skills: DataFrame,
    hidden: DataFrame,
    skill_key_map: SurrogateKeyMap,
    count: int,
) -> DataFrame:
    """Rank each tenant's visible skills by popularity (``turn``), keeping enough to backfill its largest profile."""
    sort_keys = profile_skills.groupBy("skill_id").agg(
        (-F.count("*")).alias("rarity"), col("skill_id").alias("lot")
    )
    # Break ties on a hash of the original id, which is stable across runs, unlike the surrogate key.
    skills, skill_count = materialize_counted(
        skill_key_map.decode(sort_keys, "lot").withColumn(
            "lot", pmod(F.hash("lot"), 2**30)
        )
    )
    ranked = materialize(
        with_running_total(
            skills, "slot", "1", [], ["rarity", "lot"], ["skill_id"], skill_count
        )
    )
    tenant_ranks = (
        profile_skills.groupBy(*PROFILE_KEY)
        .count()
        .groupBy("tenant_id")
        .agg(sequence(lit(1), F.max("count") + count).alias("turns"))
        .select("tenant_id", explode("turns").alias("turn"))
    )
    hidden_slots = hidden.join(ranked, "skill_id").select("tenant_id", "slot")
    (tenant_ranks, rank_count), (hidden_slots, hidden_count) = map(
        materialize_counted, (tenant_ranks, hidden_slots)
    )
    visible = with_free_slot(
        tenant_ranks, hidden_slots, ["tenant_id"], rank_count + hidden_count
    )
    return materialize(
        visible.join(ranked, "slot").selectExpr(
            "tenant_id", "turn", "skill_id", "1 / slot - 1 AS score"
        )
    )


def _popular_candidates(
    profile_skills: DataFrame, popular: DataFrame, count: int
) -> DataFrame:
    """Return enough popular skills per profile that ``count`` remain after its existing skills are excluded."""
    sizes = profile_skills.groupBy(*PROFILE_KEY).count()
    ranks = sizes.select(
        *PROFILE_KEY, explode(sequence(lit(1), col("count") + count)).alias("turn")
    )
    return ranks.join(popular, ["tenant_id", "turn"]).select(
        *_PROFILE_SKILL_KEY, "score"
    )
