"""Exact top-k matching of people to vacancies within a tenant by skill coverage, without a cross join.

A skill is frequent if many people in the tenant have it. People who share an infrequent skill with a vacancy are
found by joining on that skill, which is selective. For people who share only frequent skills,
``find_top_overlap_candidates`` generates just the candidates that could rank in the top k.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)

from skillweave.analysis.profiles import PROFILE_KEY
from skillweave.concurrency import run_concurrently
from skillweave.frames import union_all
from skillweave.functions.text import normalize_text
from skillweave.operators.best_overlap import find_top_overlap_candidates
from skillweave.operators.joins import lookup_join
from skillweave.operators.overlap import (
    SetMembership,
    deferred_overlap_join,
    find_frequent_members,
)
from skillweave.operators.ranking import top_per_key
from skillweave.storage.scratch import materialize, materialize_all

_SKILL_KEY = ["tenant_id", "skill_id"]
_VACANCY_COLUMNS = ["tenant_id", "vacancy_id", "vacancy_skills", "required"]
_PERSON_COLUMNS = ["tenant_id", "person_id", "person_skills"]


def vacancy_profiles(mentions: DataFrame) -> DataFrame:
    """Return profiles with at least one mention whose ``profile_kind`` is ``vacancy``."""
    vacancies = mentions.filter("profile_kind = 'vacancy'")
    return vacancies.select(
        normalize_text("tenant_id").alias("tenant_id"), "profile_id"
    ).distinct()


def match_people(
    stated_skills: DataFrame, vacancies: DataFrame, top_k: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return the ``top_k`` people per vacancy, ranked by shared skill count with ties broken by id.

    To qualify, a person must have at least ``min_shared`` of the vacancy's skills, and at least half of them.
    """
    profile_skills = _with_profile_attributes(stated_skills, vacancies, min_shared)
    person_skills = profile_skills.filter("NOT is_vacancy").selectExpr(
        *_SKILL_KEY, "profile_id AS person_id", "size AS person_skills"
    )
    people = SetMembership(person_skills, _PERSON_COLUMNS)
    frequent_skills, _ = find_frequent_members(people, _SKILL_KEY)
    vacancy_skills = _prepare_vacancy_join_side(
        profile_skills.filter("is_vacancy"), frequent_skills, min_shared
    )
    has_enough_skills = expr("person_skills >= required")

    def match_on_frequent_skills() -> DataFrame:
        eligible = vacancy_skills.filter("is_deferred AND deferred_count >= required")
        if eligible.isEmpty():
            return eligible.selectExpr(
                *_VACANCY_COLUMNS, "vacancy_id AS person_id", "0L AS shared"
            ).limit(0)
        vacancy_sets, person_sets = materialize_all(
            _popular_sets(
                eligible.withColumnRenamed("vacancy_id", "id"), frequent_skills
            ),
            _popular_sets(
                person_skills.selectExpr(
                    *_SKILL_KEY, "person_id AS id", f"{min_shared} AS required"
                ),
                frequent_skills,
            ),
        )
        candidates = find_top_overlap_candidates(
            vacancy_sets, person_sets, ["tenant_id"], top_k
        ).toDF(*_VACANCY_COLUMNS[:2], "person_id", "shared")
        return lookup_join(
            candidates,
            eligible.select(*_VACANCY_COLUMNS).distinct(),
            _VACANCY_COLUMNS[:2],
        )

    candidate_dfs = run_concurrently(
        lambda: deferred_overlap_join(
            SetMembership(vacancy_skills, _VACANCY_COLUMNS),
            people,
            _SKILL_KEY,
            has_enough_skills,
        ).drop("person_skills"),
        match_on_frequent_skills,
    )
    # If both branches find a pair, max() keeps the full count from the deferred overlap join.
    pairs = (
        union_all(candidate_dfs)
        .groupBy(*_VACANCY_COLUMNS, "person_id")
        .agg(F.max("shared").alias("shared_skills"))
    )
    top_matches = top_per_key(
        pairs, ["tenant_id", "vacancy_id"], ["shared_skills DESC", "person_id"], top_k
    )
    return top_matches.selectExpr(
        "tenant_id",
        "vacancy_id",
        "rank AS match_rank",
        "person_id",
        "shared_skills",
        "vacancy_skills",
        "shared_skills / vacancy_skills AS coverage",
    )


def _with_profile_attributes(
    stated_skills: DataFrame, vacancies: DataFrame, min_size: int
) -> DataFrame:
    """Add the profile's ``size`` and ``is_vacancy`` to each skill row, dropping profiles smaller than ``min_size``."""
    profile_skills, vacancies = materialize_all(
        stated_skills.select(*PROFILE_KEY, "skill_id"), vacancies
    )
    sizes = (
        profile_skills.groupBy(*PROFILE_KEY)
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    attributes = sizes.join(
        vacancies.withColumn("is_vacancy", lit(True)), PROFILE_KEY, "left"
    ).fillna(False)
    return materialize(lookup_join(profile_skills, attributes, PROFILE_KEY))


def _prepare_vacancy_join_side(
    vacancy_skills: DataFrame, frequent_skills: DataFrame, min_shared: int
) -> DataFrame:
    """Prepare vacancies as the left side of an overlap join, marking all frequent skills as deferred."""
    skills = vacancy_skills.join(frequent_skills, _SKILL_KEY, "left").selectExpr(
        *_SKILL_KEY,
        "profile_id AS vacancy_id",
        "size AS vacancy_skills",
        f"greatest({min_shared}, (size + 1) DIV 2) AS required",
        "holders IS NOT NULL AS is_deferred",
    )
    deferred_counts = skills.groupBy(*_VACANCY_COLUMNS).agg(
        count_if("is_deferred").alias("deferred_count")
    )
    return materialize(lookup_join(skills, deferred_counts, _VACANCY_COLUMNS))


def _popular_sets(profile_skills: DataFrame, frequent_skills: DataFrame) -> DataFrame:
    """Collect each profile's frequent skills into ``members``, rarest first. Drop sets smaller than ``required``."""
    members = sort_array(collect_list(struct("holders", "skill_id")))["skill_id"].alias(
        "members"
    )
    skill_sets = (
        profile_skills.join(frequent_skills, _SKILL_KEY)
        .groupBy("tenant_id", "id", "required")
        .agg(members)
    )
    return skill_sets.filter("size(members) >= required")
