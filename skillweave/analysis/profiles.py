"""Skill profiles of people and vacancies, keyed by normalized ``tenant_id`` and ``profile_id``."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from skillweave import model
from skillweave.analysis.implications import implied_skills
from skillweave.analysis.mentions import term_lookup, join_term_lookup
from skillweave.analysis.tenants import hidden_entities
from skillweave.concurrency import run_concurrently
from skillweave.frames import Tables
from skillweave.functions.text import normalize_text
from skillweave.functions.times import utc_month
from skillweave.operators.joins import lookup_join
from skillweave.operators.numbering import SurrogateKeyMap
from skillweave.operators.overlap import SetMembership, overlap_join
from skillweave.storage.scratch import materialize, materialize_all, release

PROFILE_KEY = ["tenant_id", "profile_id"]

# Each theta sketch retains 2 ** 14 hashes. Counts are exact up to that size, with about 0.8% error above it.
_REACH_SKETCH_BITS = 14


@dataclass(frozen=True)
class ProfileIdEncoding:
    """Surrogate key maps for the ``tenant_id`` and ``skill_id`` values repeated across profile rows."""

    tenants: SurrogateKeyMap
    skills: SurrogateKeyMap

    @classmethod
    def of(cls, tenant_df: DataFrame, *skill_dfs: DataFrame) -> Self:
        """Assign surrogate keys to the tenants in ``tenant_df`` and the skills in ``skill_dfs``."""
        tenant_keys, skill_keys = run_concurrently(
            lambda: SurrogateKeyMap.of(tenant_df.select("tenant_id")),
            lambda: SurrogateKeyMap.of(
                *(rows.select("skill_id") for rows in skill_dfs)
            ),
        )
        return cls(tenant_keys, skill_keys)

    def encode(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Replace both ids with surrogate keys. An ``inner`` join drops rows where either id is unmapped."""
        return self.skills.encode(
            self.tenants.encode(rows, "tenant_id", how), "skill_id", how
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace both surrogate keys with the original ids."""
        return self.tenants.decode(self.skills.decode(rows, "skill_id"), "tenant_id")


def stated_skills(mentions: DataFrame, serving: Tables) -> DataFrame:
    """Return each profile's canonical skills with mention counts, excluding skills hidden by its tenant."""
    encoding, stated, _ = _encode_profiles(
        mentions, *_load_lookup_and_hidden_skills(serving)
    )
    return encoding.decode(stated)


def expanded_skills(mentions: DataFrame, serving: Tables) -> DataFrame:
    """Return each profile's stated and implied skills, with the maximum confidence and minimum hop count.

    Implied skills hidden by the tenant are excluded from the result but still traversed to reach other skills.
    """
    edge_columns = ["from_skill_id", "to_skill_id"]
    (lookup, hidden), implies = run_concurrently(
        lambda: _load_lookup_and_hidden_skills(serving),
        lambda: materialize(
            serving[model.IMPLIES.name].select(
                *edge_columns, "strength", "lifecycle_state"
            )
        ),
    )
    graph_skills = implies.select(explode(array(*edge_columns)).alias("skill_id"))
    encoding, stated, hidden = _encode_profiles(mentions, lookup, hidden, graph_skills)
    implies = reduce(encoding.skills.encode, edge_columns, implies)
    implied = implied_skills(implies).withColumnRenamed("from_skill_id", "skill_id")
    # Add self-edges so that a single pass over the profiles yields both stated and implied skills.
    self_edges = implied.selectExpr(
        "skill_id", "skill_id AS to_skill_id", "1D AS confidence", "0 AS hops"
    ).distinct()
    return encoding.decode(
        stated.join(implied.unionByName(self_edges), "skill_id", "left")
        .fillna({"confidence": 1.0, "hops": 0})
        .groupBy(*PROFILE_KEY, coalesce("to_skill_id", "skill_id").alias("skill_id"))
        .agg(F.max("confidence").alias("confidence"), F.min("hops").alias("hops"))
        .join(hidden, hidden.columns, "left_anti")
        .selectExpr(
            *PROFILE_KEY, "skill_id", "hops = 0 AS is_stated", "confidence", "hops"
        )
    )


def _load_lookup_and_hidden_skills(serving: Tables) -> list[DataFrame]:
    return run_concurrently(
        lambda: term_lookup(serving),
        lambda: materialize(hidden_entities(serving[model.SKILL_VISIBILITY.name])),
    )


def _encode_profiles(
    mentions: DataFrame,
    lookup: DataFrame,
    hidden: DataFrame,
    *extra_skill_dfs: DataFrame,
) -> tuple[ProfileIdEncoding, DataFrame, DataFrame]:
    """Return an id encoding that also covers ``extra_skill_dfs``, plus the encoded stated and hidden skills."""
    mentions = mentions.withColumn("tenant_id", normalize_text("tenant_id"))
    encoding = ProfileIdEncoding.of(mentions, lookup, *extra_skill_dfs)
    terms, hidden = materialize_all(
        encoding.skills.encode(lookup.select("term", "skill_id"), "skill_id"),
        encoding.encode(hidden, "inner"),
    )
    resolved = join_term_lookup(encoding.tenants.encode(mentions, "tenant_id"), terms)
    stated = (
        lookup_join(resolved, hidden, hidden.columns, "left_anti")
        .groupBy(*PROFILE_KEY, "skill_id")
        .agg(
            count_distinct("mention_id").alias("mention_count"),
            F.min("observed_at").alias("first_observed_at"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )
    return encoding, stated, hidden


def score_capabilities(
    expanded: DataFrame, serving: Tables, min_skills: int = 3
) -> DataFrame:
    """Score each profile against the published, visible capabilities it shares at least ``min_skills`` skills with.

    The score is the fraction of the capability's total weight that the profile covers, scaled by confidence.
    """
    published = (
        serving[model.CAPABILITIES.name]
        .filter("lifecycle_state = 'published'")
        .select("capability_id")
    )
    links = serving[model.LINKS.name].filter(
        "skill_id IS NOT NULL AND weight > 0 AND weight <= 1"
    )
    links = lookup_join(links, published, "capability_id", "left_semi")
    expanded, links, hidden = materialize_all(
        expanded.select(*PROFILE_KEY, "skill_id", "confidence"),
        links.selectExpr(
            "capability_id", "skill_id", "int(weight * 100) AS hundredths"
        ),
        hidden_entities(serving[model.CAPABILITY_VISIBILITY.name], "capability_id"),
    )
    encoding, capability_keys = run_concurrently(
        lambda: ProfileIdEncoding.of(expanded, links),
        lambda: SurrogateKeyMap.of(links.select("capability_id")),
    )
    tenant_keys = encoding.tenants
    skill_keys = encoding.skills
    # Only linked skills have a surrogate key. The rest do not contribute to any score.
    linked = skill_keys.encode(
        tenant_keys.encode(expanded, "tenant_id"), "skill_id", "inner"
    )
    profile_skills, capability_skills, hidden = materialize_all(
        linked.withColumn("required", lit(min_skills)),
        skill_keys.encode(capability_keys.encode(links, "capability_id"), "skill_id"),
        capability_keys.encode(
            tenant_keys.encode(hidden, "tenant_id", "inner"), "capability_id", "inner"
        ),
    )
    release(expanded, links)
    matches = overlap_join(
        SetMembership(profile_skills, [*PROFILE_KEY, "required"]),
        SetMembership(capability_skills, ["capability_id"]),
        member=["skill_id"],
        weight=col("hundredths") * col("confidence"),
    )
    totals = capability_skills.groupBy("capability_id").agg(
        count("*"), F.sum("hundredths")
    )
    visible = matches.join(hidden, hidden.columns, "left_anti")
    scores = (
        lookup_join(
            visible,
            totals.toDF("capability_id", "linked_skills", "total_weight"),
            "capability_id",
        )
        .withColumn("score", col("shared_weight") / col("total_weight"))
        .selectExpr(
            *PROFILE_KEY,
            "capability_id",
            "shared AS matched_skills",
            "linked_skills",
            "score",
        )
    )
    return tenant_keys.decode(
        capability_keys.decode(scores, "capability_id"), "tenant_id"
    )


def skill_reach(mentions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Estimate distinct profile and tenant counts for each skill, per UTC month and for ``all`` time.

    Each month is aggregated into two bounded-size theta sketches, which are unioned for the all-time estimates.
    """
    tenant = normalize_text("tenant_id")
    sketch_keys = {
        "profile": xxhash64(tenant, "profile_id"),
        "tenant": xxhash64(tenant),
    }
    monthly = (
        join_term_lookup(mentions, lookup)
        .groupBy("skill_id", utc_month("received_at").alias("month"))
        .agg(
            *(
                theta_sketch_agg(key, _REACH_SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            )
        )
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, _REACH_SKETCH_BITS)).alias(
            f"{name}_estimate"
        )
        for name in sketch_keys
    )
    periods = monthly.withColumn("period", explode(array("month", lit("all"))))
    return periods.groupBy("skill_id", "period").agg(*estimates)
