"""Propose new capabilities using community detection on a skill graph.

Edges come from co-occurrence in profiles and from implications, and their weights are boosted by description
similarity. Each community in the graph is a candidate capability.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    trim,
)

from skillweave import model
from skillweave.analysis.implications import live_edges
from skillweave.analysis.profiles import PROFILE_KEY, ProfileIdEncoding
from skillweave.frames import Tables
from skillweave.functions.numbers import rounded_ratio, to_millionths
from skillweave.functions.text import word_jaccard, extract_words
from skillweave.learning.co_usage import skill_neighbours
from skillweave.operators.communities import propagate_labels
from skillweave.operators.joins import lookup_join
from skillweave.operators.ranking import first_per_key
from skillweave.plans.catalogue import filter_served
from skillweave.storage.scratch import materialize, materialize_all, materialize_step

ID_PREFIX = "discovered-"

# Base weight of an implication edge, on the same scale as co-occurrence cosine similarity.
_IMPLICATION_EDGE_WEIGHT = 0.2
# Edge weights are multiplied by 1 + this value * the Jaccard similarity of the two descriptions.
_DESCRIPTION_BOOST = 2.0


def discover_capabilities(
    serving: Tables, stated: DataFrame, min_skills: int = 3, max_overlap: float = 0.5
) -> DataFrame:
    """Return one row per proposed draft capability and member skill.

    A proposal is named after its core skill, the member with the highest weighted degree within the community. A
    member's ``weight`` is its weighted degree relative to the core's. Communities whose Jaccard similarity to an
    existing capability is at least ``max_overlap`` are dropped as duplicates; the rest report their closest match.
    """
    words = array_distinct(extract_words("description")).alias("words")
    skills, stated, implications, links_df = materialize_all(
        filter_served(serving[model.SKILLS.name]).select("skill_id", "name", words),
        stated.select(*PROFILE_KEY, "skill_id"),
        live_edges(serving[model.IMPLIES.name]),
        serving[model.LINKS.name].select(*model.LINKS.key).dropna(),
    )
    id_encoding = ProfileIdEncoding.of(stated, stated, skills)
    edges_df = materialize_step(
        _build_weighted_edges, skills, stated, implications, id_encoding
    )
    members = materialize(id_encoding.skills.decode(_members(edges_df), "skill_id"))
    communities_df = (
        members.groupBy("label")
        .agg(
            count("*").alias("member_count"),
            F.max(struct("strength", "skill_id")).alias("core"),
        )
        .filter(col("member_count") >= min_skills)
    )
    proposals_df = (
        communities_df.join(
            _closest_capabilities(members, communities_df, links_df), "label", "left"
        )
        .fillna(0.0, "closest_similarity")
        .filter(col("closest_similarity") < max_overlap)
        .join(
            skills.select("skill_id", "name"), col("core.skill_id") == col("skill_id")
        )
        .drop("skill_id")
    )
    weight = rounded_ratio(col("strength"), col("core.strength"), places=2)
    return lookup_join(members, proposals_df, "label").select(
        concat(lit(ID_PREFIX), "core.skill_id").alias("capability_id"),
        concat(
            trim(coalesce("name", "core.skill_id")), lit(" and related skills")
        ).alias("name"),
        lit("draft").alias("lifecycle_state"),
        "skill_id",
        greatest(weight, lit("0.01").cast(model.WEIGHT)).alias("weight"),
        "member_count",
        "closest_capability_id",
        "closest_similarity",
    )


def _build_weighted_edges(
    skills: DataFrame,
    stated: DataFrame,
    implications: DataFrame,
    numbering: ProfileIdEncoding,
) -> DataFrame:
    """Build weighted edges, in both directions, between the integer-encoded ids of served skills."""
    encode = numbering.skills.encode
    skills, stated = materialize_all(
        encode(skills.select("skill_id", "words"), "skill_id"), numbering.encode(stated)
    )
    cooccurrence_df = skill_neighbours(stated).filter("skill_id < neighbour_id")
    # Down-weight by in-degree: a foundational skill implied by many others is a weak signal for each of them.
    in_degrees_df = implications.groupBy("dst").count()
    damped_weight = col("strength") * _IMPLICATION_EDGE_WEIGHT / sqrt("count")
    implication_edges_df = lookup_join(implications, in_degrees_df, "dst").select(
        "src", "dst", damped_weight.alias("tie")
    )
    pairs_df = (
        cooccurrence_df.selectExpr(
            "skill_id AS src", "neighbour_id AS dst", "similarity AS tie"
        )
        .union(encode(encode(implication_edges_df, "src", "inner"), "dst", "inner"))
        .groupBy(least("src", "dst").alias("a"), greatest("src", "dst").alias("b"))
        .agg(F.sum(to_millionths(col("tie"))).alias("tie"))
        .join(skills.selectExpr("skill_id AS a", "words AS words_a"), "a")
        .join(skills.selectExpr("skill_id AS b", "words AS words_b"), "b")
    )
    weight = ceil(
        col("tie") * (1 + word_jaccard("words_a", "words_b") * _DESCRIPTION_BOOST)
    ).alias("weight")
    symmetric_edges = expr(
        "inline(array(struct(a AS src, b AS dst), struct(b AS src, a AS dst)))"
    )
    return (
        pairs_df.filter("tie > 0")
        .select("a", "b", weight)
        .select(symmetric_edges, "weight")
    )


def _members(edges_df: DataFrame) -> DataFrame:
    """Return each skill's community ``label`` and its ``strength``, the weighted degree within that community."""
    labels_df = propagate_labels(edges_df)
    internal_edges_df = edges_df.join(labels_df.toDF("src", "label"), "src").join(
        labels_df.toDF("dst", "label"), ["dst", "label"]
    )
    return internal_edges_df.groupBy("label", col("src").alias("skill_id")).agg(
        F.sum("weight").alias("strength")
    )


def _closest_capabilities(
    members: DataFrame, communities_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    overlaps_df = (
        members.join(links_df, "skill_id")
        .groupBy("label", "capability_id")
        .agg(count("*").alias("shared"))
    )
    counts_df = lookup_join(
        lookup_join(overlaps_df, communities_df, "label"),
        links_df.groupBy("capability_id").count(),
        "capability_id",
    )
    similarities_df = counts_df.selectExpr(
        "label",
        "capability_id",
        "shared / (member_count + count - shared) AS similarity",
    )
    closest_df = first_per_key(
        similarities_df, ["label"], ["similarity DESC", "capability_id"]
    )
    return closest_df.toDF("label", "closest_capability_id", "closest_similarity")
