"""Detect likely duplicate skills with different ids, which an id-based merge would miss."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, length, lit, struct

from skillweave.analysis.vocabulary import normalize_synonyms
from skillweave.frames import with_computed
from skillweave.functions.text import normalize_text, tokens, word_shingles
from skillweave.operators.components import connected_components
from skillweave.operators.edit_distance import edit_distance_self_join
from skillweave.operators.joins import lookup_join, tiled_join
from skillweave.operators.partitioning import spread_out
from skillweave.operators.set_similarity import find_similar_sets
from skillweave.plans.catalogue import between_known_skills
from skillweave.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

PAIR = ["skill_a_id", "skill_b_id"]


def redirect_pairs(redirects: DataFrame) -> DataFrame:
    """Return distinct skill pairs linked by a redirect in either direction, with ``skill_a_id < skill_b_id``."""
    endpoints = ["from_skill_id", "to_skill_id"]
    pairs = redirects.filter("from_skill_id != to_skill_id").select(
        least(*endpoints), greatest(*endpoints)
    )
    return pairs.toDF(*PAIR).distinct()


def near_duplicate_names(
    skills: DataFrame, redirects: DataFrame, max_edits: int = 2, min_length: int = 8
) -> DataFrame:
    """Return all skill pairs whose normalized names are within edit distance ``max_edits``.

    Names shorter than ``min_length`` are excluded.
    """
    skill_names = materialize(
        skills.filter("skill_id IS NOT NULL")
        .select(
            struct("skill_id", "name").alias("skill"),
            normalize_text("name").alias("text"),
        )
        .filter(length("text") >= min_length)
    )
    name_counts, metrics = materialize_measured(
        skill_names.groupBy("text").count(), most_skills=F.max("count")
    )
    fuzzy_matches = edit_distance_self_join(name_counts.select("text"), max_edits)
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "text", "text AS other", "0 AS edit_distance"
    )
    pairs, max_pair_count = materialize_counted(
        fuzzy_matches.unionByName(exact_matches)
    )
    for text_column, skill_column in (("text", "one"), ("other", "another")):
        max_pair_count *= metrics["most_skills"] or 0
        pairs = tiled_join(
            pairs,
            skill_names.toDF(skill_column, text_column),
            [text_column],
            max_pair_count,
        )
    return (
        pairs.filter("edit_distance > 0 OR one < another")
        .selectExpr(
            "least(one, another) AS a", "greatest(one, another) AS b", "edit_distance"
        )
        .select("a.skill_id", "b.skill_id", "a.name", "b.name", "edit_distance")
        .toDF(*PAIR, "name_a", "name_b", "edit_distance")
        .join(
            redirect_pairs(redirects).withColumn("has_redirect", lit(True)),
            PAIR,
            "left",
        )
        .fillna(False, "has_redirect")
    )


def similar_descriptions(
    df: DataFrame,
    id_column: str,
    threshold: Fraction = Fraction(7, 10),
    shingle_size: int = 3,
) -> DataFrame:
    """Return all pairs whose descriptions have similar sets of word shingles, with ``id_a < id_b``.

    ``similarity`` is the Jaccard similarity of the full descriptions. Unlike a sketch-based join, the exact join is
    not slowed down by boilerplate shared across many otherwise different descriptions.
    """
    tokenized = with_computed(spread_out(df), "words", tokens("description"))
    shingles = tokenized.select(
        id_column, explode(word_shingles(col("words"), shingle_size))
    ).toDF("set_id", "member")
    pairs = find_similar_sets(materialize(shingles), threshold)
    return pairs.selectExpr(
        "set_a AS id_a", "set_b AS id_b", "shared / combined AS similarity"
    )


def synonym_edges(known_skill_ids: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Build (``src``, ``dst``) edges between skills that share a term marked as preferred for at least one of them.

    Skills are linked to a single hub skill for which the term is preferred, rather than pairwise, so the edge count
    is linear in the number of skills sharing the term.
    """
    terms = materialize(
        normalize_synonyms(synonyms).join(known_skill_ids, "skill_id", "left_semi")
    )
    hubs = (
        terms.filter("is_preferred").groupBy("term").agg(F.min("skill_id").alias("dst"))
    )
    return (
        lookup_join(terms, hubs, "term")
        .selectExpr("skill_id AS src", "dst")
        .filter("src != dst")
    )


def identity_clusters(
    known_skill_ids: DataFrame, synonyms: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Assign each skill to its connected component in the graph of redirects and preferred synonyms."""
    skills = known_skill_ids.filter("skill_id != ''")
    redirect_edges = between_known_skills(
        redirects.select("from_skill_id", "to_skill_id"), skills
    )
    clusters = connected_components(
        synonym_edges(skills, synonyms).union(redirect_edges)
    )
    return skills.join(clusters, col("skill_id") == col("node"), "left").selectExpr(
        "skill_id",
        "coalesce(component_id, skill_id) AS cluster_id",
        "coalesce(component_size, 1) AS cluster_size",
    )
