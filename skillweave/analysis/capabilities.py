"""Identify capabilities to publish, retire or merge, and report size statistics."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    nullifzero,
    percentile_approx,
)

from skillweave.frames import single_row
from skillweave.functions.numbers import rounded_ratio
from skillweave.operators.components import connected_components
from skillweave.operators.joins import lookup_join
from skillweave.operators.ranking import first_per_key
from skillweave.operators.set_similarity import (
    find_similar_sets,
    find_similar_sets_by_sketch,
    similarity_edges,
)
from skillweave.plans.merge import STATE_RANK, link_aggregates
from skillweave.storage.scratch import materialize, materialize_all

# Minimum Jaccard similarity for merge candidates, applied after rounding to SIMILARITY_PLACES decimal places.
MERGE_THRESHOLD = 0.3
SIMILARITY_PLACES = 3


def publish_candidates(capabilities: DataFrame, links: DataFrame) -> DataFrame:
    """Return draft capabilities that have links, with skill counts and weight statistics, by descending skill count."""
    scaled_weight_sum = F.sum((col("weight") * 100).cast("bigint"))
    link_stats = links.groupBy("capability_id").agg(
        count("skill_id").alias("skill_count"),
        rounded_ratio(
            scaled_weight_sum, nullifzero(count("weight")) * 100, places=2
        ).alias("avg_weight"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
    )
    drafts = _select_capability_columns(capabilities).filter(
        "lifecycle_state = 'draft'"
    )
    return drafts.join(link_stats, "capability_id").orderBy(
        desc("skill_count"), "capability_id"
    )


def depublish_candidates(
    capabilities: DataFrame, links: DataFrame, provenance: DataFrame
) -> DataFrame:
    """Return capabilities with no links, with one row per provenance record to show their sources."""
    unlinked, provenance = materialize_all(
        _select_capability_columns(capabilities).join(
            links.select("capability_id").distinct(), "capability_id", "left_anti"
        ),
        provenance.select("capability_id", "source", "source_id"),
    )
    # Avoid an outer join, which could not split the skewed partition of a capability with many provenance rows.
    with_source = lookup_join(provenance, unlinked, "capability_id")
    without_source = unlinked.join(
        provenance.select("capability_id").distinct(), "capability_id", "left_anti"
    )
    sort_order = map(
        asc_nulls_last,
        ["lifecycle_state", "name", "capability_id", "source", "source_id"],
    )
    return (
        without_source.unionByName(with_source, allowMissingColumns=True)
        .orderBy(*sort_order)
        .drop("source_id")
    )


def dedup_candidates(
    capabilities: DataFrame, links: DataFrame, threshold: float = MERGE_THRESHOLD
) -> DataFrame:
    """Return all capability pairs with similar skill sets, by descending similarity. Link weights are ignored."""
    capabilities, members = _skill_sets(capabilities, links)
    with_counts = capabilities.join(_count_skills(members), "capability_id")
    pairs = _with_jaccard_similarity(
        find_similar_sets(members, _unrounded_threshold(threshold))
    )
    columns = []
    for side in "ab":
        attributes = with_counts.selectExpr(
            f"capability_id AS cap_{side}_id",
            f"name AS cap_{side}_name",
            f"skill_count AS cap_{side}_skills",
            f"lifecycle_state AS cap_{side}_state",
        )
        pairs = lookup_join(pairs, attributes, f"cap_{side}_id")
        columns += attributes.columns
    return pairs.select(*columns, "shared_skills", "jaccard_similarity").orderBy(
        desc("jaccard_similarity"), desc("shared_skills"), "cap_a_id", "cap_b_id"
    )


def find_approximate_duplicates(
    capabilities: DataFrame, links: DataFrame, threshold: float = MERGE_THRESHOLD
) -> DataFrame:
    """Approximate ``dedup_candidates`` using skill set sketches. May miss a few pairs, but has no false positives."""
    _, members = _skill_sets(capabilities, links)
    return _with_jaccard_similarity(
        find_similar_sets_by_sketch(members, _unrounded_threshold(threshold))
    )


def duplicate_clusters(
    capabilities: DataFrame, links: DataFrame, threshold: float = MERGE_THRESHOLD
) -> DataFrame:
    """Cluster merge candidates into connected components and select a ``survivor_id`` for each cluster.

    The survivor is the capability with the most public lifecycle state, then the highest skill count.
    """
    capabilities, members = _skill_sets(capabilities, links)
    clusters = connected_components(
        similarity_edges(members, _unrounded_threshold(threshold))
    )
    clustered = materialize(
        clusters.toDF("capability_id", "cluster_id", "cluster_size")
        .join(_count_skills(members), "capability_id")
        .join(capabilities, "capability_id")
    )
    survivors = first_per_key(
        clustered, ["cluster_id"], [STATE_RANK, "skill_count DESC", "capability_id"]
    )
    survivors = survivors.selectExpr("cluster_id", "capability_id AS survivor_id")
    return lookup_join(clustered, survivors, "cluster_id").select(
        "capability_id", "cluster_id", "cluster_size", "skill_count", "survivor_id"
    )


def merge_links_into_survivors(links: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the links that each ``duplicate_clusters`` survivor would have after merging its cluster.

    ``holder_count`` is the number of capabilities in the cluster that have the skill. ``is_new`` is true if the
    survivor does not already have it.
    """
    return (
        lookup_join(links.filter("skill_id IS NOT NULL"), clusters, "capability_id")
        .groupBy("survivor_id", "skill_id")
        .agg(
            *link_aggregates(),
            count("*").alias("holder_count"),
            expr("bool_and(capability_id != survivor_id)").alias("is_new"),
        )
        .withColumnRenamed("survivor_id", "capability_id")
    )


def group_report(capabilities: DataFrame, links: DataFrame) -> DataFrame:
    """Count capabilities, links and skills by group and lifecycle state, with group subtotals and a grand total."""
    capabilities, links = materialize_all(
        _capabilities_with_id(capabilities), _select_skill_links(links)
    )
    sizes = _with_skill_counts(capabilities, links).select(
        "group_name", "lifecycle_state", "size"
    )
    skills = links.join(capabilities, "capability_id").select(
        "group_name", "lifecycle_state", "skill_id"
    )
    grouping_sets = expr(
        """array(
            struct('state' AS report_level, group_name, lifecycle_state),
            struct('group' AS report_level, group_name, NULL AS lifecycle_state),
            struct('total' AS report_level, NULL AS group_name, NULL AS lifecycle_state))"""
    )
    # Unlike a rollup, the report includes a grand total row even for empty input.
    total_placeholder = single_row(links.sparkSession).select(
        lit("total").alias("report_level")
    )
    return (
        sizes.unionByName(skills, allowMissingColumns=True)
        .select(inline(grouping_sets), "size", "skill_id")
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("report_level", "group_name", "lifecycle_state")
        .agg(
            count("size").alias("capability_count"),
            count_if(col("size") == 0).alias("empty_count"),
            coalesce(F.sum("size"), lit(0)).alias("link_count"),
            count_distinct("skill_id").alias("skill_count"),
        )
    )


def size_quantiles(capabilities: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of skill counts per lifecycle state."""
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99])
    return (
        _with_skill_counts(
            _capabilities_with_id(capabilities), _select_skill_links(links)
        )
        .groupBy("lifecycle_state")
        .agg(
            count("*").alias("capability_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
            F.max("size").alias("max_size"),
        )
    )


def _select_capability_columns(capabilities: DataFrame) -> DataFrame:
    return capabilities.select("capability_id", "name", "group_name", "lifecycle_state")


def _capabilities_with_id(capabilities: DataFrame) -> DataFrame:
    return _select_capability_columns(capabilities).filter("capability_id IS NOT NULL")


def _select_skill_links(links: DataFrame) -> DataFrame:
    return links.select("capability_id", "skill_id").filter("skill_id IS NOT NULL")


def _with_skill_counts(capabilities: DataFrame, links: DataFrame) -> DataFrame:
    sizes = links.groupBy("capability_id").agg(count("*").alias("size"))
    return capabilities.join(sizes, "capability_id", "left").fillna(0, "size")


def _skill_sets(
    capabilities: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return capabilities with a non-null id, and their links as (``set_id``, ``member``) rows."""
    capabilities = materialize(_capabilities_with_id(capabilities))
    members = lookup_join(
        links.select("capability_id", "skill_id"),
        capabilities,
        "capability_id",
        "left_semi",
    )
    return capabilities, materialize(members.toDF("set_id", "member"))


def _count_skills(members: DataFrame) -> DataFrame:
    return members.groupBy(col("set_id").alias("capability_id")).agg(
        count("*").alias("skill_count")
    )


def _unrounded_threshold(threshold: float) -> Fraction:
    """Return the minimum similarity that meets the threshold after rounding, e.g. 0.2995 for 0.3."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}."
        )
    scale = 10**SIMILARITY_PLACES
    return (ceil(Fraction(str(threshold)) * scale) - Fraction(1, 2)) / scale


def _with_jaccard_similarity(pairs: DataFrame) -> DataFrame:
    similarity = rounded_ratio(col("shared"), col("combined"), SIMILARITY_PLACES)
    return pairs.select("set_a", "set_b", "shared", similarity).toDF(
        "cap_a_id", "cap_b_id", "shared_skills", "jaccard_similarity"
    )
