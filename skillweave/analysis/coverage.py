"""Catalogue coverage metrics: mention resolution rates and unused skills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from skillweave import model
from skillweave.analysis.implications import live_edges
from skillweave.analysis.mentions import join_term_lookup
from skillweave.analysis.vocabulary import served_terms
from skillweave.concurrency import run_concurrently
from skillweave.frames import Tables
from skillweave.functions.text import normalize_text, slug, text_key, tokens
from skillweave.functions.times import utc_month
from skillweave.operators.phrases import find_occurring_phrases
from skillweave.plans.catalogue import filter_served
from skillweave.storage.scratch import materialize, materialize_all


def resolution_rates(mentions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count non-blank mentions and their resolution outcomes by tenant and UTC month of ``received_at``."""
    distinct_mentions = (
        mentions.filter("trim(raw_text) != ''")
        .select(
            "mention_id",
            normalize_text("tenant_id").alias("tenant_id"),
            utc_month("received_at").alias("month"),
            "raw_text",
        )
        .distinct()
    )
    return (
        join_term_lookup(distinct_mentions, lookup, "left")
        .groupBy("tenant_id", "month")
        .agg(
            count("*").alias("mention_count"),
            count("skill_id").alias("resolved_count"),
            expr("count_if(candidate_count > 1)").alias("ambiguous_count"),
            expr("count_if(skill_id != matched_skill_id)").alias("redirected_count"),
        )
        .withColumn("resolved_share", col("resolved_count") / col("mention_count"))
    )


def unused_skills(mentions: DataFrame, serving: Tables) -> DataFrame:
    """Return served skills that match no mention and are not the target of a live implication or redirect.

    A mention matches every skill with a synonym equal to its full text or to any of its word n-grams, regardless of
    which skill it resolves to. ``link_count`` is the number of capability links that retiring the skill would affect.
    """

    def find_mentioned_skill_ids() -> DataFrame:
        raw_texts = mentions.select("raw_text").dropna().distinct()
        text_columns = [
            text_key(col("raw_text")),
            normalize_text("raw_text"),
            tokens("raw_text"),
        ]
        texts, terms = materialize_all(
            raw_texts.select(*text_columns).toDF("text_id", "term", "tokens"),
            served_terms(serving).withColumn("phrase", slug("term")),
        )
        exact_matches = terms.join(texts.select("term").distinct(), "term", "left_semi")
        return materialize(
            exact_matches.unionByName(find_occurring_phrases(texts, terms))
            .select("skill_id")
            .distinct()
        )

    def find_target_skill_ids() -> DataFrame:
        implied_ids = live_edges(serving[model.IMPLIES.name]).select("dst")
        return materialize(
            implied_ids.union(
                serving[model.REDIRECTS.name].select("to_skill_id")
            ).distinct()
        )

    used_skill_ids = DataFrame.union(
        *run_concurrently(find_mentioned_skill_ids, find_target_skill_ids)
    )
    link_counts = (
        serving[model.LINKS.name]
        .groupBy("skill_id")
        .agg(count("*").alias("link_count"))
    )
    return (
        filter_served(serving[model.SKILLS.name])
        .select("skill_id", "name", "lifecycle_state")
        .join(used_skill_ids, "skill_id", "left_anti")
        .join(link_counts, "skill_id", "left")
        .fillna(0, "link_count")
    )
