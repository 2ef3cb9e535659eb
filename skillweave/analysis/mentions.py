"""Match free-text skill mentions against the catalogue.

Mentions are by far the largest input. The catalogue side is precomputed and materialized as a lookup table, so
mentions need only one join, whose skewed keys Spark can split. Rows with the same ``mention_id`` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    trim,
    unix_micros,
    when,
)

from skillweave import model
from skillweave.analysis.redirects import successors
from skillweave.analysis.vocabulary import served_terms, resolve_terms
from skillweave.concurrency import run_concurrently
from skillweave.frames import Tables, with_computed
from skillweave.functions.text import normalize_text, slug, text_key, tokens
from skillweave.operators.edit_distance import edit_distance_join
from skillweave.operators.joins import lookup_join, tiled_join
from skillweave.operators.phrases import match_phrases
from skillweave.operators.ranking import first_per_key
from skillweave.plans.ledger import Batch, get_snapshot
from skillweave.plans.source import Source
from skillweave.storage.scratch import materialize, materialize_all


def term_lookup(serving: Tables) -> DataFrame:
    """Build a lookup from ``term`` to ``candidate_count``, ``matched_skill_id`` and the post-redirect ``skill_id``."""
    skill_successors, resolved_terms = run_concurrently(
        lambda: materialize(successors(serving)),
        lambda: materialize(resolve_terms(served_terms(serving))),
    )
    return materialize(
        resolved_terms.join(
            skill_successors, col("chosen_skill_id") == col("skill_id"), "left"
        ).selectExpr(
            "term",
            "skill_count AS candidate_count",
            "chosen_skill_id AS matched_skill_id",
            "coalesce(successor_id, chosen_skill_id) AS skill_id",
        )
    )


def join_term_lookup(
    mentions: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join mentions to a ``term_lookup`` on normalized text. The default inner join drops unresolved mentions."""
    return mentions.withColumn("term", normalize_text("raw_text")).join(
        lookup, "term", how
    )


def resolve_mentions(mentions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deduplicate mentions and resolve each to the skill matching its full text, if any."""
    return (
        join_term_lookup(
            mentions.select("mention_id", "raw_text").distinct(), lookup, "left"
        )
        .select("mention_id", *lookup.columns)
        .fillna(0, "candidate_count")
    )


def tag_skills(mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """Tag the skills in each mention's text, using the longest matching synonym at each position.

    Each distinct text is searched only once, even if many mentions share it.
    """
    phrases = resolve_terms(
        with_computed(terms, "term", slug("term")).filter("term != ''")
    )
    text_id = text_key(col("raw_text")).alias("text_id")
    texts, phrases = materialize_all(
        mentions.select("raw_text")
        .dropna()
        .distinct()
        .select(text_id, tokens("raw_text").alias("tokens")),
        phrases.selectExpr("term AS phrase", "chosen_skill_id AS skill_id"),
    )
    matches = materialize(match_phrases(texts, phrases))
    return (
        mentions.select("mention_id", text_id)
        .distinct()
        .join(matches, "text_id")
        .drop("text_id")
    )


def suggest_synonyms(
    mentions: DataFrame, terms: DataFrame, min_length: int = 6
) -> DataFrame:
    """Return unknown terms within edit distance 1 of a skill's synonym, with their mention counts."""
    mention_counts, known_terms = materialize_all(
        mentions.groupBy(normalize_text("raw_text").alias("term")).agg(
            count_distinct("mention_id").alias("mention_count")
        ),
        terms.select("term", "skill_id"),
    )
    unknown_terms, synonyms = materialize_all(
        mention_counts.filter(length("term") >= min_length).join(
            known_terms.select("term").distinct(), "term", "left_anti"
        ),
        known_terms.select("term").distinct(),
    )
    fuzzy_matches = materialize(
        edit_distance_join(synonyms, unknown_terms.select("term"), max_edits=1)
    )
    suggestions = materialize(
        tiled_join(fuzzy_matches, known_terms.toDF("text", "skill_id"), ["text"])
        .groupBy(col("other").alias("term"), "skill_id")
        .agg(F.min("text").alias("nearest_synonym"))
    )
    term_stats = unknown_terms.join(
        suggestions.groupBy("term").agg(count("*").alias("skill_count")), "term"
    )
    return lookup_join(suggestions, term_stats, "term")


def resolve_as_of(
    mentions: DataFrame, snapshots: DataFrame, lineage: Sequence[Batch]
) -> DataFrame:
    """Resolve each mention by name against the feed batch that was active at its ``observed_at`` time.

    The active batch is computed as an expression on the timestamp, which reduces the as-of join to an equi-join.
    """
    batches_desc = sorted(lineage, key=lambda batch: batch.imported_micros)[::-1]
    observed_micros = unix_micros("observed_at")
    active_batch_id = coalesce(
        *(
            when(observed_micros >= batch.imported_micros, batch.batch_id)
            for batch in batches_desc
        ),
        lit(None).cast("string"),
    )
    snapshot_terms = (
        snapshots.filter(
            col("import_batch_id").isin([batch.batch_id for batch in lineage])
        )
        .select(
            "import_batch_id",
            normalize_text("name").alias("term"),
            "skill_id",
            "source_id",
            "name",
        )
        .filter("term != ''")
    )
    current_names = get_snapshot(
        snapshots, lineage[-1].batch_id if lineage else None
    ).selectExpr("source_id", "name AS name_now")
    lookup = first_per_key(
        snapshot_terms, ["import_batch_id", "term"], ["skill_id"]
    ).join(current_names, "source_id", "left")
    return (
        mentions.select(
            "mention_id",
            active_batch_id.alias("import_batch_id"),
            normalize_text("raw_text").alias("term"),
        )
        .distinct()
        .join(materialize(lookup), ["import_batch_id", "term"], "left")
        .selectExpr(
            "mention_id", "import_batch_id", "skill_id", "name AS name_then", "name_now"
        )
    )


def proposed_skills(
    mentions: DataFrame, synonyms: DataFrame, min_tenants: int = 3
) -> DataFrame:
    """Propose draft skills for texts that match no synonym by slug and are used by at least ``min_tenants`` tenants."""
    tenant_usage = mentions.groupBy(
        trim("raw_text").alias("name"), normalize_text("tenant_id").alias("tenant_id")
    ).agg(
        F.min("received_at").alias("created_at"),
        F.max("received_at").alias("updated_at"),
    )
    candidates = with_computed(tenant_usage, "skill_id", slug("name")).filter(
        "skill_id != ''"
    )
    known_slugs = materialize(
        synonyms.select(slug("synonym").alias("skill_id")).distinct()
    )
    return (
        lookup_join(candidates, known_slugs, "skill_id", "left_anti")
        .groupBy("skill_id")
        .agg(
            F.min("name").alias("name"),
            F.min("created_at").alias("created_at"),
            F.max("updated_at").alias("updated_at"),
            count_distinct("tenant_id").alias("tenant_count"),
        )
        .filter(col("tenant_count") >= min_tenants)
        .selectExpr(
            "*",
            "string(NULL) AS description",
            "'hard' AS skill_type",
            "'draft' AS lifecycle_state",
        )
    )


def proposal_source(mentions: DataFrame, synonyms: DataFrame) -> Source:
    """Wrap the proposed skills as an additional catalogue source."""
    return Source(
        "proposed", {model.SKILLS.name: lambda: proposed_skills(mentions, synonyms)}
    )
