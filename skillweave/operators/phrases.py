"""Leftmost-longest matching of a phrase dictionary against texts, implemented with joins.

The dictionary remains a distributed table, so there is no limit on its size or on phrase length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring_index,
)

from skillweave.frames import with_computed
from skillweave.operators.ranking import first_per_key

SEPARATOR = "-"

# A run of overlapping matches is scanned in chunks of this size.
_CHUNK_SIZE = 64


def match_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find the non-overlapping, leftmost-longest phrase matches in each text.

    ``texts`` has a unique ``text_id`` and a ``tokens`` array. ``phrases`` has a unique ``phrase`` made of
    hyphen-separated tokens. Both are scanned twice. Returns one row per match with ``text_id``, ``token_start``
    (zero-based), ``token_count`` and the remaining columns of ``phrases``.
    """
    matches = (
        _find_candidate_spans(texts, phrases).join(phrases, "phrase").drop("phrase")
    )
    longest_matches = first_per_key(
        matches.repartition("text_id"), ["text_id", "token_start"], ["token_count DESC"]
    )
    return _drop_overlapping_matches(longest_matches)


def find_occurring_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Filter ``phrases`` (duplicates allowed) to those that occur in any text, even within a longer phrase."""
    return phrases.join(
        _find_candidate_spans(texts, phrases).select("phrase").distinct(),
        "phrase",
        "left_semi",
    )


def _find_candidate_spans(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the spans that match some phrase's first token and token count, with the span text as ``phrase``."""
    phrase_keys = phrases.select(
        substring_index("phrase", SEPARATOR, 1).alias("token"),
        size(split("phrase", SEPARATOR)).alias("token_count"),
    ).distinct()
    # Collect spans per text before joining back, so a long text is shuffled once rather than once per token.
    spans = (
        texts.select(
            "text_id",
            size("tokens").alias("size"),
            posexplode("tokens").alias("token_start", "token"),
        )
        .join(phrase_keys, "token")
        .filter("token_start + token_count <= size")
        .groupBy("text_id")
        .agg(collect_list(struct("token_start", "token_count")).alias("spans"))
    )
    span_text = array_join(
        F.slice("tokens", col("token_start") + 1, col("token_count")), SEPARATOR
    )
    return (
        spans.join(texts, "text_id")
        .select("text_id", "tokens", inline("spans"))
        .select("text_id", "token_start", "token_count", span_text.alias("phrase"))
    )


def _drop_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that start inside a retained match. Only runs of overlapping matches need a sequential scan."""
    value_cols = [
        column for column in matches.columns if column not in ("text_id", "token_start")
    ]
    text_window = Window.partitionBy("text_id").orderBy("token_start")
    max_previous_end = F.max(col("token_start") + col("token_count")).over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        matches.withColumn(
            "starts_run", col("token_start") >= coalesce(max_previous_end, lit(0))
        )
        .withColumn("run", count_if("starts_run").over(text_window))
        .groupBy("text_id", "run")
        .agg(
            sort_array(collect_list(struct("token_start", *value_cols))).alias(
                "matches"
            )
        )
    )
    # Spark has no prefix scan over arrays. Instead, one pass records the scan position at the start of each chunk,
    # so each match only needs a fold over its own chunk.
    chunks_sql = f"transform(sequence(1, size(matches), {_CHUNK_SIZE}), first -> slice(matches, first, {_CHUNK_SIZE}))"
    next_offset_sql = _next_position_sql("stretch", "element_at(entries, -1)")
    offsets_sql = f"aggregate(stretches, array(0), (entries, stretch) -> array_append(entries, {next_offset_sql}))"
    no_overlap_sql = (
        f"own.token_start >= {_next_position_sql('slice(stretch, 1, index)', 'entry')}"
    )
    return (
        with_computed(runs, "stretches", expr(chunks_sql))
        .selectExpr(
            "text_id",
            f"inline(arrays_zip(stretches, {offsets_sql})) AS (stretch, entry)",
        )
        .selectExpr(
            "text_id", f"inline(filter(stretch, (own, index) -> {no_overlap_sql}))"
        )
    )


def _next_position_sql(matches_sql: str, start_sql: str) -> str:
    """Build SQL for the next unconsumed token position after scanning ``matches_sql`` from ``start_sql``."""
    merge_sql = (
        "if(next.token_start >= free, next.token_start + next.token_count, free)"
    )
    return f"aggregate({matches_sql}, {start_sql}, (free, next) -> {merge_sql})"
