"""Scan texts for credentials using a trigram inverted index.

Each rule's regex is converted to a Boolean trigram query. Intersecting the posting lists yields candidate documents,
and the regex runs only on those. A rule with no required trigrams falls back to a full scan. Only built-in functions
run on executors.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    split,
    transform,
    when,
)

from skillweave.frames import with_computed
from skillweave.llm.corpus import keyed_texts
from skillweave.llm.key_join import join_on_row_key
from skillweave.llm.trigram_query import build_trigram_query
from skillweave.storage.scratch import materialize_counted


@dataclass(frozen=True)
class SecretRule:
    """A secret type and the Java regex that detects it, using leftmost non-overlapping matches.

    A match whose capture ``group`` is shorter than ``min_length`` is dropped, but still blocks overlapping matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of PEM keys, JWTs, authorization headers, URL credentials and service-specific tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build (``trigram``, ``row_key``) postings for the given lowercase trigrams, or all ASCII trigrams by default.

    Consider persisting the full index, sorted by trigram, if new rules will be run on the same corpus.
    """
    lowercased = with_computed(keyed_texts(docs), "text", lower("text"))
    if trigrams is None:
        terms = array_distinct(
            regexp_extract_all("text", lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
    else:
        terms = array(
            *(when(col("text").contains(t), t) for t in sorted(trigrams))
        ).cast("array<string>")
    return lowercased.select(explode(terms).alias("trigram"), "row_key").filter(
        "trigram IS NOT NULL"
    )


def find_candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each ``row_key`` that satisfies a rule's trigram query, with the matching rule indices in ``rules``."""
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    postings = index.filter(col("trigram").isin(sorted(_mandatory_trigrams(rules))))
    doc_trigrams = postings.groupBy("row_key").agg(collect_set("trigram").alias("held"))
    has_trigram = partial(array_contains, "held")
    rule_ids = array(
        *(when(query.evaluate(has_trigram), i) for i, query in queries.items())
    ).cast("array<int>")
    return doc_trigrams.select(
        "row_key", array_compact(rule_ids).alias("rules")
    ).filter("size(rules) > 0")


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret with its ``row_key``, ``doc_id``, ``rule`` index, ``kind``, ``start`` and ``end``.

    A span covers the full match, as zero-based, end-exclusive code point offsets. Spans from different rules may
    overlap or coincide. The matched text is not returned. If no prebuilt ``index`` is given, the postings required by
    the rules are built on demand.

    Texts are never truncated. Null or empty texts and empty input produce no rows. Rows with the same id and text are
    reported once under their shared key, and null ids are treated like any other id. Other columns are ignored, so
    their names cannot conflict.
    """
    if not rules:
        raise ValueError("There must be at least one rule.")
    if index is None:
        index = trigram_index(docs, _mandatory_trigrams(rules))
    candidates, candidate_count = materialize_counted(find_candidates(index, rules))
    texts = join_on_row_key(keyed_texts(docs), candidates, candidate_count, "left")

    def scan_candidates(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            array_contains("rules", rule_id)
            if build_trigram_query(rule.pattern)
            else col("text").rlike(rule.pattern)
        )
        return when(is_candidate, _measure_matches(rule))

    matches_by_rule = array(
        *(scan_candidates(rule_id, rule) for rule_id, rule in enumerate(rules))
    )
    exploded = texts.select(
        "row_key", posexplode(matches_by_rule).alias("rule", "matches")
    )
    matches = exploded.select(
        "row_key", "rule", posexplode("matches").alias("nth", "lengths")
    ).distinct()

    window = (
        Window.partitionBy("row_key", "rule")
        .orderBy("nth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = matches.withColumn(
        "end", F.sum(col("lengths.gap") + col("lengths.match")).over(window)
    )
    meets_min_length = (
        col("lengths.group") >= lit([rule.min_length for rule in rules])[col("rule")]
    )
    kind = lit([rule.kind for rule in rules])[col("rule")].alias("kind")
    start = (col("end") - col("lengths.match")).alias("start")
    return spans.filter(meets_min_length).select(
        "row_key", "row_key.doc_id", "rule", kind, start, "end"
    )


def _measure_matches(rule: SecretRule) -> Column:
    """Return the preceding gap, match and capture group lengths per match, for computing offsets by running sum."""
    extracted = (
        regexp_extract_all("text", lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    parts = zip(
        ("gap", "match", "group"),
        (split("text", rule.pattern), *extracted),
        strict=True,
    )
    lengths = arrays_zip(
        *(transform(strings, length).alias(name) for name, strings in parts)
    )
    return F.filter(lengths, lambda entry: entry["match"].isNotNull())


def _mandatory_trigrams(rules: Sequence[SecretRule]) -> set[str]:
    return {
        trigram
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
        for trigram in query.trigrams()
    }
