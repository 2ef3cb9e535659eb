"""Evaluate quality rules as a short-circuit cascade.

Each rule's cost and selectivity are measured on a sample, and the rules then run in descending order of rejections
per unit cost (Hellerstein and Stonebraker, SIGMOD 1993). Evaluation stops at the first rule that rejects a document.
The order affects only the runtime and which rule is reported, never whether a document is kept. Only built-in
functions run on executors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    lit,
    median,
    regexp_count,
    try_divide,
    when,
)

from skillweave.frames import union_all
from skillweave.llm.corpus import deterministic_uniform, text_or_empty
from skillweave.llm.text_measures import let, measure
from skillweave.storage.scratch import materialize


@dataclass(frozen=True, eq=False)
class QualityRule:
    """A named predicate that rejects a row when true. A null result does not reject the row."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and median evaluation time per row, measured on a sample."""

    rule: QualityRule
    selectivity: float
    nanoseconds: float


def base_rules(metric: Callable[[str], Column] = measure) -> list[QualityRule]:
    """Return rules that reject texts with fewer than 20 words or over 30% of their words in repeated passages.

    ``metric`` maps a metric name to a column. Pass ``functions.col`` if ``add_text_metrics`` has already been applied.
    """
    return [
        QualityRule("too_few_words", metric("n_words") < 20),
        QualityRule(
            "repeated_passages",
            _exceeds_percent(metric("n_repeat_words"), 30, metric("n_words")),
        ),
    ]


def standard_rules(metric: Callable[[str], Column] = measure) -> list[QualityRule]:
    """Return the base rules plus heuristics adapted from Rae et al. (2021) for any space-delimited language."""
    text = text_or_empty()

    def count_regex(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return [
        *base_rules(metric),
        QualityRule(
            "many_symbols", _exceeds_percent(metric("n_symbols"), 10, metric("n_words"))
        ),
        QualityRule(
            "duplicate_lines",
            _exceeds_percent(metric("n_dup_lines"), 50, metric("n_lines")),
        ),
        QualityRule(
            "stuttering",
            _exceeds_percent(metric("n_echo_words"), 30, metric("n_words")),
        ),
        QualityRule(
            "odd_word_length",
            ~try_divide(metric("word_chars"), metric("n_words")).between(2.5, 12),
        ),
        QualityRule(
            "shouting",
            _exceeds_percent(count_regex(r"\p{Lu}{2,}"), 30, metric("n_words")),
        ),
        QualityRule(
            "mostly_numbers",
            _exceeds_percent(
                count_regex(r"[0-9][0-9.,:/-]*+(?!\S)"), 40, metric("n_words")
            ),
        ),
        QualityRule(
            "broken_encoding",
            _exceeds_percent(count_regex("\ufffd+"), 1, metric("n_words")),
        ),
        QualityRule(
            "placeholder_text",
            text.contains("Lorem ipsum") | text.contains("lorem ipsum"),
        ),
    ]


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], *, sample_rows: int = 1_000
) -> list[RuleEstimate]:
    """Profile each rule on a hash-based sample of about ``sample_rows`` rows and rank by rejections per nanosecond.

    Ties, such as between rules that reject nothing, are broken by cost and then by input order. If the sample is
    empty, as it is for an empty table, all estimates are 0.
    """
    fraction = sample_rows / max(docs.count(), 1)
    # Duplicate rows are sampled together, so a limit is needed to bound the sample size.
    sample = materialize(
        docs.filter(deterministic_uniform("doc_id", text_or_empty()) < fraction).limit(
            2 * sample_rows
        )
    )

    def profile_rule(rule_id: int, rule: QualityRule) -> DataFrame:
        # Array elements are evaluated in order, so the two executor clock reads time only the rule.
        clock_sql = "CAST(reflect('java.lang.System', 'nanoTime') AS bigint)"
        timed_result = array(
            expr(clock_sql),
            rule.rejects.eqNullSafe(True).cast("bigint"),
            expr(clock_sql),
        )
        runs = sample.select(timed_result.alias("run"))
        return runs.selectExpr(
            f"{rule_id} AS rule", "run[1] AS rejected", "run[2] - run[0] AS nanoseconds"
        )

    profiles = union_all(
        profile_rule(rule_id, rule) for rule_id, rule in enumerate(rules)
    )
    stats_df = profiles.groupBy("rule").agg(avg("rejected"), median("nanoseconds"))
    stats_by_rule = {rule_id: stats for rule_id, *stats in stats_df.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(rule_id, (0.0, 0.0)))
        for rule_id, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda est: (-est.selectivity / max(est.nanoseconds, 1), est.nanoseconds),
    )


def apply_cascade(docs: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Add ``failed_rule`` (the first rule to reject the row) and ``kept``. Later rules are not evaluated."""
    first_failure = coalesce(*(when(rule.rejects, rule.name) for rule in rules))
    return docs.withColumn("failed_rule", first_failure).withColumn(
        "kept", col("failed_rule").isNull()
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] | None = None,
    *,
    sample_rows: int = 1_000,
) -> DataFrame:
    """Plan a cascade of ``rules`` (the standard rules by default) and apply it to all rows.

    Texts are never truncated. Null or empty texts have too few words. Rule order depends on measured timings, so
    ``failed_rule`` may vary between runs for a row that fails several rules. Every row is returned, including
    duplicates and rows with null ids, and empty input produces empty output. Existing ``failed_rule`` and ``kept``
    columns are replaced.
    """
    rules = standard_rules() if rules is None else rules
    if not rules:
        raise ValueError("There must be at least one rule.")
    return apply_cascade(
        docs,
        [
            estimate.rule
            for estimate in plan_cascade(docs, rules, sample_rows=sample_rows)
        ],
    )


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    """Check whether ``count`` exceeds the given percentage of ``total``, which is not evaluated if the count is 0."""
    return let(count.cast("bigint"), lambda n: (n > 0) & (100 * n > percent * total))
