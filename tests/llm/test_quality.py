"""Tests for text metrics against a pure-Python reference, and for rule cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql.functions import (
    array_distinct,
    col,
    md5,
    raise_error,
    size,
    split,
    transform,
    when,
)

from skillweave.llm.quality import (
    QualityRule,
    apply_cascade,
    evaluate_quality,
    plan_cascade,
    standard_rules,
)
from skillweave.llm.queries import quality_results
from skillweave.llm.text_measures import add_text_metrics
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_edge_case_text,
    make_documents_df,
    load_generated_rows,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    word_pattern, text = re.compile(r"[^ \t-\r]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference():
    texts = [
        "".join(random.Random(n).choices(["a ", "a ", "b\n", "#\r\n", " \n"], k=n))
        for n in range(150)
    ]
    texts += [generate_edge_case_text(n, 40) * (n % 4) for n in range(60)] + [
        row[1] for row in EDGE_CASE_ROWS
    ]
    texts += ["a " * 8, "a " * 9, "a " * 100_000]
    result = add_text_metrics(make_documents_df(enumerate(texts))).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        result, [(n, *compute_expected_metrics(text)) for n, text in enumerate(texts)]
    )


def test_each_rule_rejects_matching_low_quality_text():
    clean_text = generate_text(1, 100)
    texts = {
        None: clean_text,
        "too_few_words": generate_text(1, 19),
        "repeated_passages": f"{clean_text} {clean_text}",
        "many_symbols": clean_text.replace(" ", " | "),
        "duplicate_lines": clean_text + "\nagain" * 5,
        "stuttering": " ".join(f"{word} {word}" for word in clean_text.split()),
        "odd_word_length": " ".join(
            generate_text(n, 5).replace(" ", "") for n in range(40)
        ),
        "shouting": clean_text.upper(),
        "mostly_numbers": " ".join(map(str, range(1000, 1100))),
        "broken_encoding": clean_text.replace("th", "\N{REPLACEMENT CHARACTER}"),
        "placeholder_text": f"{clean_text} Lorem ipsum",
    }
    assert list(texts)[1:] == [rule.name for rule in standard_rules()]
    result = evaluate_quality(make_documents_df(enumerate(texts.values())))
    assert collect_sorted_rows(result, "doc_id", "failed_rule", "kept") == [
        (n, name, not name) for n, name in enumerate(texts)
    ]


def test_rules_are_ordered_by_rejections_per_cost():
    slow_predicate = size(array_distinct(transform(split("text", ""), md5))) > 0
    rules = [
        QualityRule("useless", col("doc_id") < 0),
        QualityRule("slow", slow_predicate & (col("doc_id") % 10 < 9)),
        QualityRule("rare", col("doc_id") % 10 < 1),
        QualityRule("common", col("doc_id") % 10 < 8),
    ]
    plan = plan_cascade(
        make_documents_df((n, generate_text(n, 1000)) for n in range(300)), rules
    )
    assert [(step.rule.name, step.selectivity) for step in plan] == [
        ("common", 0.8),
        ("rare", 0.1),
        ("slow", 0.9),
        ("useless", 0),
    ]


def test_cascade_short_circuits_after_first_failed_rule():
    raising_rule = QualityRule(
        "trap", when(col("doc_id") == 1, raise_error("evaluated")).cast("boolean")
    )
    result = apply_cascade(
        make_documents_df([(1, ""), (2, "")]).repartition(2),
        [QualityRule("first", col("doc_id") == 1), raising_rule],
    )
    assert collect_sorted_rows(result, "doc_id", "failed_rule") == [
        (1, "first"),
        (2, None),
    ]


def test_handles_edge_case_rows():
    expected = [
        (row[0], bool(row[1] and row[1].strip()), "theirs") for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        evaluate_quality(make_edge_case_documents_df()).select(
            "doc_id", "kept", "n_words"
        ),
        expected,
    )
    assert evaluate_quality(make_documents_df([])).count() == 0


def test_query_metrics_and_error_rates_on_generated_corpus(spark):
    docs = load_generated_rows("documents")
    labels = load_generated_rows("labels")
    confusion_matrix = Counter()
    result = collect_sorted_rows(quality_results(spark, get_data_folder("sf0.01")))
    assert [row[:6] for row in result] == [
        (n, *compute_expected_metrics(docs[n]["text"])) for n in sorted(docs)
    ]
    for doc_id, n_words, *_, n_repeat_words, base_failed, kept in result:
        assert base_failed == (
            n_words < 20 or 100 * n_repeat_words > 30 * n_words
        ) and not (base_failed and kept)
        if doc_id in labels and not base_failed:
            confusion_matrix[labels[doc_id]["quality"], kept] += 1
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
