"""Text quality metrics, computed over a document's full text with built-in expressions.

A word is a sequence of characters other than ASCII whitespace (space, and tab through carriage return). Lines are
split on line feeds, and only lines that contain a word are counted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skillweave.llm.corpus import text_or_empty, with_fields
from skillweave.operators.partitioning import spread_out

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is referenced repeatedly or in a loop."""
    return transform(F.array(value), body)[0]


def extract_words(text: Column) -> Column:
    """Return the words in a text as an array."""
    return regexp_extract_all(text, lit(WORD), 0)


def extract_lines(text: Column) -> Column:
    """Return the non-blank lines in a text as an array."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def count_repeated(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda array: size(array) - size(array_distinct(array)))


def count_adjacent_duplicates(values: Column) -> Column:
    """Count the array elements that equal the immediately preceding element."""
    return let(
        values, lambda array: size(F.filter(array, lambda x, i: x == get(array, i - 1)))
    )


def count_words_in_duplicate_ngrams(words: Column) -> Column:
    """Count the words covered by a repeated n-gram of ``WINDOW_WORDS`` words, including its first occurrence."""

    def build_ngrams(array: Column) -> Column:
        starts = when(
            size(array) > WINDOW_WORDS, sequence(lit(0), size(array) - WINDOW_WORDS)
        )
        return transform(
            starts,
            lambda i: concat_ws(" ", *(get(array, i + j) for j in range(WINDOW_WORDS))),
        )

    def find_dup_starts(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(ordered, i + step)["window"] for step in (-1, 1)
            )
            return (ngram["window"] == prev_ngram) | (ngram["window"] == next_ngram)

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_dup_words(ngrams: Column) -> Column:
        ordered = sort_array(
            transform(
                ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
            )
        )
        return when(
            count_repeated(ngrams) > 0,
            let(let(ordered, find_dup_starts), count_covered),
        ).otherwise(0)

    return let(let(words, build_ngrams), count_dup_words)


# Maps each metric name to a function of the text and its word array.
_METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: size(words),
    "word_chars": lambda _, words: length(concat_ws("", words)),
    "n_symbols": lambda text, _: regexp_count(text, lit(SYMBOL)),
    "n_lines": lambda text, _: size(extract_lines(text)),
    "n_dup_lines": lambda text, _: count_repeated(extract_lines(text)),
    "n_repeat_words": lambda _, words: count_words_in_duplicate_ngrams(words),
    "n_echo_words": lambda _, words: count_adjacent_duplicates(words),
}


def measure(name: str) -> Column:
    """Return a standalone expression for one of the ``add_text_metrics`` columns."""
    return _METRICS[name](text_or_empty(), extract_words(text_or_empty())).cast(
        "bigint"
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add or replace a column for each metric. All metrics are 0 for null text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``, ``n_dup_lines``
    (lines equal to an earlier line), ``n_repeat_words`` (words in duplicate n-grams) and ``n_echo_words`` (words equal
    to the previous word).
    """

    def build_metrics(words: Column) -> Column:
        return struct(
            *(
                func(text_or_empty(), words).cast("bigint").alias(name)
                for name, func in _METRICS.items()
            )
        )

    return with_fields(
        spread_out(docs), let(extract_words(text_or_empty()), build_metrics)
    )
