"""Text normalisation functions used to match ids, synonyms and mentions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    transform,
    try_divide,
    when,
)

from skillweave.functions.sql import quoted

# Slug replacements for symbols that distinguish skills (C, C++, C#).
SPELLED_SYMBOLS = {"++": "-plus-plus", "#": "-sharp"}
# Any other character that is not an ASCII letter or digit is a word separator in a slug.
# Java matches this class several times faster than the equivalent [^a-zA-Z0-9].
SEPARATORS = r"\P{Alnum}+"
# Fallback id base for names with no ASCII letters or digits.
UNNAMED = "unnamed"

# Chinese and Japanese have no spaces between words, so each character is treated as a word.
_UNSPACED = r"\p{IsIdeographic}\p{InHiragana}\p{InKatakana}"
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+(?:\+\+|#)?|[{_UNSPACED}]"

_DIGEST_LENGTH = 64


def normalize_sql(expr: str) -> str:
    """Return SQL that trims spaces (U+0020 only) from ``expr`` and lowercases it."""
    return f"lower(trim({expr}))"


def slug_sql(expr: str) -> str:
    """Return SQL for a URL-safe slug, e.g. ``c-sharp-net`` for ``C#.NET``. The slug may be empty; nulls propagate."""
    for symbol, replacement in SPELLED_SYMBOLS.items():
        expr = f"replace({expr}, '{symbol}', '{replacement}')"
    return f"lower(btrim(regexp_replace({expr}, {quoted(SEPARATORS)}, '-'), '-'))"


def normalize_text(expr: str) -> Column:
    """Trim and lowercase a column or SQL expression. See ``normalize_sql``."""
    return F.expr(normalize_sql(expr))


def slug(expr: str) -> Column:
    """Slugify a column or SQL expression. See ``slug_sql``."""
    return F.expr(slug_sql(expr))


def id_base(name_expr: str) -> Column:
    """Return the base for a new stable id. Unlike ``slug``, this lowercases first and never returns an empty string."""
    return regexp_replace(slug(f"lower({name_expr})"), "^$", UNNAMED)


def tokens(expr: str) -> Column:
    """Slugify text and split it into an ordered array of tokens."""
    return array_remove(split(slug(expr), "-"), "")


def extract_words(expr: str) -> Column:
    """Extract lowercase words, in order, from text in any script. ``C++`` and ``C#`` keep their symbols."""
    return regexp_extract_all(lower(F.expr(expr)), lit(_WORD), 0)


def word_shingles(words: Column, length: int) -> Column:
    """Return the distinct shingles (n-grams) of ``length`` words, or null if there are too few words."""
    starts = sequence(lit(1), size(words) - (length - 1))
    shingles = transform(
        starts, lambda start: array_join(F.slice(words, start, length), "-")
    )
    return when(size(words) >= length, array_distinct(shingles))


def word_jaccard(left_words: Column | str, right_words: Column | str) -> Column:
    """Return the Jaccard similarity of two word arrays, or 0 if either is null or both are empty."""
    intersection = array_intersect(left_words, right_words)
    union = array_union(left_words, right_words)
    return coalesce(try_divide(array_size(intersection), array_size(union)), lit(0.0))


def text_key(text: Column) -> Column:
    """Return a compact shuffle key: the text if it is shorter than its SHA-256 hex digest, otherwise the digest."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
