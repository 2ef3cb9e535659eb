"""Convert regular expressions to trigram queries (Cox, "Regular Expression Matching with a Trigram Index").

A query is a necessary condition: every text that matches the regex satisfies it. Unsupported syntax adds no constraint.
Trigrams are lowercase ASCII, so one index serves both case-sensitive and case-insensitive rules.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax
from typing import TypeVar

Truth = TypeVar("Truth")

# Maximum number of literal strings that a subpattern is expanded into.
_MAX_STRINGS = 16

# Syntax that Spark's Java regex engine and Python's parser both accept but interpret differently: nested character
# classes, class intersections, vertical whitespace, octal escapes, Unicode case folding and comments.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]"
)

_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class TrigramQuery:
    """A conjunction or disjunction of trigrams and subqueries."""

    needs_all: bool
    parts: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def evaluate(self, predicate: Callable[[str], Truth]) -> Truth:
        """Evaluate the query with a per-trigram ``predicate``, which may return booleans or Spark columns."""
        results = (
            predicate(part) if isinstance(part, str) else part.evaluate(predicate)
            for part in self.parts
        )
        return reduce(and_ if self.needs_all else or_, results)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build the trigram query for a pattern, or return ``None`` if no trigram constraint can be derived."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return None
    try:
        return _query_from_sequence(syntax.parse(pattern))
    except re.error:
        return None


def _all_of(parts: Iterable[TrigramQuery | str | None]) -> TrigramQuery | None:
    constraints = tuple(dict.fromkeys(part for part in parts if part))
    return TrigramQuery(True, constraints) if constraints else None


def _any_of(parts: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    alternatives = tuple(dict.fromkeys(parts))
    return TrigramQuery(False, alternatives) if all(alternatives) else None


def _query_from_strings(strings: set[str]) -> TrigramQuery | None:
    """Build a query for text containing any of the strings. A string that contains another is redundant."""
    minimal_strings = sorted(
        string
        for string in strings
        if not any(other in string for other in strings - {string})
    )
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in minimal_strings
    )


def _query_from_sequence(items: Iterable[tuple]) -> TrigramQuery | None:
    """Greedily expand runs of adjacent items into literal strings and AND the resulting constraints."""
    constraints, run = [], {""}
    for item in items:
        strings = _expand_item(item)
        if extended_run := _concat_string_sets(run, strings):
            run = extended_run
        else:
            constraints += [
                _query_from_strings(run),
                None if strings else _query_from_inexact_item(item),
            ]
            run = strings or {""}
    return _all_of([*constraints, _query_from_strings(run)])


def _query_from_inexact_item(item: tuple) -> TrigramQuery | None:
    opcode, value = item
    if opcode is syntax.BRANCH:
        return _any_of(map(_query_from_sequence, value[1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPS and value[0] > 0):
        return _query_from_sequence(value[-1])
    return None


def _concat_string_sets(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if not heads or not tails or len(heads) * len(tails) > _MAX_STRINGS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_string_sets(string_sets: Iterable[set[str] | None]) -> set[str] | None:
    string_sets = list(string_sets)
    return (
        strings
        if all(string_sets)
        and len(strings := set().union(*string_sets)) <= _MAX_STRINGS
        else None
    )


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_string_sets, map(_expand_item, items), {""})


def _expand_item(item: tuple) -> set[str] | None:
    """Return all strings that an item matches, lowercased, or ``None`` if they are unknown or too many."""
    opcode, value = item
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode in _ZERO_WIDTH_OPS:
        return {""}
    if opcode is syntax.IN:
        return _union_string_sets(map(_expand_item, value))
    if opcode is syntax.BRANCH:
        return _union_string_sets(map(_expand_sequence, value[1]))
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPS and value[1] <= _MAX_STRINGS:
        return _union_string_sets(
            _expand_sequence(list(value[2]) * repeats)
            for repeats in range(value[0], value[1] + 1)
        )
    return None
