"""Helpers for quoting Python values in Spark SQL expressions."""

from collections.abc import Iterable

# Escape $ because Spark applies ${name} variable substitution even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def quoted_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quoted, values))


def identifier(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
