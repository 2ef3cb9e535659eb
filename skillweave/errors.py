"""Exceptions that callers are expected to handle."""

from pyspark.sql import DataFrame


class SkillweaveError(Exception):
    """Base class of the errors raised by this library."""


class ImportRejected(SkillweaveError):
    """The input violates a raw table constraint, so nothing was imported.

    ``violations`` contains the invalid records when the failure is row-level.
    """

    def __init__(self, message: str, violations: DataFrame | None = None):
        super().__init__(message)
        self.violations = violations


class UnknownBatch(SkillweaveError):
    """The ledger has no feed batch with the given id."""


class MissingTable(SkillweaveError, KeyError):
    """The store has no table with the given name."""


class SchemaChanged(SkillweaveError):
    """The incoming columns do not match the stored table's schema."""


class ConcurrentCommit(SkillweaveError):
    """Another writer modified the store after the current writer opened it."""
