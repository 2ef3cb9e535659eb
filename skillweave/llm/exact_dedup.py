"""Exact deduplication using composable polynomial fingerprints (Karp and Rabin, 1987).

A fingerprint treats a text's bytes as polynomial coefficients and evaluates them modulo a prime. The fingerprint of a
concatenation is that of the prefix plus that of the suffix shifted by the prefix length, so chunks of a large text can
be hashed in separate tasks and summed. Texts with equal fingerprints are only candidates: they are verified chunk by
chunk, and mismatches are regrouped. A hash collision costs an extra pass but never drops a document.
"""

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skillweave.frames import union_all
from skillweave.llm.corpus import ROW_KEY_TYPE, keyed_texts
from skillweave.llm.duplicate_groups import DuplicateGroups
from skillweave.llm.key_join import join_on_row_key
from skillweave.llm.tasks import map_rows
from skillweave.operators.joins import lookup_join
from skillweave.storage.scratch import materialize, materialize_counted

# A Mersenne prime, and an arbitrary point at which the polynomials are evaluated.
MODULUS = 2**61 - 1
BASE = 0x1B873593_CC9E2D51

CHUNK_BYTES = 2**15
# With larger chunks, the dot product of the bytes and 32-bit values could overflow.
_MAX_CHUNK_BYTES = 2**22


class PolynomialHash:
    """Computes partial fingerprints for chunks of up to ``chunk_bytes`` bytes."""

    def __init__(self, chunk_bytes: int, modulus: int):
        powers = accumulate(
            repeat(BASE, chunk_bytes - 1),
            lambda power, base: power * base % modulus,
            initial=1,
        )
        self._halves = np.array(np.divmod(np.fromiter(powers, np.int64), 2**32))
        self._modulus = modulus

    def at(self, offset: int, chunk: bytes) -> int:
        """Return the partial fingerprint of a chunk that starts at byte ``offset``."""
        high, low = (
            self._halves[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
        ).tolist()
        return ((high << 32) + low) * pow(BASE, offset, self._modulus) % self._modulus


def find_exact_duplicates(
    docs: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DuplicateGroups:
    """Group rows with byte-identical texts, choosing the row with the largest ``doc_id`` as canonical.

    ``group_size`` is the number of rows in the group. Null text is treated as empty, and texts are compared in full
    regardless of length. A null id sorts before all others. Rows with the same id and text are all counted, and one
    is kept; rows with the same id but different texts are separate documents. Empty input produces no groups. Other
    columns are ignored, whatever their names. The result does not depend on ``chunk_bytes`` or ``modulus``.
    """
    texts = keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    pending = materialize(fingerprint_texts(texts, chunk_bytes, modulus))
    group_cols = ["n_bytes", "fingerprint"]
    resolved = []
    while True:
        groups = pending.groupBy(*group_cols).agg(
            F.max("row_key").alias("leader"),
            F.sum("repeats").alias("group_size"),
            (count("*") > 1).alias("suspect"),
        )
        assigned, candidate_count = materialize_counted(
            lookup_join(pending, groups, group_cols), col("suspect")
        )
        candidates = join_on_row_key(
            texts,
            assigned.filter("suspect").select("row_key", "leader"),
            candidate_count,
        )
        collisions, collision_count = materialize_counted(
            _find_hash_collisions(candidates, chunk_bytes)
        )
        if not collision_count:
            resolved.append(assigned)
            break
        confirmed = assigned.join(collisions, "row_key", "left_anti").drop("group_size")
        group_sizes = confirmed.groupBy("leader").agg(
            F.sum("repeats").alias("group_size")
        )
        resolved.append(lookup_join(confirmed, group_sizes, "leader"))
        pending = materialize(pending.join(collisions, "row_key", "left_semi"))
    return DuplicateGroups(
        docs, union_all(resolved).select("row_key", "leader", "repeats", "group_size")
    )


def fingerprint_texts(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Compute ``repeats``, ``n_bytes`` and ``fingerprint`` per ``row_key`` from row keys and binary texts.

    Single-chunk texts are hashed map-side, so only longer texts are shuffled.
    """
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus <= MODULUS):
        raise ValueError(
            f"Chunks hold 1 to {_MAX_CHUNK_BYTES} bytes, and the modulus lies between 2 and {MODULUS}."
        )

    def hash_or_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        hasher = PolynomialHash(chunk_bytes, modulus)
        for key, text in rows:
            if len(text) <= chunk_bytes:
                yield key, len(text), 0, hasher.at(0, text), None
            else:
                yield from (
                    (key, len(text), offset, None, chunk)
                    for offset, chunk in _chunks(text, chunk_bytes)
                )

    def hash_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        hasher = PolynomialHash(chunk_bytes, modulus)
        for key, n_bytes, offset, partial_hash, chunk in rows:
            yield key, n_bytes, offset, (
                partial_hash if chunk is None else hasher.at(offset, chunk)
            )

    schema = f"row_key {ROW_KEY_TYPE}, n_bytes bigint, offset bigint, part bigint"
    hashes = map_rows(
        map_rows(texts, hash_or_split, f"{schema}, chunk binary").hint("rebalance"),
        hash_chunks,
        schema,
    )
    sums = hashes.groupBy("row_key", "n_bytes").agg(
        expr("count_if(offset = 0) AS repeats"),
        expr("sum(CAST(part AS decimal(28, 0))) AS total"),
    )
    # A repeated row contributes each partial hash once per occurrence, so divide by the repeat count.
    fingerprint_expr = f"total % (CAST(repeats AS decimal(18, 0)) * {modulus}BD) DIV repeats AS fingerprint"
    return sums.selectExpr("row_key", "repeats", "n_bytes", fingerprint_expr)


def _chunks(text: bytes, chunk_bytes: int) -> Iterator[tuple[int, bytes]]:
    return (
        (offset, text[offset : offset + chunk_bytes])
        for offset in range(0, len(text), chunk_bytes)
    )


def _find_hash_collisions(candidates: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the keys of candidates with any chunk that differs from the canonical text at the same offset.

    Chunk pairs are streamed through a join, so no task has to hold a whole group, or even two full texts, in memory.
    """

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, leader, *chunk)
            for key, text, leader in rows
            for chunk in _chunks(text, chunk_bytes)
        )

    schema = (
        f"row_key {ROW_KEY_TYPE}, leader {ROW_KEY_TYPE}, offset bigint, chunk binary"
    )
    chunks = materialize(map_rows(candidates, split_into_chunks, schema))
    expected = chunks.filter("row_key = leader").selectExpr(
        "offset", "leader", "chunk AS expected"
    )
    return (
        lookup_join(chunks, expected, ["offset", "leader"])
        .filter("chunk != expected")
        .select("row_key")
        .distinct()
    )
