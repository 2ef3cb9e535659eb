"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded by separate tasks. The
halves are then merged bottom-up. At each merge, a window around the split point is re-encoded and doubled in size
until both of its ends match the existing tokens.

The result is exact. A word boundary depends only on a few surrounding characters, and within a word a token sequence
is correct if every adjacent pair is correct (Berglund and van der Merwe, 2023). After a merge, every adjacent pair
comes from an encoding that had enough context on both sides.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, octet_length, sequence

from skillweave.llm.corpus import ROW_KEY_TYPE, keyed_texts
from skillweave.llm.tasks import map_rows, map_values
from skillweave.llm.vocabulary import (
    BYTE_LEVEL_PATTERN,
    get_merge_pairs,
    read_bpe_definition,
    get_special_tokens,
    token_to_bytes,
)

# A split affects word boundaries for up to four characters, or at most 16 tokens, not counting special tokens.
_TOKENS_DISTURBED = 16


@dataclass
class ByteBpe:
    """A byte-level BPE tokenizer. ``tiktoken`` applies the BPE merges within a leaf or window."""

    ranks: dict[bytes, int]
    specials: dict[str, int]

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "specials": self.specials}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.specials,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids without splitting it into leaves."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").view(
            np.int32
        )

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD."""
        try:
            return self._encoding.decode(ids)
        except (KeyError, OverflowError, TypeError):
            known_ids = {*self.ranks.values(), *self.specials.values()}
            return self._encoding.decode(
                [token_id for token_id in ids if token_id in known_ids]
            )

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive leaves into the token ids of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = 2 * _TOKENS_DISTURBED + max(
            (len(token.encode()) for token in self.specials), default=0
        )
        ids = np.concatenate([left, right])
        radius = 2 * overlap
        while True:
            start = self._character_boundary(ids, max(0, len(left) - radius), -1)
            end = self._character_boundary(ids, min(len(ids), len(left) + radius), 1)
            old_ids = ids[start:end]
            new_ids = self.encode(self.decode(old_ids.tolist()))
            left_matches = start == 0 or np.array_equal(
                new_ids[:overlap], old_ids[:overlap]
            )
            right_matches = end == len(ids) or np.array_equal(
                new_ids[-overlap:], old_ids[-overlap:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[end:]])
            radius *= 2

    def _character_boundary(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest token index in the direction of ``step`` that falls on a UTF-8 character boundary."""
        while (
            0 < index < len(ids)
            and self._encoding.decode_single_token_bytes(ids[index])[0] & 0xC0 == 0x80
        ):
            index += step
        return index


def load_byte_bpe(spark: SparkSession, path: str) -> ByteBpe:
    """Load a ``tokenizer.json``. It must define a lossless byte-level BPE with token ids in merge order."""
    definition = read_bpe_definition(spark, path)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    vocabulary = definition["model"]["vocab"]
    merged_ids = [
        vocabulary[left + right] for left, right in get_merge_pairs(definition)
    ]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_supported
        or definition["normalizer"]
        or merged_ids != sorted(set(merged_ids))
    ):
        raise ValueError(
            f"Not a lossless byte-level BPE with ids in the order of its merges: {path}"
        )
    special_tokens = get_special_tokens(definition)
    ranks = {
        token_to_bytes(token): token_id
        for token, token_id in vocabulary.items()
        if token not in special_tokens
    }
    return ByteBpe(ranks, special_tokens)


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text until no leaf is longer than ``leaf_chars``, and return the leaves in order."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, *, leaf_chars: int = 32_768, decode: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id`` and ``token_ids``. With ``decode``, add the round-trip text ``decoded``.

    A text of up to ``leaf_chars`` characters is a single leaf and is encoded in its input partition. Only longer texts
    are shuffled. The token ids do not depend on ``leaf_chars``. No tokens are added, and special tokens in the text
    map to their ids. Null or empty text yields no tokens. Rows with a null or duplicate ``doc_id`` each get their own
    result, and empty input yields no rows. Other columns are dropped, so their names cannot conflict.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one character.")
    schema = "doc_id bigint, repeats bigint, token_ids array<int>, decoded string"

    def build_row(doc_id: int | None, repeats: int, ids: np.ndarray) -> tuple:
        return doc_id, repeats, ids, bpe.decode(ids.tolist()) if decode else None

    def encode_short_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (build_row(doc_id, 1, bpe.encode(text)) for doc_id, text in rows)

    def split_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, *leaf)
            for key, text in rows
            for leaf in enumerate(split_into_leaves(text, leaf_chars))
        )

    def encode_leaves(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, repeats, index, bpe.encode(leaf).tobytes())
            for key, index, leaf, repeats in rows
        )

    def merge_leaves(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (key, repeats), leaves in groupby(rows, itemgetter(0, 1)):
            yield build_row(
                key["doc_id"],
                repeats,
                bpe.concatenate([np.frombuffer(leaf[3], np.int32) for leaf in leaves]),
            )

    texts = keyed_texts(docs)
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    short_docs = map_rows(
        texts.filter(~is_long).select("row_key.doc_id", "text"),
        encode_short_texts,
        schema,
    )

    leaves = map_rows(
        texts.filter(is_long),
        split_texts,
        f"row_key {ROW_KEY_TYPE}, number int, leaf string",
        batch_rows=32,
    )
    # Grouping shuffles the leaves across all tasks and ensures that duplicate rows are encoded only once.
    distinct_leaves = leaves.groupBy(*leaves.columns).count()
    encoded = map_rows(
        distinct_leaves,
        encode_leaves,
        f"row_key {ROW_KEY_TYPE}, repeats bigint, number int, ids binary",
        32,
    )
    sorted_leaves = encoded.repartition("row_key").sortWithinPartitions(
        "row_key", "number"
    )
    long_docs = map_rows(sorted_leaves, merge_leaves, schema, batch_rows=1)
    exploded_docs = long_docs.withColumn(
        "repeats", explode(sequence(lit(1), "repeats"))
    )
    return short_docs.union(exploded_docs).select(
        "doc_id", "token_ids", *(["decoded"] if decode else [])
    )


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids``, including special tokens. Null ids give empty text."""
    decoded = map_values(
        col("token_ids"), lambda: lambda ids: bpe.decode(ids or []), "string"
    )
    return encoded.withColumn("decoded", decoded)
