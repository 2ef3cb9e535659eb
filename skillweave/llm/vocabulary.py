"""Utilities for reading the vocabulary files of the ``tokenizers`` library."""

import json
import os
from typing import Any

from pyspark.sql import SparkSession

from skillweave.storage import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern for byte-level tokenizers. Consuming whitespace in chunks gives the same matches, but
# prevents a stack overflow in the regex engine on very long whitespace runs.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{500}(?=\s\s))*\s+(?!\S)|\s+"

# Printable bytes are encoded as themselves in a vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 0x100)
)

# BPE model options that affect merging and are not implemented by these operators.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return f"{folder.rstrip('/')}/{name}"


def read_bpe_definition(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read and validate a BPE ``tokenizer.json``. A path without a scheme is local to the machine submitting the job.

    The file is read once on the driver. Tasks are serialized with the data they need, so executors need no copy.
    """
    definition = json.loads(
        files.read_text(
            spark, path if "://" in path else f"file://{os.path.abspath(path)}"
        )
    )
    model = definition["model"]
    if model.get("type") != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(f"Not a plain BPE model: {path}")
    for token in definition["added_tokens"]:
        if any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"The added token {token['content']} is not matched literally: {path}"
            )
    return definition


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def get_merge_pairs(definition: dict[str, Any]) -> list[tuple[str, str]]:
    """Return the BPE merge pairs, highest priority first. Older files store each pair as a space-separated string."""
    return [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in definition["model"]["merges"]
    ]


def get_special_tokens(definition: dict[str, Any]) -> dict[str, int]:
    """Map each special token (a string that is always encoded as a single token) to its id."""
    return {token["content"]: token["id"] for token in definition["added_tokens"]}
