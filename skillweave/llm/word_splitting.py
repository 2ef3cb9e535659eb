"""Normalization and pre-tokenization for a byte-level tokenizer, as configured in its definition file.

Python's string functions apply these rules several times faster than the ``tokenizers`` library, but the two use
different Unicode versions. Text with characters that may differ between versions falls back to the library.
"""

import json
import unicodedata
from collections.abc import Callable
from functools import partial
from typing import Any

import regex
from tokenizers import Tokenizer

from skillweave.llm.vocabulary import BYTE_LEVEL_PATTERN, token_to_bytes


class WordSplitter:
    """Splits text that has no special tokens into words. Raises ``ValueError`` for unsupported configurations."""

    def __init__(
        self, normalizer: dict[str, Any] | None, pre_tokenizer: dict[str, Any] | None
    ):
        self._steps = [
            _build_normalizer(step) for step in _get_steps(normalizer, "normalizers")
        ]
        self._find_words = regex.compile(
            _get_word_pattern(_get_steps(pre_tokenizer, "pretokenizers"))
        ).findall
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        config = {
            "normalizer": normalizer,
            "pre_tokenizer": pre_tokenizer,
            "model": empty_model,
        }
        self._library = Tokenizer.from_str(json.dumps(config))

    def split(self, text: str) -> list[str]:
        """Normalize the text and return its words in order."""
        if text.isascii() or all(map(_is_unicode_stable, set(text))):
            for step in self._steps:
                text = step(text)
            return self._find_words(text)
        if self._steps:
            text = self._library.normalizer.normalize_str(text)
        return [
            token_to_bytes(word).decode()
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _is_unicode_stable(character: str) -> bool:
    """Return whether a character is handled identically across Unicode versions.

    This covers characters assigned as of Unicode 3.2, plus symbols and punctuation, which no rule changes.
    """
    return (
        unicodedata.ucd_3_2_0.category(character) != "Cn"
        or unicodedata.category(character)[0] in "SP"
    )


def _get_steps(
    config: dict[str, Any] | None, sequence_key: str
) -> list[dict[str, Any]]:
    return config.get(sequence_key, [config]) if config else []


def _build_normalizer(step: dict[str, Any]) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # Unlike str.lower(), the tokenizers library does not apply the Greek final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"Unknown normalisation: {step}")


def _get_word_pattern(steps: list[dict[str, Any]]) -> str:
    match steps:
        case [
            {"type": "ByteLevel", "add_prefix_space": False, **options}
        ] if options.get("use_regex", True):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"Unknown way of splitting words: {steps}")
