"""Count BPE tokens using a heap and a linked list, without materializing the token sequence.

A word starts as one symbol per byte. The lowest-ranked adjacent pair is popped and merged until no merges remain, so
the token count is the number of bytes minus the number of merges. This takes O(n log n) for a word of any length.
"""

import re
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

from pyspark.sql import DataFrame

from skillweave.llm.corpus import text_or_empty
from skillweave.llm.tasks import map_values
from skillweave.llm.vocabulary import (
    get_merge_pairs,
    read_bpe_definition,
    get_special_tokens,
    token_to_bytes,
)
from skillweave.llm.word_splitting import WordSplitter
from skillweave.operators.partitioning import spread_out

# Limits for the per-task cache of token counts for short words.
_MEMO_ENTRIES = 400_000
_MAX_CACHED_CHARS = 40


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the text's token count under a byte-level BPE ``tokenizer.json``, without a shuffle.

    No BOS or EOS token is added, and each special token in the text counts as one. Texts are never truncated; null or
    empty texts have 0 tokens. Among pairs of equal rank, the leftmost merges first. Every row is kept, including
    duplicates, and empty input produces empty output. An existing ``n_tokens`` column is replaced.
    """
    definition = read_bpe_definition(docs.sparkSession, tokenizer_path)
    splitter_config = definition["normalizer"], definition["pre_tokenizer"]
    special_re = re.compile(
        "|".join(
            map(
                re.escape, sorted(get_special_tokens(definition), key=len, reverse=True)
            )
        )
        or "(?!)"
    )
    word_suffix = definition["model"].get("end_of_word_suffix") or ""
    # Represent each byte of a symbol as one Latin-1 character.
    pairs = (
        tuple(token_to_bytes(part).decode("latin-1") for part in pair)
        for pair in get_merge_pairs(definition)
    )
    ranks = {pair: rank for rank, pair in enumerate(pairs)}

    def count_word_tokens(word: str) -> int:
        symbols = list(word.encode().decode("latin-1"))
        symbols[-1] += word_suffix
        return count_bpe_tokens(symbols, ranks)

    def make_counter() -> Callable[[str], int]:
        split = WordSplitter(*splitter_config).split
        cached_count = _BoundedCache(count_word_tokens).__getitem__

        def count_text_tokens(text: str) -> int:
            parts = special_re.split(text)
            return (
                len(parts)
                - 1
                + sum(sum(map(cached_count, split(part))) for part in parts)
            )

        return count_text_tokens

    # Fail fast on the driver, rather than in every task, if the splitter config is unsupported.
    make_counter()
    return spread_out(docs).withColumn(
        "n_tokens", map_values(text_or_empty(), make_counter, "bigint")
    )


def count_bpe_tokens(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Return the number of symbols left after all merges. Mutates ``symbols`` in place."""
    remaining = len(symbols)
    heap = [
        (rank, i)
        for i, rank in enumerate(map(ranks.get, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is a sentinel for both ends of the list. The right half of a merged pair is also set to None.
    symbols.append(None)
    prev_index = list(range(-1, remaining))
    next_index = list(range(1, remaining + 2))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        remaining -= 1
        if (rank := ranks.get((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return remaining


class _BoundedCache(dict):
    """A cache that memoizes a function for short strings and is cleared when full."""

    def __init__(self, func: Callable[[str], int]):
        super().__init__()
        self._function = func

    def __missing__(self, key: str) -> int:
        value = self._function(key)
        if len(key) <= _MAX_CACHED_CHARS:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value
