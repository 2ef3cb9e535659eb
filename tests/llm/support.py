"""Small test corpora and brute-force reference implementations of the operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skillweave.llm.corpus import DOCUMENT_COLUMNS
from tests.support import find_connected_components, get_data_folder, make_df

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key size shard slot start rank digest copy copies rate identity first shuffle_key kept score rejected "
    "is_toxic n_tokens n_words repeats leader node rule rules failed_rule token_ids _ a.b"
).split()

# Scripts, combining marks, whitespace, contractions and special tokens on which tokenizers tend to disagree.
EDGE_CASE_FRAGMENTS = [
    *"aab  \n\n\t\r'''sStTlld019.,!-_<>|",
    *"éßİıΣςǅﬁ²½Ⅷ中文かなहिन्दी😀",
    *"\u200d\u0301\u0323\u00a0\u0085\u2028\u3000\u180e\u001c\u0000\ufeff\ufffd\U0001d400",
    *(
        "'ll",
        "'re",
        "'ve",
        " the",
        "ΟΔΟΣ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
    ),
]


def generate_text(
    seed: object, num_words: int, syllables: str = "th an er on re in ed nd ha at en es"
) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def generate_edge_case_text(seed: int, num_fragments: int) -> str:
    """Concatenate a random sample of ``EDGE_CASE_FRAGMENTS``."""
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


def make_documents_df(rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, filling omitted columns with nulls."""
    return make_df(DOCUMENT_COLUMNS, rows)


# Nulls in every column, blank and very long texts, duplicate rows, and one ID with two texts.
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, generate_text("no id", 40), "en", "web", None),
    (1, None, "en", "web", 5),
    (2, "", None, "web", 0),
    (3, " \n\t", "en", None, 3),
    (4, generate_text("repeated", 50), "en", "web", 1),
    (4, generate_text("repeated", 50), "en", "web", 1),
    (4, generate_text("same id", 50), "en", "books", 1),
    (-5, generate_text("repeated", 50), "en", "books", 1),
    (2**62, generate_text("long", 60_000), "en", "books", 1),
    (2**62, generate_text("long", 60_000), "en", "books", 1),
]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column set to "theirs" for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return docs.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents_df() -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with the conflicting columns added."""
    return with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS))


def load_generated_rows(table: str, folder: str = "sf0.01") -> dict[int, dict]:
    """Load the rows of a generated table, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(
            f"{get_data_folder(folder)}/{table}.parquet"
        ).to_pylist()
    }


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_similar_pairs(
    texts: list[str | None], shingle_words: int = 5, threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each text pair at or above the threshold, keyed by index pair."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(1, len(words) - shingle_words + 1))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    candidate_pairs = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }
    scores = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in candidate_pairs
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def brute_force_clusters(
    texts: list[str | None], **similarity_options: float
) -> list[tuple[int, int, int, int]]:
    """Return (index, smallest index in the cluster, cluster size, node degree) for each text."""
    edges = brute_force_similar_pairs(texts, **similarity_options)
    degrees = Counter(node for pair in edges for node in pair)
    clusters = find_connected_components(
        [*edges, *((index,) for index in range(len(texts)))]
    )
    return [
        (index, min(cluster), len(cluster), degrees[index])
        for cluster in clusters
        for index in cluster
    ]
