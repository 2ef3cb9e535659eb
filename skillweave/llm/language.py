"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Spherical k-means (Dhillon
and Modha, 2001) fits a few centroids per language to cover dissimilar registers and scripts. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if its distance to that centroid exceeds
that of nearly all training texts in the language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, create_map, lit

from skillweave.llm.corpus import deterministic_uniform, text_or_empty, with_fields
from skillweave.llm.tasks import map_rows, map_values
from skillweave.operators.partitioning import spread_out
from skillweave.operators.ranking import top_per_key

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_HASH_BITS = 15
_DIMENSIONS = 2**_HASH_BITS
# Multiplicative hashing constant: an odd number close to 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_CHARS = 2**20
_KMEANS_PASSES = 10

# The model is sent to every task. This many centroids take 128 MB.
MAX_CENTROIDS = 1_024

Vector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: str) -> Vector:
    """Return the hash buckets of a text's character n-grams and their counts.

    The text is lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
    """
    padded = f" {text.lower()} "
    counts = np.zeros(_DIMENSIONS, np.int64)
    overlap = np.zeros(0, np.uint32)
    for start in range(0, len(padded), _SLICE_CHARS):
        slice_codes = np.frombuffer(
            padded[start : start + _SLICE_CHARS].encode("utf-32-le"), "<u4"
        )
        codes = np.concatenate([overlap, slice_codes])
        is_separator = (codes < ord("a")) | ((codes > ord("z")) & (codes < 128))
        codes[is_separator] = ord(" ")
        codes = np.delete(
            codes, np.flatnonzero(is_separator[1:] & is_separator[:-1]) + 1
        )
        hashes = np.zeros(len(codes) + 1, np.uint32)
        buckets = []
        for offset in range(min(_LONGEST_NGRAM, len(codes))):
            hashes = (hashes[:-1] + codes[offset:]) * _MULTIPLIER
            # Skip n-grams that end within the overlap; they were counted in the previous slice.
            buckets.append(hashes[max(0, len(overlap) - offset) :] >> (32 - _HASH_BITS))
        np.add.at(counts, np.concatenate(buckets), 1)
        overlap = codes[1 - _LONGEST_NGRAM :]
    nonzero_buckets = np.flatnonzero(counts > 0)
    return nonzero_buckets, counts[nonzero_buckets]


def _unit_vector(text: str, idf: np.ndarray) -> Vector:
    buckets, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, weights / np.linalg.norm(weights)


def _cosines(vector: Vector, centroids: np.ndarray) -> np.ndarray:
    buckets, weights = vector
    return weights @ centroids.take(buckets, axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm ``centroids``, one per column, each with a language and a cosine distance threshold for rejection."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: tuple[float, ...]

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, the cosine similarity, and whether the text is rejected."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        similarities = _cosines(_unit_vector(text, self.idf), self.centroids)
        nearest = int(similarities.argmax())
        score = min(1.0, round(float(similarities[nearest]), 6))
        return self.languages[nearest], score, 1 - score > self.radii[nearest]


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_texts_per_language: int = 2_000,
    coverage: float = 0.995,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and a ``text`` containing a letter. Other columns are ignored.

    Document frequencies are computed over all such rows. Each language is clustered in a single task, using a
    hash-based sample of at most ``max_texts_per_language`` distinct, untruncated texts. Its rejection radius is the
    ``coverage`` quantile of their distances to the nearest centroid. With no eligible rows, the model has no languages.
    Raises ``ValueError`` if the languages would need more than ``MAX_CENTROIDS`` centroids in total.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    )
    max_languages = MAX_CENTROIDS // centroids_per_language
    text_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer centroids each."
        )
    idf = _compute_idf(spread_out(labelled.select("text")))

    def fit_centroids(rows: Iterator[tuple]) -> Iterator[tuple]:
        for language, language_rows in groupby(rows, itemgetter(0)):
            vectors = [_unit_vector(text, idf) for _, text in language_rows]
            centroids = _spherical_kmeans(vectors, centroids_per_language)
            distances = [1 - _cosines(vector, centroids).max() for vector in vectors]
            radius = np.quantile(distances, coverage, method="higher")
            for index, centroid in enumerate(centroids.T):
                yield language, index, float(radius) + 1e-6, centroid.tobytes()

    sample = _sample(labelled, text_counts, max_texts_per_language)
    fitted = sorted(
        map_rows(
            sample,
            fit_centroids,
            "lang string, number int, radius double, centroid binary",
        ).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in fitted), np.float32
    ).reshape(-1, _DIMENSIONS)
    return LanguageModel(
        idf,
        centroids.T.copy(),
        tuple(row.lang for row in fitted),
        tuple(row.radius for row in fitted),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the columns ``lang_pred`` (nearest language), ``score`` (cosine similarity, 0 to 1) and ``rejected``.

    A rejected text is too far from every centroid for ``lang_pred`` to be reliable. Texts that are null or contain no
    letters are labelled ``und``, scored 0 and rejected, as are all texts if the model has no languages. Ties go to the
    language that sorts first. Only ``text`` is read, and it is never truncated. All rows are preserved, including
    duplicates, and empty input gives empty output. The new columns overwrite existing ones with the same names.
    """
    prediction = map_values(
        text_or_empty(),
        lambda: model.predict,
        "lang_pred string, score double, rejected boolean",
    )
    return with_fields(spread_out(docs), prediction)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF per bucket. Counts are pre-aggregated per task; an extra bucket counts all texts."""

    def count_doc_freqs(rows: Iterator[tuple]) -> Iterator[tuple]:
        doc_freqs = np.zeros(_DIMENSIONS + 1, np.int64)
        for (text,) in rows:
            doc_freqs[count_ngrams(text)[0]] += 1
            doc_freqs[-1] += 1
        nonzero_buckets = np.flatnonzero(doc_freqs)
        return zip(
            nonzero_buckets.tolist(), doc_freqs[nonzero_buckets].tolist(), strict=True
        )

    totals = (
        map_rows(texts, count_doc_freqs, "bucket int, texts bigint")
        .groupBy("bucket")
        .sum("texts")
        .toArrow()
    )
    doc_freqs = np.zeros(_DIMENSIONS + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample(
    labelled: DataFrame, text_counts: Sequence[tuple[str, int]], limit: int
) -> DataFrame:
    """Sample the first ``limit`` distinct texts per language by hash, grouped by language and in hash order.

    The approximate ``text_counts`` are only used to filter out texts far beyond the limit before the shuffle.
    """
    fraction = lit(1.0)
    if text_counts:
        fractions = create_map(
            *(
                lit(item)
                for lang, n in text_counts
                for item in (lang, (1.3 * limit + 50) / n)
            )
        )
        fraction = fractions[col("lang")]
    sample = labelled.filter(deterministic_uniform("text") < fraction).distinct()
    return top_per_key(
        sample, ["lang"], ["shiftrightunsigned(xxhash64(text), 1)", "text"], limit
    ).select("lang", "text")


def _spherical_kmeans(vectors: Sequence[Vector], count: int) -> np.ndarray:
    """Fit up to ``count`` unit-norm centroids and return them as columns.

    Clusters are initialised from an even split so that an outlier cannot seed its own cluster.
    """
    assignments = np.arange(len(vectors)) % count
    for _ in range(_KMEANS_PASSES):
        sums = np.zeros((_DIMENSIONS, assignments.max() + 1), np.float32)
        for (buckets, weights), cluster in zip(vectors, assignments, strict=True):
            sums[buckets, cluster] += weights
        centroids = sums / np.linalg.norm(sums, axis=0)
        nearest = [_cosines(vector, centroids).argmax() for vector in vectors]
        prev_assignments = assignments
        assignments = np.unique(nearest, return_inverse=True)[1]
        if np.array_equal(prev_assignments, assignments):
            break
    return centroids
