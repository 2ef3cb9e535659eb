"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a linear model over the text features and the predicted probabilities of all earlier categories.
Training uses out-of-fold predictions for those probabilities, so later models learn how reliable earlier ones are
on unseen text.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from skillweave.concurrency import map_concurrently
from skillweave.llm.corpus import (
    read_documents,
    read_labels,
    text_or_empty,
    with_fields,
)
from skillweave.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from skillweave.llm.tasks import map_rows, map_values
from skillweave.operators.partitioning import spread_out
from skillweave.operators.ranking import top_per_key
from skillweave.storage.scratch import materialize

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s.,]+")
# Word prefixes of these lengths are counted as stems, so learned weights generalize across inflections.
_STEM_LENGTHS = (4, 6)

# Feature selection thresholds. Lift is a term's document frequency rate in a category relative to that outside it.
_MIN_LIFT = 3.0
_MIN_G_STATISTIC = 10.0
_L1_PENALTY = 0.5

# Sentinel holdout fold for the final models, which train on all folds.
_NO_FOLD = -1


def count_terms(text: str) -> Counter[str]:
    """Count the occurrences of each case-folded word, stem and symbol sequence."""
    tokens = _TOKEN_PATTERN.findall(text.casefold())
    counts = Counter(tokens)
    for length in _STEM_LENGTHS:
        counts.update([token[:length] for token in tokens if len(token) > length])
    return counts


def _vectorize(
    text: str, vocabulary: Mapping[str, int]
) -> tuple[list[int], np.ndarray, list[float]]:
    """Return vocabulary indices, log-scaled counts and dense features (intercept, total and distinct term counts)."""
    counts = count_terms(text)
    known_terms = sorted(counts.keys() & vocabulary.keys())
    dense = [1.0, np.log1p(counts.total()) / 10, np.log1p(len(counts)) / 10]
    return (
        [vocabulary[term] for term in known_terms],
        np.log1p([counts[term] for term in known_terms]),
        dense,
    )


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain. Each link holds the weights for the terms, dense features and earlier categories.

    A category with no positive examples has ``None`` as its link and always gets probability 0.
    """

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    links: tuple[np.ndarray | None, ...]

    def probabilities(self, text: str) -> list[float]:
        """Predict the probability of each category, in chain order. Blank text scores 0 for all categories."""
        if not text.strip():
            return [0.0] * len(self.links)
        columns, values, inputs = _vectorize(text, self.vocabulary)
        for weights in self.links:
            logit = (
                -np.inf
                if weights is None
                else weights[columns] @ values
                + weights[len(self.vocabulary) :] @ inputs
            )
            inputs.append(float(sigmoid(logit)))
        return inputs[-len(self.links) :]


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    num_folds: int = 3,
    max_training_rows: int = 25_000,
    max_terms: int = 1_500,
) -> ToxicityChain:
    """Fit a chain over ``categories``, in order. ``labels`` has ``doc_id`` and a 0/1 or boolean column per category.

    Training uses the full text of up to ``max_training_rows`` labelled ids, sampled by hash. Spark counts the terms
    and selects up to ``max_terms`` per model; only the selected terms' counts are collected to the driver.

    A null label excludes the row from that category only, and null ids never match. Identical texts are deduplicated,
    so each is in a single fold. Conflicting labels resolve to positive; an id with several texts uses the greatest.
    """
    if not categories or num_folds < 2:
        raise ValueError("A chain needs a category and at least two folds.")
    sample = materialize(
        _build_training_sample(docs, labels, categories, num_folds, max_training_rows)
    )
    selected_terms = _select_terms(sample, len(categories), num_folds, max_terms)
    vocabulary = {
        term: index
        for index, term in enumerate(sorted(set().union(*selected_terms.values())))
    }
    term_matrix, inputs, targets, fold_ids = _collect_features(
        sample, vocabulary, len(categories)
    )

    def fit_link(
        link: int, holdout_fold: int, dense: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit one link without the holdout fold and return its weights and predicted probabilities for all rows."""
        features = term_matrix.only_columns(
            [vocabulary[term] for term in selected_terms[link, holdout_fold]]
        ).beside(dense)
        l1_penalties = np.where(
            np.arange(features.shape[1]) < len(vocabulary), _L1_PENALTY, 0.0
        )
        weights = fit_logistic(
            features,
            np.where(fold_ids == holdout_fold, np.nan, targets[:, link]),
            l1_penalties,
        )
        return weights, sigmoid(features.times(weights))

    links = []
    for link in range(len(categories)):
        has_positives = np.any(targets[:, link] == 1)
        links.append(fit_link(link, _NO_FOLD, inputs)[0] if has_positives else None)
        out_of_fold = np.zeros(len(fold_ids))
        if has_positives and link + 1 < len(categories):
            for fold in range(num_folds):
                out_of_fold = np.where(
                    fold_ids == fold, fit_link(link, fold, inputs)[1], out_of_fold
                )
        inputs = np.column_stack([inputs, out_of_fold])
    return ToxicityChain(tuple(categories), vocabulary, tuple(links))


def fit_chain_from_labels(spark: SparkSession, folder: str) -> ToxicityChain:
    """Fit a chain for ``spam`` (low quality) followed by ``toxic``, using the documents and labels in ``folder``."""
    labels = read_labels(spark, folder).selectExpr(
        "doc_id", "quality = 0 AS spam", "toxic"
    )
    return fit_toxicity_chain(read_documents(spark, folder), labels, ["spam", "toxic"])


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    *,
    threshold: float = 0.5,
    reject_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``<category>_score`` column per category and an ``is_toxic`` flag, without a shuffle.

    A document is toxic if any category in ``reject_on`` (default: the last in the chain) reaches the threshold.
    Text is never truncated; null or blank text scores 0. All rows are preserved, including duplicates and null ids,
    and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    result_type = ", ".join(
        f"`{category}_score` double" for category in chain.categories
    )
    scores = map_values(
        text_or_empty(),
        lambda: lambda text: tuple(chain.probabilities(text)),
        result_type,
    )
    reject_scores = [
        col(f"`{category}_score`") for category in reject_on or chain.categories[-1:]
    ]
    return with_fields(spread_out(docs), scores).withColumn(
        "is_toxic", array_max(array(*reject_scores)) >= threshold
    )


def _build_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int,
    limit: int,
) -> DataFrame:
    """Sample up to ``limit`` distinct texts, each with a ``fold`` and a ``targets`` array."""
    label_array = array(
        *(F.max(labels[category].cast("double")) for category in categories)
    ).alias("targets")
    labelled = (
        labels.groupBy("doc_id")
        .agg(label_array)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = top_per_key(texts, ["doc_id"], ["text DESC"], 1)
    targets = array(
        *(F.max(col("targets")[link]) for link in range(len(categories)))
    ).alias("targets")
    return (
        deduplicated.groupBy("text")
        .agg(targets)
        .withColumn("fold", pmod(F.hash("text"), lit(num_folds)))
    )


def _select_terms(
    sample: DataFrame, num_links: int, num_folds: int, limit: int
) -> dict[tuple[int, int], list[str]]:
    """Select the top terms by G statistic for each model, keyed by (link, holdout fold)."""
    models = [
        (link, holdout_fold)
        for link in range(num_links)
        for holdout_fold in range(_NO_FOLD, num_folds if link + 1 < num_links else 0)
    ]

    def count_label(link: int, holdout_fold: int, label: int) -> Column:
        return count_if((col("targets")[link] == label) & (col("fold") != holdout_fold))

    count_exprs = [
        array(count_label(*model, 1), count_label(*model, 0)).alias(f"model_{n}")
        for n, model in enumerate(models)
    ]
    totals = sample.agg(*count_exprs).first()

    def extract_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (list(count_terms(text)), targets, fold) for text, targets, fold in rows
        )

    tokenized = map_rows(
        spread_out(sample),
        extract_terms,
        "terms array<string>, targets array<double>, fold int",
    )
    term_counts = (
        tokenized.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(*count_exprs, count("*").alias("texts"))
    )
    g_statistics = array(
        *(
            _g_statistic(col(name)[0], col(name)[1], *total)
            for name, total in totals.asDict().items()
        )
    )
    scored = term_counts.filter("texts > 1").select(
        "term", posexplode(g_statistics).alias("model", "evidence")
    )
    significant_terms = materialize(scored.filter(col("evidence") >= _MIN_G_STATISTIC))

    def get_top_terms(model_index: int) -> list[str]:
        ranked = significant_terms.filter(col("model") == model_index).orderBy(
            desc("evidence"), "term"
        )
        return [row.term for row in ranked.take(limit)]

    return dict(
        zip(models, map_concurrently(get_top_terms, range(len(models))), strict=True)
    )


def _g_statistic(
    positive_freq: Column, negative_freq: Column, num_positives: int, num_negatives: int
) -> Column:
    """Compute a term's G statistic from its per-class document frequencies, or null if its lift is too low."""
    if not num_positives or not num_negatives:
        return lit(None).cast("double")
    pooled_rate = (positive_freq + negative_freq) / (num_positives + num_negatives)

    def score_cell(observed: Column, class_size: int) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (pooled_rate * class_size))
        ).otherwise(0.0)

    has_lift = (
        positive_freq / num_positives >= _MIN_LIFT * negative_freq / num_negatives
    )
    return when(
        has_lift,
        score_cell(positive_freq, num_positives)
        + score_cell(negative_freq, num_negatives),
    )


def _collect_features(
    sample: DataFrame, vocabulary: Mapping[str, int], num_links: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray, np.ndarray]:
    """Collect the term matrix, dense features, targets and fold ids, in a row order independent of partitioning."""

    def vectorize_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((*_vectorize(text, vocabulary), *rest) for text, *rest in rows)

    schema = "columns array<int>, values array<double>, dense array<double>, targets array<double>, fold int, id bigint"
    table = (
        map_rows(
            spread_out(sample).withColumn("id", xxhash64("text")),
            vectorize_rows,
            schema,
        )
        .toArrow()
        .sort_by("id")
    )
    columns, values, dense, targets = (
        pc.list_flatten(column).to_numpy() for column in table.columns[:4]
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    num_dense_features = len(_vectorize("", {})[2])
    term_matrix = SparseMatrix(rows, columns, values, (table.num_rows, len(vocabulary)))
    return (
        term_matrix,
        dense.reshape(-1, num_dense_features),
        targets.reshape(-1, num_links),
        table["fold"].to_numpy(),
    )
