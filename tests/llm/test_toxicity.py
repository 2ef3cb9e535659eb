"""Tests for the toxicity classifier chain, evaluated on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from skillweave.llm import toxicity
from skillweave.llm.corpus import read_documents, read_labels
from skillweave.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from skillweave.llm.queries import toxicity_scores
from skillweave.llm.toxicity import ToxicityChain, fit_toxicity_chain, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_generated_rows,
    make_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_folder, make_df, collect_sorted_rows

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def make_labeled_example(seed: int) -> tuple[str, int, int, int]:
    # The abusive words are made up for the test.
    rng = random.Random(seed)
    insult = rng.random() < 0.15
    threat = rng.random() < 0.1
    toxic_terms = [
        rng.choice(["Blorp", "snarfle"]) + rng.choice(["", "s", "ish"])
    ] * insult + ["zonk you"] * threat
    return (
        " ".join([generate_text(seed, rng.randint(10, 80)), *toxic_terms]),
        int(insult),
        int(threat),
        int(insult or threat),
    )


@pytest.fixture(scope="module")
def chain():
    rows = [(doc_id, *make_labeled_example(doc_id)) for doc_id in range(600)]
    return fit_toxicity_chain(
        make_documents_df(row[:2] for row in rows),
        make_df(LABEL_SCHEMA, [(r[0], *r[2:]) for r in rows]),
        CATEGORIES,
    )


def test_predicts_every_category_on_unseen_texts(chain):
    scored_df = score_toxicity(
        make_documents_df((n, make_labeled_example(n)[0]) for n in range(1000, 1300)),
        chain,
    )
    for doc_id, *scores, is_toxic in collect_sorted_rows(
        scored_df, "doc_id", "insult_score", "threat_score", "toxic_score", "is_toxic"
    ):
        assert (
            tuple(round(score) for score in scores) == make_labeled_example(doc_id)[1:]
            and is_toxic == make_labeled_example(doc_id)[3]
        )


def test_last_classifier_depends_on_earlier_predictions(chain):
    assert min(chain.links[-1][-2:]) > 1
    ablated_chain = ToxicityChain(
        chain.categories, chain.vocabulary, (None, None, chain.links[-1])
    )
    assert (
        ablated_chain.probabilities("zonk you")[-1]
        < 0.5
        < chain.probabilities("zonk you")[-1]
    )


def test_later_classifiers_train_on_out_of_fold_predictions(monkeypatch):
    fits = []

    def fit_logistic_spy(features, labels, lasso):
        fits.append((features, labels, fit_logistic(features, labels, lasso)))
        return fits[-1][2]

    monkeypatch.setattr(toxicity, "fit_logistic", fit_logistic_spy)
    docs, labels = make_documents_df(
        (n, make_labeled_example(n)[0]) for n in range(200)
    ), make_df(LABEL_SCHEMA, [(n, *make_labeled_example(n)[1:]) for n in range(200)])
    fit_toxicity_chain(docs, labels, ["insult", "toxic"], max_training_rows=150)
    _, *fold_fits, (last_features, _, _) = fits
    chained_predictions = last_features.times(np.eye(last_features.shape[1])[-1])
    assert (
        len(chained_predictions) == 150
        and (sum(np.isnan(labels) for _, labels, _ in fold_fits) == 1).all()
    )
    for features, labels, weights in fold_fits:
        assert chained_predictions[np.isnan(labels)] == pytest.approx(
            sigmoid(features.times(weights))[np.isnan(labels)]
        )


def test_long_text_is_scored_without_truncation(chain):
    long_text = generate_text("long", 100_000)
    assert (
        chain.probabilities(long_text)[1] * 20
        < chain.probabilities(long_text + " zonk you")[1]
    )


def test_scores_all_edge_case_rows(chain):
    scored_df = score_toxicity(make_edge_case_documents_df(), chain)
    assert collect_sorted_rows(scored_df, "is_toxic", "kept") == [
        (False, "theirs")
    ] * len(EDGE_CASE_ROWS)
    assert (
        collect_sorted_rows(scored_df.filter("doc_id IN (1, 2, 3)"), "toxic_score")
        == [(0.0,)] * 3
    )
    assert score_toxicity(make_documents_df([]), chain).count() == 0


def test_training_handles_edge_case_labels():
    labels = make_df(
        LABEL_SCHEMA,
        [
            (None, 1, 1, 1),
            (4, 0, None, 0),
            (4, 1, None, None),
            (1, 0, 0, 0),
            (77, 1, 1, 1),
        ],
    )
    model = fit_toxicity_chain(
        make_edge_case_documents_df(), with_conflicting_columns(labels), CATEGORIES
    )
    assert [classifier is not None for classifier in model.links] == [
        True,
        False,
        False,
    ]


def test_empty_training_set_gives_zero_probabilities():
    assert fit_toxicity_chain(
        make_documents_df([]), make_df(LABEL_SCHEMA, []), CATEGORIES
    ).probabilities("zonk you") == [0, 0, 0]


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.random((300, 4))
    labels = (rng.random(300) < sigmoid(dense @ [3, -3, 0, 0])).astype(float)
    empty = np.zeros(0, int)
    weights = fit_logistic(
        SparseMatrix(empty, empty, empty, (300, 0)).beside(dense),
        labels,
        np.full(4, 3.0),
        1.0,
    )
    gradient = dense.T @ (sigmoid(dense @ weights) - labels) + weights
    assert gradient[weights != 0] == pytest.approx(
        -3 * np.sign(weights[weights != 0]), abs=1e-3
    )
    assert (abs(gradient[weights == 0]) <= 3).all()


def test_held_out_precision_and_recall_on_generated_corpus(spark):
    docs = read_documents(spark, get_data_folder("sf0.1"))
    labels = read_labels(spark, get_data_folder("sf0.1"))
    is_held_out = xxhash64("text") % 4 == 0
    model = fit_toxicity_chain(
        docs.filter(~is_held_out),
        labels.selectExpr("*", "quality = 0 AS spam"),
        ["spam", "toxic"],
    )
    outcomes = collect_sorted_rows(
        score_toxicity(docs.filter(is_held_out), model).join(labels, "doc_id"),
        "toxic",
        "is_toxic",
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, True), (1, False), (0, True)]
    )
    assert (
        true_positives / (true_positives + false_positives) > 0.9
        and true_positives / (true_positives + false_negatives) > 0.7
    )


def test_query_scores_every_document(spark):
    predictions = dict(
        collect_sorted_rows(
            toxicity_scores(spark, get_data_folder("sf0.01")), "doc_id", "is_toxic"
        )
    )
    labels = load_generated_rows("labels")
    assert predictions.keys() == load_generated_rows("documents").keys()
    assert sum(
        predictions[doc_id] == row["toxic"] for doc_id, row in labels.items()
    ) > 0.95 * len(labels)
