"""Tests for language identification, evaluated on held-out texts."""

import zlib

import numpy as np
import pytest

from skillweave.llm import language
from skillweave.llm.language import count_ngrams, fit_language_model, identify_languages
from skillweave.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_edge_case_text,
    make_documents_df,
    load_generated_rows,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import get_data_folder, collect_sorted_rows

# Synthetic languages; the last is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("en", "th an er on re in ed nd ha at en es"),
    ("de", "sch ung ei ch ge ver keit ä ö ü tz pf"),
    ("sr", "pre ko sta lj nj vo ić ža mi du"),
    ("sr", "пре ко ста љ њ во ић жа ми ду"),
]


def make_labeled_examples(doc_ids: range) -> list[tuple]:
    return [
        (
            n,
            generate_text(n, 30 + n % 50, LANGUAGE_SYLLABLES[n % 4][1]),
            LANGUAGE_SYLLABLES[n % 4][0],
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model():
    return fit_language_model(
        make_documents_df(make_labeled_examples(range(800))), max_texts_per_language=150
    )


def test_predicts_language_of_unseen_texts(model):
    predictions = collect_sorted_rows(
        identify_languages(
            make_documents_df(make_labeled_examples(range(1000, 1200))), model
        ),
        "lang",
        "lang_pred",
        "rejected",
    )
    assert all(label == predicted for label, predicted, _ in predictions)
    assert sum(rejected for *_, rejected in predictions) <= 10


def test_each_script_of_a_language_has_its_own_centroid(model):
    single_centroid_model = fit_language_model(
        make_documents_df(make_labeled_examples(range(800))), centroids_per_language=1
    )
    for _, text, _ in make_labeled_examples(range(1002, 1004)):
        assert model.predict(text)[1] > single_centroid_model.predict(text)[1] + 0.1


def test_rejects_unknown_language(model):
    predicted, score, rejected = model.predict(
        generate_text(1, 80, "κα λη μέ ρα σο φί ου τω")
    )
    assert rejected and predicted in model.languages and 0 <= score < 0.3


def test_model_depends_only_on_texts_and_languages(model):
    renumbered_df = make_documents_df(
        (-n, text, lang, "other")
        for n, text, lang in reversed(make_labeled_examples(range(800)))
    ).repartition(3)
    assert np.array_equal(
        fit_language_model(renumbered_df, max_texts_per_language=150).centroids,
        model.centroids,
    )


@pytest.mark.parametrize("slice_chars", [1, 2, 7])
def test_ngram_counts_are_independent_of_slice_size(monkeypatch, slice_chars):
    expected = count_ngrams(generate_edge_case_text(1, 300))
    monkeypatch.setattr(language, "_SLICE_CHARS", slice_chars)
    assert np.array_equal(count_ngrams(generate_edge_case_text(1, 300)), expected)
    assert count_ngrams("Ab, 12 c")[1].sum() == 6 + 5 + 4 + 3


def test_fit_and_predict_handle_edge_case_rows():
    predictions = identify_languages(
        make_edge_case_documents_df(), fit_language_model(make_edge_case_documents_df())
    )
    assert (
        sorted(collect_sorted_rows(predictions, "lang_pred"))
        == [("en",)] * (len(EDGE_CASE_ROWS) - 4) + [("und",)] * 4
    )
    assert set(
        collect_sorted_rows(
            predictions.filter("lang_pred = 'und'"), "score", "rejected", "kept"
        )
    ) == {(0.0, True, "theirs")}


def test_language_is_undetermined_without_letters_or_training_data(model):
    assert (
        model.predict("12 ² _ 😀")
        == fit_language_model(make_documents_df([])).predict("words")
        == ("und", 0.0, True)
    )
    assert identify_languages(make_documents_df([]), model).count() == 0


def test_breaks_ties_alphabetically():
    assert (
        fit_language_model(
            make_documents_df([(1, "same", "zz"), (2, "same", "aa")])
        ).predict("same")[0]
        == "aa"
    )


def test_holdout_accuracy_on_generated_corpus(spark):
    docs = load_generated_rows("documents")
    predictions = collect_sorted_rows(
        predicted_languages(spark, get_data_folder("sf0.01")),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(str(n).encode()) % 3 == 1) for n in sorted(docs)
    ]
    assert (
        np.mean(
            [
                docs[n]["lang"] == predicted
                for n, held_out, predicted in predictions
                if held_out
            ]
        )
        > 0.95
    )
