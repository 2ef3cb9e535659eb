"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from skillweave.llm import queries
from skillweave.llm.corpus import DOCUMENT_COLUMNS, read_documents
from skillweave.llm.vocabulary import resolve_tokenizer_path
from skillweave.storage.scratch import CHECKPOINT_SETTING, materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    brute_force_clusters,
    make_documents_df,
    load_generated_rows,
    sha256,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows, setting


def collect_stage_outputs(spark, docs, folder: str) -> list[list[tuple]]:
    results = []
    for _, stage in STAGES:
        assert docs.dtypes == list(DOCUMENT_COLUMNS.items())
        docs = materialize(stage(spark, with_conflicting_columns(docs), folder))
        results.append(collect_sorted_rows(docs))
    return results


def test_pipeline_end_to_end_on_generated_corpus(spark, tmp_path):
    folder = get_data_folder("sf0.01")
    labels = load_generated_rows("labels")
    filtered, exact_deduped, near_deduped, mixed, encoded = collect_stage_outputs(
        spark, read_documents(spark, folder), folder
    )

    retained_ids = {row[0] for row in filtered}
    confusion_matrix = Counter(
        (row["toxic"], doc_id in retained_ids) for doc_id, row in labels.items()
    )
    assert (
        confusion_matrix[0, False] <= 0.01 * confusion_matrix[0, True]
        and confusion_matrix[1, True] <= 0.25 * confusion_matrix[1, False]
    )
    assert exact_deduped == sorted({row[1]: row for row in filtered}.values())
    assert near_deduped == sorted(
        {
            exact_deduped[representative]
            for _, representative, *_ in brute_force_clusters(
                [row[1] for row in exact_deduped]
            )
        }
    )
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and len(mixed) == pytest.approx(
        len(near_deduped), rel=0.15
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    expected_token_ids = [
        tokenizer.encode(row[1], add_special_tokens=False).ids for row in mixed
    ]
    assert encoded == [
        (row[0], token_ids, len(token_ids), sha256(row[1]))
        for row, token_ids in zip(mixed, expected_token_ids, strict=True)
    ]
    with setting(CHECKPOINT_SETTING, str(tmp_path)):
        assert collect_sorted_rows(run(spark, folder)) == encoded
    assert len(list(tmp_path.glob("*/table-*"))) == 1


@pytest.mark.parametrize(
    ("name", "count"),
    [("toxicity", 11), ("exact_dedup", 6), ("near_dedup", 5), ("bpe_encoding", 11)],
)
def test_stage_handles_edge_case_rows(spark, name, count):
    # Replace letters with digits so that no text resembles the generated toxic content.
    letters_to_digits = str.maketrans("thaneroids", "0123456789")
    docs = with_conflicting_columns(
        make_documents_df(
            (row[0], row[1] and row[1].translate(letters_to_digits), *row[2:])
            for row in EDGE_CASE_ROWS
        )
    )
    assert (
        len(
            collect_sorted_rows(
                dict(STAGES)[name](spark, docs, get_data_folder("sf0.001"))
            )
        )
        == count
    )


def test_mixing_returns_only_input_rows(spark):
    mixed = collect_sorted_rows(
        dict(STAGES)["mixing"](
            spark,
            with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS)),
            get_data_folder("sf0.001"),
        )
    )
    assert mixed and set(mixed) <= set(EDGE_CASE_ROWS)


def test_all_stages_handle_empty_input(spark):
    assert collect_stage_outputs(
        spark, make_documents_df([]), get_data_folder("sf0.001")
    ) == [[]] * len(STAGES)
