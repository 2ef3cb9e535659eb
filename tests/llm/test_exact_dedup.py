"""Tests for exact deduplication against a reference that groups by full text."""

import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col

from skillweave.llm.corpus import keyed_texts
from skillweave.llm.exact_dedup import (
    BASE,
    MODULUS,
    find_exact_duplicates,
    fingerprint_texts,
)
from skillweave.llm.queries import SQL_FOLDER, exact_duplicates
from tests.llm.support import (
    generate_edge_case_text,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def compute_expected_dedup_rows(texts: list[str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**15])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(chunk_bytes):
    texts = [generate_edge_case_text(seed, 20 * seed).encode() for seed in range(8)]
    docs = make_documents_df([(n, text.decode()) for n, text in enumerate(texts)] * 3)
    result = fingerprint_texts(
        keyed_texts(docs).withColumn("text", col("text").cast("binary")), chunk_bytes
    )
    hashes = [
        sum(byte * pow(BASE, offset, MODULUS) for offset, byte in enumerate(text))
        % MODULUS
        for text in texts
    ]
    expected = [(n, 3, len(text), hashes[n]) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(
            result, "row_key.doc_id", "repeats", "n_bytes", "fingerprint"
        )
        == expected
    )


def test_colliding_fingerprints_do_not_merge_different_texts():
    rng = random.Random(0)
    texts = ["same start " + "".join(rng.choices("ab", k=3)) for _ in range(60)]
    result = find_exact_duplicates(
        make_documents_df(enumerate(texts)), chunk_bytes=4, modulus=3
    )
    assert_same_rows(
        result.per_row().select(COLUMNS), compute_expected_dedup_rows(texts)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_handles_hot_key_and_nearly_identical_texts(monkeypatch, broadcast_limit):
    monkeypatch.setattr("skillweave.llm.key_join.MAX_BROADCAST_KEYS", broadcast_limit)
    texts = (
        ["hot" * 30] * 500
        + ["é", "e\u0301", "É", "é ", "a", "a\0", "\0"]
        + [str(n // 2) for n in range(600)]
    )
    result = find_exact_duplicates(make_documents_df(enumerate(texts)), chunk_bytes=16)
    assert_same_rows(
        result.per_row().select(COLUMNS), compute_expected_dedup_rows(texts)
    )
    assert_same_rows(
        result.survivors().select("doc_id", "text"),
        [(n, texts[n]) for n, *_, kept in compute_expected_dedup_rows(texts) if kept],
    )


def test_handles_edge_case_rows():
    result = find_exact_duplicates(make_edge_case_documents_df())
    large_id = 2**62
    blank_rows = [
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
    ]
    duplicate_rows = [
        (4, 4, 3, True),
        (4, 4, 3, False),
        (-5, 4, 3, False),
        (large_id, large_id, 2, True),
        (large_id, large_id, 2, False),
    ]
    assert_same_rows(
        result.per_row().select(COLUMNS),
        [*blank_rows, *duplicate_rows, (4, 4, 1, True), (None, None, 1, True)],
    )
    deduplicated_df = result.survivors()
    assert deduplicated_df.columns == make_edge_case_documents_df().columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row_key") == [
        (n, "theirs") for n in (2, 3, 4, 4, large_id, None)
    ]


def test_empty_input_returns_no_groups():
    result = find_exact_duplicates(make_documents_df([]))
    assert result.per_row().count() == result.survivors().count() == 0


def test_query_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(
        f"{get_data_folder('sf0.1')}/documents.parquet"
    ).create_view("documents")
    expected = connection.sql(
        (SQL_FOLDER / "exact_copies.sql").read_text()
    ).to_arrow_table()
    assert_same_rows(exact_duplicates(spark, get_data_folder("sf0.1")), expected)
