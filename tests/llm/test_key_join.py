"""Tests that all join strategies agree and that the Bloom filter excludes unmatched rows from the shuffle."""

import pytest

from skillweave.llm.corpus import keyed_texts
from skillweave.llm.key_join import join_on_row_key, split_by_bloom_filter
from tests.llm.support import make_edge_case_documents_df
from tests.support import collect_sorted_rows

JOIN_STRATEGIES = {
    "broadcast": {},
    "filter": {"MAX_BROADCAST_KEYS": 0},
    "shuffle": {"MAX_BROADCAST_KEYS": 0, "MAX_FILTER_BLOCKS": 0},
}


def make_keyed_texts_df(spark, num_rows: int):
    return keyed_texts(
        spark.range(num_rows).selectExpr("id AS doc_id", "string(id) AS text")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("route", JOIN_STRATEGIES)
def test_each_strategy_matches_builtin_join(spark, monkeypatch, route, how):
    # These keys overload a single-block Bloom filter, producing many false positives.
    for name, value in ({"MAX_FILTER_BLOCKS": 1} | JOIN_STRATEGIES[route]).items():
        monkeypatch.setattr(f"skillweave.llm.key_join.{name}", value)
    texts_df = make_keyed_texts_df(spark, 16_000).union(
        keyed_texts(make_edge_case_documents_df())
    )
    keys_df = (
        texts_df.filter("coalesce(row_key.doc_id, 0) % 2 = 0")
        .selectExpr("row_key", "length(text) AS note")
        .distinct()
    )

    result = join_on_row_key(texts_df, keys_df, keys_df.count(), how)
    expected = texts_df.join(keys_df, "row_key", how)
    columns = ["row_key.*", *expected.columns[1:]]
    assert result.columns == expected.columns and collect_sorted_rows(
        result, *columns
    ) == collect_sorted_rows(expected, *columns)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    texts_df = make_keyed_texts_df(spark, 200_000)
    candidates_df, unmatched_df = split_by_bloom_filter(
        texts_df, texts_df.filter("row_key.doc_id < 20000").select("row_key"), 20_000
    )
    assert unmatched_df.filter("row_key.doc_id < 20000").isEmpty()
    assert (
        candidates_df.count()
        == 200_000 - unmatched_df.count()
        < 20_000 + 0.01 * 180_000
    )


def test_empty_bloom_filter_rejects_all_rows(spark):
    texts_df = make_keyed_texts_df(spark, 100)
    assert [
        df.count()
        for df in split_by_bloom_filter(
            texts_df, texts_df.select("row_key").limit(0), 0
        )
    ] == [0, 100]
