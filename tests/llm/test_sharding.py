"""Tests for contiguous sharding against the optimum computed by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from skillweave.llm import sharding
from skillweave.llm.queries import balanced_shards
from skillweave.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_generated_rows,
    make_edge_case_documents_df,
)
from tests.support import get_data_folder, sort_rows, collect_sorted_rows


def compute_optimal_max_shard_size(sizes: list[int], shard_count: int) -> int:
    optimal_sizes = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(shard_count - 1):
        optimal_sizes = [
            min(
                max(optimal_sizes[split], total - prefix_sums[split])
                for split in range(index + 1)
            )
            for index, total in enumerate(prefix_sums)
        ]
    return optimal_sizes[-1]


def assert_optimal(sharded_df, texts: dict[int, str], shard_count: int) -> Counter:
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "size")
    groups = defaultdict(list)
    for doc_id in sorted(texts):
        groups[texts[doc_id]].append(doc_id)
    assert [row[2] for row in assignments] == [
        doc_id for group in groups.values() for doc_id in group
    ]
    assert len({(texts[doc_id], shard) for shard, _, doc_id, _ in assignments}) == len(
        groups
    )
    shard_sizes, row_counts = Counter(), Counter()
    for shard, slot, doc_id, size in assignments:
        assert (
            0 <= shard < shard_count
            and slot == row_counts[shard]
            and size == len(texts[doc_id].encode()) + 1
        )
        shard_sizes[shard] += size
        row_counts[shard] += 1
    group_sizes = [
        (len(text.encode()) + 1) * len(group) for text, group in groups.items()
    ]
    assert max(shard_sizes.values()) == compute_optimal_max_shard_size(
        group_sizes, shard_count
    )
    return shard_sizes


@pytest.mark.parametrize(
    ("shard_count", "rows"), [(1, 20), (5, 300), (16, 300), (16, 6)]
)
def test_minimizes_max_shard_size(monkeypatch, shard_count, rows):
    monkeypatch.setattr(sharding, "GROUPS_PER_PASS", 1)
    monkeypatch.setattr(sharding, "_MIN_GROUPS_PER_STRETCH", 3)
    rng = random.Random(shard_count)
    ids = rng.sample(range(-999, 999), rows)
    texts = {
        doc_id: "é" * int(rng.paretovariate(1.5) * 9) + rng.choice("abcdef")
        for doc_id in ids
    }
    assert_optimal(
        assign_shards(make_documents_df(texts.items()), shard_count), texts, shard_count
    )


def test_skewed_group_leaves_other_shards_balanced():
    texts = {
        doc_id: "same" if doc_id % 3 == 0 else f"{doc_id:04}" for doc_id in range(630)
    }
    shard_sizes = assert_optimal(
        assign_shards(make_documents_df(texts.items()), 8), texts, 8
    )
    assert sorted(shard_sizes.values()) == [300] * 7 + [1050]


def test_writes_each_edge_case_row_once(spark, tmp_path):
    write_shards(make_edge_case_documents_df(), 3, str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(output_df, "doc_id", "text") == sort_rows(
        (row[0], row[1] or "") for row in EDGE_CASE_ROWS
    )
    assert len(set(collect_sorted_rows(output_df, "shard", "slot"))) == len(
        EDGE_CASE_ROWS
    )
    assert len(set(collect_sorted_rows(output_df, "shard", "text"))) == len(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_shards():
    assert assign_shards(make_documents_df([]), 4).count() == 0


def test_query_returns_optimal_shards_on_generated_corpus(spark):
    texts = {
        doc_id: row["text"]
        for doc_id, row in load_generated_rows("documents", "sf0.001").items()
    }
    sharded_df = balanced_shards(spark, get_data_folder("sf0.001"))
    assert_optimal(sharded_df, texts, 16)
    expected = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(sharded_df, "doc_id", "text_crc32", "law", "grown_shard")
        == expected
    )
