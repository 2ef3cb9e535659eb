"""Tests that Poisson resampling matches the target source weights and is deterministic."""

import math
from collections import Counter
from itertools import count, product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from skillweave.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from skillweave.llm.queries import source_mixture
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_generated_rows,
    make_edge_case_documents_df,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    make_df,
    collect_sorted_rows,
)

SOURCES = ["web"] * 4500 + ["books"] * 500 + [None] * 125


def make_corpus():
    return make_documents_df(
        (n, f"{n:09}", "en", source) for n, source in enumerate(SOURCES)
    )


def test_poisson_quantile_matches_reference():
    def compute_expected_quantile(probability: float, mean: float) -> int:
        cdf = 0.0
        for k in count():
            cdf += (
                math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
            )
            if cdf > probability:
                return k

    cases = list(
        product(
            (1e-9, 0.01, 0.37, 0.5, 0.99, 0.999999),
            (0.0, 1e-4, 0.5, 1.0, 7.3, 90.0, 20_000.0),
        )
    )
    result = make_df("p double, mean double", cases).withColumn(
        "k", poisson_quantile(col("p"), col("mean"))
    )
    assert_same_rows(
        result, [(*case, compute_expected_quantile(*case)) for case in cases]
    )


def test_rates_follow_weights_or_temperature():
    weighted_rates = repetition_rates(
        make_corpus(), {"books": 3, None: 1, "absent": 9}, epochs=2
    )
    assert_same_rows(
        weighted_rates,
        [
            ("web", 45_000, 0.0, 0.0),
            ("books", 5_000, 0.75, 15.375),
            (None, 1_250, 0.25, 20.5),
        ],
    )
    assert_same_rows(
        repetition_rates(make_corpus()).select("source", "share"),
        [("web", 6 / 9), ("books", 2 / 9), (None, 1 / 9)],
    )
    with pytest.raises(ValueError):
        repetition_rates(make_corpus(), {"web": -1})


def test_mixture_has_target_shares_and_poisson_counts():
    mixed = mix_sources(
        make_corpus(),
        repetition_rates(
            make_corpus(), {"web": 0.5, "books": 0.3, None: 0.2}, epochs=2
        ),
    ).collect()
    for sample in (mixed, mixed[:2000], mixed[-2000:]):
        shares = {
            source: n / len(sample)
            for source, n in Counter(row.source for row in sample).items()
        }
        assert shares == pytest.approx({"web": 0.5, "books": 0.3, None: 0.2}, abs=0.035)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert sum(n in copy_counts for n in range(4500)) / 4500 == pytest.approx(
        1 - math.exp(-5125 / 4500), abs=0.025
    )
    assert {(row.doc_id, row.copy) for row in mixed} == {
        (n, copy) for n in copy_counts for copy in range(copy_counts[n])
    }
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )


def test_sampling_depends_on_seed_but_not_partitioning():
    rates = repetition_rates(make_corpus())
    baseline = mix_sources(make_corpus(), rates).collect()
    assert (
        baseline
        == mix_sources(make_corpus().repartition(3), rates).collect()
        != mix_sources(make_corpus(), rates, seed=1).collect()
    )


def test_document_can_be_repeated_thousands_of_times():
    docs = make_documents_df([(1, "only", "en", "web")])
    copies = collect_sorted_rows(
        mix_sources(docs, repetition_rates(docs, epochs=5_000)), "copy"
    )
    assert 4_700 < len(copies) < 5_300 and copies == [
        (copy,) for copy in range(len(copies))
    ]


def test_preserves_columns_of_edge_case_rows():
    rates = make_df(
        "source string, rate double", [("web", 20.0), ("books", 20.0), (None, 20.0)]
    )
    mixed = mix_sources(make_edge_case_documents_df(), rates).filter("copy = 0")
    assert sorted(mixed.columns) == sorted(make_edge_case_documents_df().columns)
    expected = [(*row, "theirs", "theirs", "theirs") for row in EDGE_CASE_ROWS]
    assert_same_rows(
        mixed.select(*mixed.columns[:5], "rate", "identity", "row"), expected
    )


def test_empty_input_returns_no_rows():
    assert (
        mix_sources(
            make_documents_df([]), repetition_rates(make_documents_df([]))
        ).count()
        == 0
    )


def test_query_returns_about_one_epoch_of_unchanged_rows(spark):
    docs = load_generated_rows("documents")
    mixed = (
        source_mixture(spark, get_data_folder("sf0.01"))
        .drop("copy", "shuffle_key")
        .collect()
    )
    assert all(row.asDict() == docs[row.doc_id] for row in mixed) and len(
        mixed
    ) == pytest.approx(len(docs), rel=0.12)


def test_sorts_globally_into_balanced_partitions_in_single_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = make_documents_df((n, "same text", "en", "web") for n in range(16_000))
    mixed = mix_sources(
        docs.mapInArrow(count_rows_read, docs.schema), repetition_rates(docs)
    )
    keys, partition_ids = zip(
        *mixed.select("shuffle_key", spark_partition_id()).collect(), strict=True
    )
    assert list(keys) == sorted(keys) and rows_read.value == 16_000
    assert [
        partition_ids.count(partition_id) for partition_id in range(8)
    ] == pytest.approx([2_000] * 8, rel=0.1)
