"""Test the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from skillweave.analysis import capabilities
from skillweave.jobs import feed_import
from skillweave.jobs.build import build
from skillweave.jobs.deploy import check, deploy
from skillweave.jobs.feed_import import adopt_history, import_feed
from skillweave.model import SERVING_TABLES
from skillweave.operators.checks import not_null, unique, explode_violations
from skillweave.operators.joins import lookup_join
from skillweave.plans import catalogue as catalogue_plans
from skillweave.plans import quality
from skillweave.plans.catalogue import Catalogue
from skillweave.plans.ledger import get_current_snapshot
from skillweave.sources.table_folder import TableFolder
from skillweave.streaming.sink import for_each_batch
from tests.samples import (
    make_feed_export,
    make_feed_row,
    make_link_row,
    ontology_record,
    make_raw_tables,
    make_serving_tables,
    skill,
    write_curated_files,
    write_export,
)
from tests.support import (
    get_data_folder,
    make_timestamp,
    make_df,
    record_arguments,
    collect_sorted_rows,
    setting,
)

LARGE_DATASET_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_optimization_applies_between_aggregations_on_join_key(spark, capsys):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    with ExitStack() as stack:
        for name, value in LARGE_DATASET_CONF.items():
            stack.enter_context(setting(name, value))
        assert "skew=true" in get_executed_plan(joined_df, capsys)


def test_skill_merge_prunes_payload_and_applies_group_limit_before_single_shuffle(
    spark, capsys
):
    plan = get_executed_plan(
        Catalogue.from_raw(TableFolder(spark, get_data_folder("sf0.001")))[
            "dim_skills"
        ],
        capsys,
    )
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert re.findall("WindowGroupLimit|Exchange", final_plan) == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]
    assert "payload" not in plan
    assert "EqualTo(import_batch_id" in plan


def test_build_and_checks_read_ontology_payloads_once(spark, store):
    read_count = spark.sparkContext.accumulator(0)
    raw = make_raw_tables(ontology_skills=[ontology_record("Orb", synonyms=["o"])])

    @udf("string")
    def count_reads(payload):
        read_count.add(1)
        return payload

    raw["ontology_skills"] = raw["ontology_skills"].withColumn(
        "payload", count_reads("payload")
    )
    catalogue = Catalogue.from_raw(raw)
    build(store, catalogue)
    assert (
        check(store, catalogue).report.filter("passed").count() == 277
        and read_count.value == 1
    )


def test_build_looks_up_implication_endpoints_in_materialized_dim_skills(
    store, monkeypatch
):
    lookup_calls = record_arguments(
        monkeypatch, catalogue_plans, "between_known_skills"
    )
    edges = [("a", "b"), ("a", "b"), ("a", "gone"), ("a", None), (None, "b")]
    build(
        store,
        Catalogue.from_raw(
            make_raw_tables(
                skills=map(skill, ["a", "b", "b", None]), skill_implies=edges
            )
        ),
    )
    assert (
        collect_sorted_rows(
            store["bridge_skill_implies"], "from_skill_id", "to_skill_id"
        )
        == edges[:2]
    )
    ((_, known_skills_df),) = lookup_calls
    assert set(known_skills_df.inputFiles()) == set(store["dim_skills"].inputFiles())


def test_id_map_upsert_reads_materialized_snapshots(store, tmp_path, monkeypatch):
    upsert_calls = record_arguments(monkeypatch, feed_import, "upsert_id_map")
    for version, names in enumerate([{"A": "Baking"}, {}, {"A": "Roasting"}], 1):
        import_feed(
            store,
            write_export(tmp_path, f"v{version}", make_feed_export(**names)),
            imported_at=make_timestamp(version),
        )
    assert collect_sorted_rows(store["feed_id_map"]) == [
        ("A", "baking", make_timestamp(1), make_timestamp(3), "Baking", "Roasting")
    ]
    input_files = [
        file for _, batch_df in upsert_calls for file in batch_df.inputFiles()
    ]
    assert sorted(input_files) == sorted(store["feed_snapshots"].inputFiles())


def test_deploy_checks_each_published_table_once(store, tmp_path, monkeypatch):
    check_calls = record_arguments(monkeypatch, quality, "run_checks")
    assert deploy(store, write_curated_files(tmp_path / "files")).report.count() == 277
    check_counts = Counter(
        file
        for tables, checks in check_calls
        for name in checks
        for file in tables[name].inputFiles()
    )
    assert {
        check_counts[file]
        for name in SERVING_TABLES
        for file in store[name].inputFiles()
    } == {1}


def test_capability_link_join_is_materialized_before_similarity_comparison(
    monkeypatch, capsys
):
    similarity_calls = record_arguments(monkeypatch, capabilities, "similarity_edges")
    tables = make_serving_tables(
        dim_capabilities=[("a",), ("b",), ("unlinked",), (None,)],
        bridge_capability_skills=[
            make_link_row(name, skill)
            for name in ("a", "b", "gone", None)
            for skill in ("x", "y", None)
        ],
    )
    clusters_df = capabilities.duplicate_clusters(
        tables["dim_capabilities"], tables["bridge_capability_skills"]
    )
    assert collect_sorted_rows(clusters_df) == [
        ("a", "a", 2, 3, "a"),
        ("b", "a", 2, 3, "a"),
    ]
    ((members_df, _),) = similarity_calls
    assert "Join" not in get_executed_plan(members_df, capsys)


@pytest.mark.parametrize(
    ("key", "rows", "expected"),
    [
        ("a", [], []),
        ("a", [(None, "x"), (None, "x"), ("k", "x")], [(None, "x", "not_null")] * 2),
        (
            "a",
            [("k", "x"), ("k", None), ("", "x")],
            [("k", "x", "unique"), ("k", None, "unique")],
        ),
        (
            "ab",
            [(None, "x"), (None, "x"), ("k", "x")],
            [(None, "x", "not_null")] * 2 + [(None, "x", "unique")] * 2,
        ),
    ],
)
def test_explode_violations_avoids_shuffle_with_few_duplicate_keys(
    key, rows, expected, capsys
):
    violations_df = explode_violations(
        make_df("a string, b string", rows), [not_null("a"), unique(*key)]
    )
    assert collect_sorted_rows(violations_df, "a", "b", "check_name") == expected
    assert "hashpartitioning" not in get_executed_plan(violations_df, capsys)


def test_current_snapshot_uses_partition_pruning(store, capsys):
    raw = make_raw_tables(feed_snapshots=[make_feed_row("a"), make_feed_row("a", "b2")])
    adopt_history(store, raw["feed_batches"], raw["feed_snapshots"])
    plan = get_executed_plan(
        get_current_snapshot(store["feed_snapshots"], store["feed_batches"]), capsys
    )
    assert re.search(r"PartitionFilters: .*import_batch_id#\d+ = b1", plan)


def test_stateful_stream_micro_batches_use_adaptive_query_execution(
    spark, store, capsys
):
    plans = []

    def capture_plan(_store, batch_df, _batch_id):
        plans.append(get_executed_plan(batch_df.groupBy("tenant_id").count(), capsys))

    stream_df = (
        TableFolder(spark, get_data_folder("sf0.001"))
        .stream("skill_mentions")
        .dropDuplicates(["mention_id"])
    )
    for_each_batch(
        stream_df, store.root, "probe", capture_plan, interval=None
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
