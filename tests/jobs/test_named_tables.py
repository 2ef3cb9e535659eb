"""Tests for querying the serving tables and their upstream layers through named views."""

import json
from decimal import Decimal

import pytest

from skillweave import cli
from skillweave.jobs.build import build
from skillweave.jobs.curated_load import load_curated
from skillweave.jobs.feed_import import import_feed
from skillweave.jobs.inspection import expose_layers, failing_rows, layer_views
from skillweave.jobs.serving_names import register_serving_views
from skillweave.model import SERVING_TABLES, SKILLS
from skillweave.plans import ontology
from skillweave.plans.catalogue import Catalogue
from skillweave.sources.schemas import RAW_TABLES
from skillweave.storage.keyed import KeyedTable
from skillweave.storage.store import Store
from tests.samples import (
    make_feed_export,
    make_malformed_imports,
    make_raw_tables,
    skill,
    write_curated_files,
    write_export,
)
from tests.support import make_df, record_arguments, collect_sorted_rows


def test_serving_view_returns_only_latest_committed_build(spark, store):
    register_serving_views(store, "shop")
    for name in ("first", "second"):
        build(store, Catalogue.from_raw(make_raw_tables(skills=[skill(name)])))
        assert collect_sorted_rows(spark.table("shop.dim_skills")) == [skill(name)]
    store.stage(SKILLS.name, make_df(SKILLS.columns, [skill("never committed")]))
    assert collect_sorted_rows(
        spark.newSession().sql("SELECT * FROM shop.dim_skills")
    ) == [skill("second")]
    assert all(
        dict(spark.table(f"shop.{name}").dtypes) == table.columns
        for name, table in SERVING_TABLES.items()
    )

    spark.sql("DROP NAMESPACE shop CASCADE")
    register_serving_views(reopened := Store(spark, store.root), "shop")
    assert collect_sorted_rows(spark.table("shop.dim_skills")) == [skill("second")]
    bucketed_rows = [skill(name) for name in "abcdef"]
    reopened.commit(
        {
            SKILLS.name: KeyedTable(reopened, SKILLS.name, SKILLS.key).stage(
                make_df(SKILLS.columns, bucketed_rows)
            )
        }
    )
    assert collect_sorted_rows(spark.table("shop.dim_skills")) == bucketed_rows


@pytest.fixture
def loaded(store, tmp_path):
    links = [("Bread", "baking", "1", "manual"), ("bread ", "baking", "0.5", None)]
    store.create_missing(RAW_TABLES)
    load_curated(
        store, write_curated_files(tmp_path / "files", capability_skills=links)
    )
    return store


def test_layer_views_refresh_after_import(spark, loaded, tmp_path):
    expose_layers(loaded)
    assert len(layer_views(loaded)) == 36 and spark.table("feed_dim_skills").isEmpty()
    import_feed(loaded, write_export(tmp_path, "v1", make_feed_export(A="Glazing")))
    assert collect_sorted_rows(spark.sql("SELECT skill_id FROM merged_dim_skills")) == [
        ("baking",),
        ("glazing",),
        ("kneading",),
    ]
    assert collect_sorted_rows(spark.table("feed_diff_summary")) == [("added", 1)]


def test_inspection_reads_materialized_tables_until_input_changes(
    spark, store, tmp_path, monkeypatch
):
    skills = [skill("a"), skill("A ", state="odd"), skill(None, "N"), skill(None, "N")]
    store.publish(make_raw_tables(skills=skills, **make_malformed_imports()))
    failures_before_build = collect_sorted_rows(failing_rows(store, table=SKILLS.name))
    parse_calls = record_arguments(monkeypatch, ontology, "spread_out")
    build(store, catalogue := Catalogue.from_raw(store).for_all_layers())

    assert (
        collect_sorted_rows(
            failing_rows(
                store, table=SKILLS.name, catalogue=catalogue.with_written(store)
            )
        )
        == failures_before_build
    )
    assert {row[0] for row in failures_before_build} == {
        "curated",
        "feed",
        "ontology",
        "merged",
    } and len(parse_calls) == 1
    assert set(spark.table("merged_dim_skills").inputFiles()) == set(
        store[SKILLS.name].inputFiles()
    )

    load_curated(store, write_curated_files(tmp_path / "files"))
    assert ("baking",) in collect_sorted_rows(
        spark.table("merged_dim_skills"), "skill_id"
    )


def test_cli_queries_layers_and_lists_failing_rows(spark, loaded, tmp_path):
    def run_and_read_output(command, *args):
        assert (
            cli.main(
                [
                    "--store",
                    loaded.root,
                    command,
                    *args,
                    "--output",
                    str(tmp_path / command),
                ],
                spark,
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / command))

    failures = run_and_read_output(
        "failures", "--table", "bridge_capability_skills", "--check", "unique"
    )
    assert (
        collect_sorted_rows(failures, "layer", "key_1", "key_2")
        == [("curated", "bread", "baking")] * 2
    )
    assert [
        json.loads(text)["source"]
        for (text,) in collect_sorted_rows(failures, "row_json")
    ] == [None, "manual"]
    assert collect_sorted_rows(
        run_and_read_output(
            "sql", "SELECT sum(weight) FROM curated_bridge_capability_skills"
        )
    ) == [(Decimal("1.5"),)]
    assert run_and_read_output("show", "merged_bridge_capability_skills").count() == 1
    reopened = Store(spark, loaded.root)
    assert all(reopened.paths(name) == loaded.paths(name) for name in reopened)
