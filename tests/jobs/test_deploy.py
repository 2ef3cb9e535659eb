"""Tests for deployments, feed upgrades and incremental merges into a store."""

import json
from collections import ChainMap
from pathlib import Path

import pytest

from skillweave import cli
from skillweave.jobs.build import apply_skill_merge, build, merge_skills_into
from skillweave.jobs.deploy import deploy, upgrade_feed
from skillweave.jobs.feed_import import adopt_history
from skillweave.model import IMPLIES, SKILLS
from skillweave.plans import ontology
from skillweave.plans.catalogue import Catalogue
from skillweave.sources.feed_files import open_export
from tests.samples import (
    make_feed_export,
    make_malformed_imports,
    ontology_record,
    make_raw_tables,
    skill,
    write_curated_files,
    write_export,
)
from tests.support import make_timestamp, make_df, record_arguments, collect_sorted_rows


def test_upgrade_does_not_reparse_records_and_matches_full_rebuild(
    store, tmp_path, monkeypatch
):
    raw = make_raw_tables(**make_malformed_imports())
    adopt_history(store, raw["feed_batches"], raw["feed_snapshots"])
    materialize_calls = record_arguments(monkeypatch, ontology, "materialize")
    build(store, previous_catalogue := Catalogue.from_raw(raw))
    export = open_export(
        store.spark,
        write_export(tmp_path, "v1", make_feed_export(A="Unknown")),
        make_timestamp(3),
        True,
    )
    upgrade_feed(store, [export], inputs=raw, earlier=previous_catalogue)

    assert [df.count() for (df,) in materialize_calls] == [
        raw["ontology_skills"].count()
    ]
    assert collect_sorted_rows(store[IMPLIES.name], *IMPLIES.key) == [
        ("cog", "orb"),
        ("cog", "unknown"),
    ]
    for name, df in Catalogue.from_raw(ChainMap(store, raw)).items():
        assert collect_sorted_rows(store[name]) == collect_sorted_rows(df)


def test_non_array_value_fails_build_before_any_table_is_published(store):
    raw = make_raw_tables(ontology_skills=[ontology_record("Orb", synonyms="no list")])
    with pytest.raises(Exception, match="INVALID_VARIANT_CAST"):
        build(store, Catalogue.from_raw(raw))
    assert not list(store)


def test_cli_reports_failed_checks_but_keeps_tables(spark, store, tmp_path, capsys):
    def run_cli(*args):
        return cli.main(["--store", store.root, *args], spark)

    curated_dir = write_curated_files(
        tmp_path / "files", capability_skills=[("bread", "unknown", "1", "manual")]
    )
    assert run_cli("deploy", curated_dir) == cli.CHECKS_FAILED
    assert run_cli("promote", "feed_v9") == cli.INPUT_REFUSED
    assert (
        run_cli("show", "orphans", "--output", str(tmp_path / "orphans"))
        == cli.SUCCEEDED
    )
    orphans = spark.read.parquet(str(tmp_path / "orphans"))
    assert collect_sorted_rows(orphans) == [
        ("bridge_capability_skills", "skill_id", "unknown", 1)
    ]

    capsys.readouterr()
    assert run_cli("export") == cli.SUCCEEDED
    exported_files = Path(capsys.readouterr().out.strip()).glob("*.json")
    documents = [
        json.loads(line)
        for file in exported_files
        for line in file.read_text().splitlines()
    ]
    assert {
        document["skill_id"]: document["implied_skill_ids"] for document in documents
    } == {"baking": ["kneading"], "kneading": []}


def test_incremental_merge_applies_only_changes_and_is_idempotent(store):
    def with_later_timestamps(row):
        return *row[:-2], make_timestamp(9), make_timestamp(9)

    existing = [skill("kept"), skill("updated"), skill("deleted"), skill(None, "Old")]
    incoming = [
        skill("kept"),
        skill("updated", description=""),
        skill("inserted"),
        skill(None, "New"),
    ]
    store.publish({SKILLS.name: make_df(SKILLS.columns, existing)})
    plan = merge_skills_into(
        store, make_df(SKILLS.columns, map(with_later_timestamps, incoming))
    )

    expected_actions = {
        "kept": "keep",
        "updated": "update",
        "deleted": "delete",
        "inserted": "insert",
        None: "update",
    }
    assert (
        dict(collect_sorted_rows(plan, "skill_id", "merge_action")) == expected_actions
    )
    expected = [
        with_later_timestamps(incoming[2]),
        existing[0],
        (*incoming[1][:-1], make_timestamp(9)),
        (*incoming[3][:-1], make_timestamp(9)),
    ]
    assert collect_sorted_rows(store[SKILLS.name]) == expected
    apply_skill_merge(store, plan)
    assert collect_sorted_rows(store[SKILLS.name]) == expected
