"""Tests for writing capability review decisions to the curated file."""

import pytest
from pyspark.sql.functions import lit, raise_error

from skillweave.jobs.capability_review import decide_review_actions, review_capabilities
from skillweave.jobs.deploy import deploy
from skillweave.model import CAPABILITIES
from skillweave.plans import feed, ontology, quality
from skillweave.plans.catalogue import Catalogue
from skillweave.sources.curated_files import read_curated, replace_curated
from skillweave.sources.schemas import ONTOLOGY_RECORDS
from tests.samples import (
    SAMPLE_TIMESTAMP,
    make_malformed_imports,
    ontology_record,
    make_raw_tables,
    write_curated_files,
)
from tests.support import make_timestamp, make_df, record_arguments, collect_sorted_rows


def test_review_decisions_are_persisted_deployed_and_idempotent(spark, store, tmp_path):
    states = {
        " Bread": "draft",
        "bread": "draft",
        "twin": "draft",
        "empty": "published",
        " Small": "draft",
    }
    skills_by_capability = {"bread": "ab", "twin": "ab", "small": "c", "idea": "de"}
    curated_dir = write_curated_files(
        tmp_path / "files",
        capabilities=[
            (name, name, None, None, state, SAMPLE_TIMESTAMP, SAMPLE_TIMESTAMP)
            for name, state in [*states.items(), (None, None)]
        ],
        capability_skills=[
            (name, skill, "1", "manual")
            for name, skills in skills_by_capability.items()
            for skill in skills
        ],
    )
    store.publish(
        {"ontology_concepts": make_df(ONTOLOGY_RECORDS, [ontology_record("Idea")])}
    )
    deploy(store, curated_dir, check_sources=False)

    assert collect_sorted_rows(
        review_capabilities(
            store, curated_dir, min_skills=2, reviewed_at=make_timestamp(9)
        ).decisions
    ) == [
        ("bread", 2, "publish", "draft", "published", True),
        ("empty", 0, "demote", "published", "draft", True),
        ("idea", 2, "publish", "draft", "published", True),
        ("small", 1, "keep", "draft", "draft", True),
        ("twin", 2, "hold", "draft", "draft", True),
    ]
    assert set(
        collect_sorted_rows(decide_review_actions(store, min_skills=2), "review_action")
    ) == {("keep",), ("hold",)}

    csv_path = tmp_path / "files" / "capabilities.csv"
    csv_path.write_text(csv_path.read_text().replace("twin", "edited by hand"))
    assert dict(
        collect_sorted_rows(
            read_curated(spark, curated_dir, CAPABILITIES),
            "capability_id",
            "updated_at",
        )
    ) == {
        " Small": make_timestamp(1),
        "bread": make_timestamp(9),
        "edited by hand": make_timestamp(1),
        "empty": make_timestamp(9),
        "idea": make_timestamp(9),
        None: make_timestamp(1),
    }


def test_review_reuses_imported_rows_and_matches_full_rebuild(
    store, tmp_path, monkeypatch
):
    unlinked = [
        (name, name, None, None, "published", SAMPLE_TIMESTAMP, SAMPLE_TIMESTAMP)
        for name in ("empty", "Empty ", "", None)
    ]
    curated_dir = write_curated_files(tmp_path / "files", capabilities=unlinked)
    store.publish(make_raw_tables(**make_malformed_imports()))
    synonym_calls = record_arguments(monkeypatch, ontology, "ontology_synonyms")
    capability_calls = record_arguments(monkeypatch, feed, "feed_capabilities")

    review = review_capabilities(
        store, curated_dir, earlier=deploy(store, curated_dir).catalogue
    )
    assert len(synonym_calls) == len(capability_calls) == 1
    assert ("empty", 0, "demote", "published", "draft", True) in collect_sorted_rows(
        review.decisions
    )

    rebuilt = Catalogue.from_raw(store)
    for name in rebuilt:
        assert collect_sorted_rows(store[name]) == collect_sorted_rows(rebuilt[name])
    assert collect_sorted_rows(review.checks.report) == collect_sorted_rows(
        quality.check_sources(rebuilt).union(quality.check_serving(store))
    )


def test_failed_rewrite_leaves_directory_unchanged(spark, tmp_path):
    curated_dir = write_curated_files(tmp_path)
    original_contents = {file: file.read_bytes() for file in tmp_path.iterdir()}
    failing_expr = raise_error(lit("made-up failure")).cast("string")
    with pytest.raises(Exception, match="made-up failure"):
        replace_curated(
            read_curated(spark, curated_dir, CAPABILITIES).withColumn(
                "name", failing_expr
            ),
            curated_dir,
            CAPABILITIES,
        )
    assert {file: file.read_bytes() for file in tmp_path.iterdir()} == original_contents
