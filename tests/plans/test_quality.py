"""Test that each type of data quality check detects an injected violation."""

from decimal import Decimal

from skillweave.plans import quality
from tests.samples import (
    make_feed_row,
    make_link_row,
    ontology_record,
    make_raw_tables,
    make_serving_tables,
    skill,
)
from tests.support import assert_same_rows, make_timestamp, collect_sorted_rows

CHECK_RESULT_COLUMNS = ["table_name", "check_name", "column_names", "failures"]


def test_serving_checks_report_failure_counts():
    skill_ids = ["a", "a", "lonely", None, None]
    tables = make_serving_tables(
        dim_skills=[
            *(skill(skill_id, "N") for skill_id in skill_ids),
            skill("x", state="odd"),
            skill("y", state="odd"),
        ],
        dim_skill_synonyms=[
            ("a", "a", True, "manual"),
            ("lonely", "l", False, "manual"),
            *[(None, "n", True, "m")] * 2,
        ],
        dim_skill_redirects=[("a", "a", "merged", make_timestamp(1))],
        bridge_skill_implies=[
            (
                "a",
                "a",
                Decimal("-0.01"),
                "manual",
                "published",
                make_timestamp(1),
                make_timestamp(1),
            )
        ],
        bridge_capability_skills=[
            make_link_row("gone", "a", "1.01"),
            make_link_row("gone", "x", "0"),
        ],
    )
    report = quality.check_serving(tables).toArrow()
    assert report.num_rows == 79
    assert [
        row for row in collect_sorted_rows(report, *CHECK_RESULT_COLUMNS) if row[-1]
    ] == [
        ("bridge_capability_skills", "range", "weight", 1),
        ("bridge_capability_skills", "relationship", "capability_id", 2),
        ("bridge_skill_implies", "range", "strength", 1),
        ("bridge_skill_implies", "self_loop", "from_skill_id", 1),
        ("dim_skill_redirects", "self_loop", "from_skill_id", 1),
        ("dim_skill_synonyms", "not_null", "skill_id", 2),
        ("dim_skill_synonyms", "unique", "skill_id,synonym", 1),
        ("dim_skills", "accepted_values", "lifecycle_state", 1),
        ("dim_skills", "not_null", "skill_id", 2),
        ("dim_skills", "one_row_per_id", "skill_id", 2),
        ("dim_skills", "preferred_synonym", "skill_id", 3),
        ("dim_skills", "unique", "skill_id", 1),
    ]


def test_raw_checks_report_constraint_violations():
    raw_tables = make_raw_tables(
        feed_batches=[
            (batch_id, "v", "path", "digest", make_timestamp(1), 0, 0, True)
            for batch_id in ("b1", "b2")
        ],
        feed_snapshots=[
            make_feed_row("a"),
            make_feed_row("a"),
            make_feed_row("b", "unrecorded", name=None),
        ],
        feed_id_map=[
            (source_id, "a", make_timestamp(1), make_timestamp(1), "A", "A")
            for source_id in ("F1", "F2")
        ],
        ontology_concepts=[ontology_record("Twice")] * 2,
    )
    expected = [
        ("feed_batches", "at_most_one", "is_current", 1),
        ("feed_snapshots", "unique", "import_batch_id,source_id", 1),
        ("feed_snapshots", "relationship", "import_batch_id", 1),
        ("feed_snapshots", "not_null", "name", 1),
        ("feed_id_map", "unique", "skill_id", 1),
        ("ontology_concepts", "unique", "name", 1),
    ]
    assert_same_rows(
        quality.check_raw(raw_tables).filter("NOT passed").select(CHECK_RESULT_COLUMNS),
        expected,
    )
