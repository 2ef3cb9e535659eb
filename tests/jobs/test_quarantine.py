"""Tests for publishing with quarantine, using hand-written cases and a pure-Python reference implementation."""

from collections import defaultdict
from decimal import Decimal

from skillweave.jobs.quarantine import QUARANTINE, publish_with_quarantine
from skillweave.model import SERVED_STATES, SERVING_TABLES, TIME
from skillweave.plans.catalogue import Catalogue
from skillweave.queries import data_quality
from tests.samples import make_link_row, ontology_record, make_raw_tables, skill
from tests.support import (
    assert_same_rows,
    run_sql_file,
    get_data_folder,
    make_timestamp,
    sort_rows,
    collect_sorted_rows,
)


def test_quarantine_cascades_to_child_rows_and_deduplicates_by_key(store):
    def make_edge(strength):
        return (
            "a",
            "b",
            Decimal(strength),
            "manual",
            "published",
            make_timestamp(1),
            make_timestamp(1),
        )

    raw = make_raw_tables(
        skills=[skill("unnamed"), skill("odd", state="gone")],
        skill_synonyms=[("unnamed", "x", True, None), ("odd", "odd", True, "manual")],
        ontology_skills=[
            ontology_record("A", impliesKnowingSkills=["B"], technicalDomains=["C"]),
            ontology_record("B"),
        ],
        skill_implies=[
            make_edge("0.2"),
            make_edge("0.3"),
            make_edge("0.3"),
            make_edge("2"),
        ],
        skill_redirects=[
            ("a", "a", "merged", make_timestamp(9)),
            ("a", "b", "merged", make_timestamp(3)),
            ("a", "b", "renamed", make_timestamp(4)),
        ],
        capability_skills=[make_link_row("c", "unnamed")],
        skill_visibility=[
            ("t", "a", "enabled", make_timestamp(5)),
            ("t", "a", "hidden", make_timestamp(5)),
            ("t", "a", "hidden", make_timestamp(4)),
        ],
    )
    for _ in range(2):
        assert publish_with_quarantine(store, Catalogue.from_raw(raw)).passed
    assert collect_sorted_rows(store["bridge_skill_implies"]) == [make_edge("0.3")]
    assert collect_sorted_rows(store["tenant_skill_visibility"]) == [
        ("t", "a", "hidden", make_timestamp(5), None)
    ]
    assert collect_sorted_rows(store[QUARANTINE].drop("row_json")) == [
        ("bridge_capability_skills", "c", "unnamed", None, "relationship"),
        ("bridge_skill_implies", "a", "b", make_timestamp(1), "range"),
        ("bridge_skill_implies", "a", "b", make_timestamp(1), "unique"),
        ("bridge_skill_implies", "a", "b", make_timestamp(1), "unique"),
        ("bridge_skill_implies", "a", "b", make_timestamp(2), "unique"),
        ("dim_skill_redirects", "a", None, make_timestamp(3), "unique"),
        ("dim_skill_redirects", "a", None, make_timestamp(9), "self_loop"),
        ("dim_skill_synonyms", "odd", "odd", None, "relationship"),
        ("dim_skill_synonyms", "unnamed", "x", None, "not_null"),
        ("dim_skills", "odd", None, make_timestamp(1), "accepted_values"),
        ("dim_skills", "unnamed", None, make_timestamp(1), "preferred_synonym"),
        ("tenant_skill_visibility", "t", "a", make_timestamp(4), "unique"),
        ("tenant_skill_visibility", "t", "a", make_timestamp(5), "unique"),
    ]


def test_quarantine_matches_reference_on_generated_tables(spark):
    data_folder = get_data_folder("sf0.01")
    expected = []
    valid_rows = {}
    ids_with_preferred_synonym = {
        row[0]
        for row in collect_sorted_rows(run_sql_file(data_folder, "dim_skill_synonyms"))
        if None not in row and row[2]
    }
    curated_edges = set(
        collect_sorted_rows(run_sql_file(data_folder, "curated_implications"))
    )

    def get_failure_reason(table, row):
        checks = {
            "not_null": lambda: any(
                row[column] is None for column in table.required_columns
            ),
            "accepted_values": lambda: any(
                row[column] not in accepted
                for column, accepted in table.accepted_values.items()
            ),
            "range": lambda: not 0 <= row.get("weight", row.get("strength", 0)) <= 1,
            "self_loop": lambda: row.get("from_skill_id", 0) == row.get("to_skill_id"),
            "preferred_synonym": lambda: (
                "skill_type" in row
                and row["lifecycle_state"] in SERVED_STATES
                and row["skill_id"] not in ids_with_preferred_synonym
            ),
            "relationship": lambda: any(
                (row[c],) not in valid_rows[parent.name]
                for c, parent in table.foreign_keys.items()
            ),
        }
        return next(
            (reason for reason, is_violated in checks.items() if is_violated()), None
        )

    for name, table in SERVING_TABLES.items():
        valid_rows[name] = defaultdict(list)
        for values in collect_sorted_rows(run_sql_file(data_folder, name)):
            row = dict(zip(table.columns, values, strict=True))
            key = tuple(row[column] for column in table.key)
            timestamp = [
                None,
                *(
                    row[column]
                    for column, dtype in table.columns.items()
                    if dtype == TIME
                ),
            ][-1]
            quarantine_entry = (name, *(*key, None)[:2], timestamp)
            if reason := get_failure_reason(table, row):
                expected.append((*quarantine_entry, reason))
            elif "strength" in row:
                valid_rows[name][key].append(
                    (
                        (values not in curated_edges, -row["strength"]),
                        *values,
                        quarantine_entry,
                    )
                )
            else:
                valid_rows[name][key].append(
                    (
                        (
                            timestamp
                            if "imported_at" in row
                            else timestamp and make_timestamp(1) - timestamp
                        ),
                        *values,
                        quarantine_entry,
                    )
                )
        expected += [
            (*row[-1], "unique")
            for candidates in valid_rows[name].values()
            for row in sort_rows(candidates)[1:]
        ]
    assert_same_rows(data_quality.publish_with_quarantine(spark, data_folder), expected)
