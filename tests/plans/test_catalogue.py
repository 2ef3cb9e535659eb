"""Tests for catalogue source parsing and merge precedence."""

from decimal import Decimal

import pytest

from skillweave.plans import ontology
from skillweave.plans.catalogue import Catalogue
from skillweave.plans.source import Source
from skillweave.sources.schemas import ONTOLOGY_RECORDS
from tests.samples import (
    make_feed_row,
    make_link_row,
    ontology_record,
    make_raw_tables,
    make_serving_tables,
    skill,
)
from tests.support import make_df, collect_sorted_rows


def make_catalogue(**rows):
    return Catalogue.from_raw(make_raw_tables(**rows))


def make_ontology_records_df(*rows):
    return make_df(ONTOLOGY_RECORDS, rows)


def test_highest_priority_source_supplies_entire_skill_row():
    catalogue = make_catalogue(
        skills=[
            skill(" A ", " Zed ", state="Suppressed"),
            skill("a", "Zee"),
            skill(None, "One"),
            skill(None, "Two"),
        ],
        feed_snapshots=[
            make_feed_row("a", description="lost"),
            make_feed_row("b", name=" b ", type_name="Common Skill"),
        ],
        ontology_skills=[ontology_record(name) for name in ("B", "Orb", "ORB", "?")],
    )
    assert collect_sorted_rows(
        catalogue["dim_skills"].drop("created_at", "updated_at")
    ) == [
        ("", "?", None, "hard", "published"),
        ("a", "Zed", None, "hard", "suppressed"),
        ("b", " b ", None, "soft", "published"),
        ("orb", "ORB", None, "hard", "published"),
        (None, "One", None, "hard", "published"),
    ]


def test_added_source_has_lowest_priority_and_feed_lifecycle_state_is_configurable():
    extra_df = make_serving_tables(dim_skills=[skill("a"), skill("new")])["dim_skills"]
    catalogue = Catalogue.from_raw(
        make_raw_tables(feed_snapshots=[make_feed_row("a")]),
        feed_lifecycle_state="draft",
    )
    skills_df = catalogue.with_source(
        Source("extra", {"dim_skills": lambda: extra_df})
    )["dim_skills"]
    assert collect_sorted_rows(skills_df, "skill_id", "lifecycle_state") == [
        ("a", "draft"),
        ("new", "published"),
    ]


def test_feed_adds_no_skills_without_current_batch():
    non_current_batch = {"import_batch_id": "b1", "is_current": False}
    assert (
        collect_sorted_rows(
            make_catalogue(
                feed_batches=[non_current_batch], feed_snapshots=[make_feed_row("a")]
            )["dim_skills"]
        )
        == []
    )


def test_curated_synonym_overrides_imported_preferred_flag():
    catalogue = make_catalogue(
        skill_synonyms=[("a", "A", False, "zeta")], feed_snapshots=[make_feed_row("a")]
    )
    assert collect_sorted_rows(catalogue["dim_skill_synonyms"]) == [
        ("a", "a", False, "zeta")
    ]


def test_link_weight_and_label_are_merged_independently():
    catalogue = make_catalogue(
        capability_skills=[make_link_row("task", "orb", "0.40")],
        feed_snapshots=[
            make_feed_row("a", subcategory_id=7),
            make_feed_row("b", subcategory_name="No id"),
        ],
        ontology_skills=[
            ontology_record(
                "Orb",
                associatedToApplicationDomains=["Task"],
                conceptualAspects=["Task"],
            )
        ],
        ontology_concepts=[ontology_record("Task")],
    )
    assert collect_sorted_rows(catalogue["bridge_capability_skills"]) == [
        make_link_row("task", "orb", "0.80"),
        make_link_row(None, "a", "1", "feed"),
    ]


def test_implications_keep_duplicates_and_require_both_endpoints():
    edge = {"from_skill_id": "a", "to_skill_id": "b", "source": "manual"}
    relations = {
        "impliesKnowingSkills": ["b", "A", "Unknown"],
        "supportedProgrammingLanguages": ["B"],
    }
    catalogue = make_catalogue(
        skill_implies=[edge, edge, edge | {"to_skill_id": None}],
        ontology_skills=[ontology_record("a", **relations), ontology_record("b")],
    )
    serving_rows = collect_sorted_rows(
        catalogue["bridge_skill_implies"], "to_skill_id", "source", "strength"
    )
    assert serving_rows == [
        ("b", "manual", None),
        ("b", "manual", None),
        ("b", "ontology", Decimal("0.95")),
    ]
    assert catalogue.merged("bridge_skill_implies").count() == 5


def test_list_elements_are_read_as_json_text():
    orb_record = ontology_record(
        "Orb", synonyms=["ORB", " orblang", "", None, 'say "É"', "a\\b\n", 7]
    )
    synonyms_df = ontology.ontology_synonyms(
        make_ontology_records_df(orb_record, ontology_record("Bare", synonyms=None))
    )
    non_preferred = dict.fromkeys(
        [" orblang", "null", 'say \\"é\\', "a\\\\b\\n", "7"], False
    )
    assert dict(
        collect_sorted_rows(synonyms_df, "synonym", "is_preferred")
    ) == non_preferred | {"orb": True, "bare": True}


@pytest.mark.parametrize("value", ["text", {"a": 1}])
def test_non_list_value_in_list_field_raises(value):
    with pytest.raises(Exception, match="INVALID_VARIANT_CAST"):
        ontology.ontology_synonyms(
            make_ontology_records_df(ontology_record("Orb", synonyms=value))
        ).collect()


def test_capability_links_require_exact_concept_name_match():
    skills_df = make_ontology_records_df(
        ontology_record(
            "Orb", solvesApplicationTasks=["caching", "Caching ", 'A"B', "Queues"]
        )
    )
    concepts_df = make_ontology_records_df(
        *map(ontology_record, ["Caching", 'A"B', "Queues"])
    )
    assert collect_sorted_rows(
        ontology.ontology_capability_links(skills_df, concepts_df), "capability_id"
    ) == [("queues",)]


def test_domain_overrides_concept_but_provenance_uses_min_source_id():
    skills_df = make_ontology_records_df(
        ontology_record("Orb", technicalDomains=["Web dev", ""])
    )
    concepts_df = make_ontology_records_df(
        *map(ontology_record, ["WEB DEV", "Bare"]),
        ontology_record("Filed", category=['A"', None, "B"])
    )
    assert collect_sorted_rows(
        ontology.ontology_capabilities(skills_df, concepts_df),
        "name",
        "group_name",
        "lifecycle_state",
    ) == [
        ("Bare", "", "draft"),
        ("Filed", 'A" | B', "draft"),
        ("Web dev", "Technical Domains", "published"),
    ]
    assert ("WEB DEV",) in collect_sorted_rows(
        ontology.ontology_capability_sources(skills_df, concepts_df), "source_id"
    )
