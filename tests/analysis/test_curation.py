"""Edge-case tests for the curation reports."""

from decimal import Decimal

from skillweave.analysis import capabilities
from skillweave.analysis.duplicate_skills import (
    identity_clusters,
    near_duplicate_names,
    similar_descriptions,
)
from skillweave.analysis.redirects import resolve_redirects
from skillweave.plans.catalogue import skill_ids
from tests.samples import make_link_row, make_serving_tables, skill
from tests.support import make_timestamp, collect_sorted_rows


def build_capabilities_and_links(states, links):
    rows = [(name, name, None, None, state) for name, state in states.items()]
    tables = make_serving_tables(dim_capabilities=rows, bridge_capability_skills=links)
    return tables["dim_capabilities"], tables["bridge_capability_skills"]


def make_links(capability_id, skill_indices, weight="1"):
    return [
        make_link_row(capability_id, f"s{index}", weight) for index in skill_indices
    ]


def test_publish_candidates_have_exact_avg_weight_and_sort_by_skill_count_desc():
    links = make_links("large", range(10_000), "0.43") + make_links(
        "large", range(10_000, 20_001), "0.42"
    )
    links += [
        make_link_row("bare", None, None),
        make_link_row("live", "s1"),
        make_link_row("signed", "s1", "-0.02"),
        make_link_row("signed", "s2", "-0.03"),
    ]
    states = {
        "large": "draft",
        "bare": "draft",
        "signed": "draft",
        "empty": "draft",
        "live": "published",
    }
    drafts = capabilities.publish_candidates(
        *build_capabilities_and_links(states, links)
    ).collect()
    assert [(row.capability_id, row.skill_count, row.avg_weight) for row in drafts] == [
        ("large", 20_001, Decimal("0.42")),
        ("signed", 2, Decimal("-0.03")),
        ("bare", 0, None),
    ]


def test_unlinked_capability_is_listed_once_per_provenance_row():
    tables = build_capabilities_and_links(
        dict.fromkeys(["twice", "never", "linked", None], "draft"),
        [make_link_row("linked", None)],
    )
    provenance = make_serving_tables(
        dim_capability_sources=[
            ("twice", "feed", "1"),
            ("twice", "feed", "2"),
            (None, "feed"),
        ]
    )
    candidates = capabilities.depublish_candidates(
        *tables, provenance["dim_capability_sources"]
    )
    assert collect_sorted_rows(candidates, "capability_id", "source") == [
        ("never", None),
        *[("twice", "feed")] * 2,
        (None, None),
    ]


def test_dedup_threshold_applies_after_rounding():
    at_threshold = make_links("a", range(1_300)) + make_links("b", range(701, 2_000))
    below_threshold = make_links("c", range(5_000, 6_300)) + make_links(
        "d", range(5_702, 7_000)
    )
    tables = build_capabilities_and_links(
        dict.fromkeys("abcd", "draft"),
        at_threshold + below_threshold + make_links("unknown", range(1_300)),
    )
    pairs = collect_sorted_rows(
        capabilities.dedup_candidates(*tables),
        "cap_a_id",
        "cap_b_id",
        "shared_skills",
        "jaccard_similarity",
    )
    assert pairs == [("a", "b", 599, Decimal("0.300"))]


def test_group_report_has_total_row_for_empty_catalogue():
    assert collect_sorted_rows(
        capabilities.group_report(*build_capabilities_and_links({}, []))
    ) == [("total", None, None, 0, 0, 0, 0)]


def test_size_quantiles_include_empty_capabilities_and_null_states():
    states = {f"c{size}": "draft" for size in range(100)} | {
        "stateless": None,
        None: "draft",
    }
    links = [
        row for size in range(100) for row in make_links(f"c{size}", range(size))
    ] + [make_link_row("stateless", None)]
    quantiles = capabilities.size_quantiles(
        *build_capabilities_and_links(states, links)
    )
    assert collect_sorted_rows(quantiles) == [
        ("draft", 100, 49, 89, 98, 99),
        (None, 1, 0, 0, 0, 0),
    ]


def test_resolve_redirects_uses_latest_redirect_per_id():
    redirects = [
        ("a", "old", None, None),
        ("a", "c", None, make_timestamp(2)),
        ("a", "b", None, make_timestamp(2)),
        ("a", None, None, make_timestamp(3)),
    ]
    redirects += [("b", "end"), ("x", "nowhere"), ("loop", "loop")]
    resolved = resolve_redirects(
        make_serving_tables(
            dim_skill_redirects=redirects, dim_skills=[skill("b"), skill("end")]
        )
    )
    assert collect_sorted_rows(resolved) == [
        ("a", "end", 2, "resolved"),
        ("b", "end", 1, "resolved"),
        ("loop", None, None, "cycle"),
        ("x", "nowhere", 1, "dangling"),
    ]


def test_near_duplicate_names_include_exact_matches_and_suffix_differences():
    long_name = "word " * 80
    names = {
        "a": "Welding I",
        "b": " WELDING I",
        "c": "ewlding i",
        "d": long_name + "xy",
        "e": long_name + "zz",
    }
    skills = [
        skill(*entry) for entry in (names | {"f": "Welding", None: "Welding I"}).items()
    ]
    tables = make_serving_tables(
        dim_skills=skills, dim_skill_redirects=[("c", "a"), ("c", "a")]
    )
    pairs = near_duplicate_names(
        tables["dim_skills"], tables["dim_skill_redirects"]
    ).drop("name_a", "name_b")
    assert collect_sorted_rows(pairs) == [
        ("a", "b", 0, False),
        ("a", "c", 2, True),
        ("b", "c", 2, False),
        ("d", "e", 2, False),
    ]


def test_descriptions_are_compared_without_truncation():
    def make_text(prefix, word_count):
        return " ".join(f"{prefix}{index}" for index in range(word_count))

    base_text = make_text("w", 1_000)
    texts = {
        "a": base_text,
        "b": base_text.upper().replace(" ", ", "),
        "c": f"{base_text} {make_text('x', 1_000)}",
    }
    texts |= {"d": "two words", "e": "two words", "f": None}
    skills = make_serving_tables(
        dim_skills=[skill(name, description=text) for name, text in texts.items()]
    )["dim_skills"]
    assert collect_sorted_rows(similar_descriptions(skills, "skill_id")) == [
        ("a", "b", 1.0)
    ]


def test_shared_synonym_clusters_skills_only_when_preferred():
    synonyms = [
        ("a", "x", True),
        ("b", " x", None),
        ("b", "y", False),
        ("c", "y", False),
        ("unknown", "y", True),
    ]
    tables = make_serving_tables(
        dim_skills=map(skill, ["a", "b", "c", "d", ""]),
        dim_skill_synonyms=synonyms,
        dim_skill_redirects=[("d", "b")],
    )
    clusters = identity_clusters(
        skill_ids(tables), tables["dim_skill_synonyms"], tables["dim_skill_redirects"]
    )
    assert collect_sorted_rows(clusters) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "c", 1),
        ("d", "a", 3),
    ]
