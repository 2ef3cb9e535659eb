"""Tests of profile analyses against brute-force results, on skewed data with very common skills and large profiles."""

import random
from collections import Counter
from decimal import Decimal
from itertools import permutations

import pytest

from skillweave.analysis import profiles
from skillweave.analysis.coverage import unused_skills
from skillweave.analysis.implications import suggest_implications
from skillweave.analysis.matching import match_people
from skillweave.operators import best_overlap, overlap
from tests.samples import make_link_row, make_mentions_df, make_serving_tables, skill
from tests.support import (
    assert_same_rows,
    record_join_row_counts,
    make_timestamp,
    make_df,
    record_arguments,
    collect_sorted_rows,
    find_string_columns,
)

PROFILE_SCHEMA = "tenant_id string, profile_id bigint"


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(overlap, "POPULAR_ABOVE", 12)


def generate_random_profiles():
    rng = random.Random(1)
    skills = [f"s{index}" for index in range(60)]
    skills_by_profile = {}
    for profile_id in range(300):
        common = {name for name in ("p1", "p2", "p3", "p4") if rng.random() < 0.7}
        rare = rng.choices(
            skills,
            [1 / (rank + 2) for rank in range(60)],
            k=rng.choice([1, 1, 2, 3, 6]),
        )
        skills_by_profile["big" if profile_id % 5 else "small", profile_id] = (
            common | set(rare)
        )
    return skills_by_profile | {
        ("big", profile_id): {*skills, "p1", "p2", "p3"} for profile_id in (300, 301)
    }


def make_profile_skills_df(skills_by_profile):
    return make_df(
        f"{PROFILE_SCHEMA}, skill_id string",
        [
            (*profile, name)
            for profile in skills_by_profile
            for name in skills_by_profile[profile]
        ],
    )


def assert_top_five_matches(skills_by_profile):
    vacancies = {profile for profile in skills_by_profile if profile[1] % 4 == 0}
    expected = []
    for tenant, vacancy in vacancies:
        required = skills_by_profile[tenant, vacancy]
        people = [
            profile
            for profile in skills_by_profile.keys() - vacancies
            if profile[0] == tenant
        ]
        ranked = sorted(
            (-len(required & skills_by_profile[profile]), profile[1])
            for profile in people
        )
        for rank, (neg_overlap, person) in enumerate(ranked[:5], 1):
            if -neg_overlap >= max(3, len(required) / 2):
                expected.append(
                    (
                        tenant,
                        vacancy,
                        rank,
                        person,
                        -neg_overlap,
                        len(required),
                        -neg_overlap / len(required),
                    )
                )
    assert_same_rows(
        match_people(
            make_profile_skills_df(skills_by_profile),
            make_df(PROFILE_SCHEMA, vacancies),
        ),
        expected,
    )


def test_matching_returns_exact_top_five():
    assert_top_five_matches(generate_random_profiles())


def test_matching_avoids_quadratic_join_in_large_tenant(monkeypatch):
    join_row_counts = record_join_row_counts(monkeypatch, overlap, best_overlap)
    totals = []
    skills = [f"s{n}" for n in range(300)]
    for size in (4_000, 8_000):
        rng, weights = random.Random(size), [1 / (rank + 1) for rank in range(300)]
        assert_top_five_matches(
            {
                ("t", profile_id): set(rng.choices(skills, weights, k=8))
                for profile_id in range(size)
            }
        )
        totals.append(sum(join_row_counts) - sum(totals))
    assert totals[1] < 2.9 * totals[0] and totals[1] < 50 * 8_000, totals


def test_scoring_avoids_quadratic_join_on_three_equally_frequent_skills(monkeypatch):
    join_row_counts = record_join_row_counts(monkeypatch, overlap)
    hot_keys = ["hub0", "hub1", "hub2"]
    for size in (300, 600):
        skills_by_profile = {
            ("t", n): [*hot_keys, f"a{n % size}", f"b{n}"] for n in range(3 * size)
        }
        serving = make_serving_tables(
            dim_capabilities=[
                (f"c{n}", None, None, None, "published") for n in range(size)
            ],
            bridge_capability_skills=[
                make_link_row(f"c{n}", name)
                for n in range(size)
                for name in (hot_keys[n % 3], f"a{n}", f"b{n}")
            ],
        )
        scores = profiles.score_capabilities(
            make_profile_skills_df(skills_by_profile).selectExpr(
                "*", "1D AS confidence"
            ),
            serving,
        )
        assert_same_rows(scores, [("t", n, f"c{n}", 3, 3, 1.0) for n in range(size)])
    assert join_row_counts[1] <= 2.2 * join_row_counts[0] <= 10 * 300, join_row_counts


def test_scoring_uses_non_string_keys_and_joins_only_linked_skills(monkeypatch):
    closure_calls, overlap_calls = (
        record_arguments(monkeypatch, profiles, name)
        for name in ("implied_skills", "overlap_join")
    )
    serving = make_serving_tables(
        dim_skills=map(skill, ["a", "b", "c", "unlinked"]),
        dim_skill_synonyms=[(name, name, True) for name in ("a", "b", "unlinked")],
        bridge_skill_implies=[("unlinked", "c", Decimal("0.5"), "manual", "published")],
        dim_capabilities=[("trade", None, None, None, "published")],
        bridge_capability_skills=[
            make_link_row("trade", name) for name in ("a", "b", "c", "unknown")
        ],
    )
    mentions = make_mentions_df(
        {("t", 1): ["a", "b", "unlinked"], ("t", 2): ["a", "unlinked"]}
    )
    scores = profiles.score_capabilities(
        profiles.expanded_skills(mentions, serving), serving
    )
    assert collect_sorted_rows(scores) == [("t", 1, "trade", 3, 4, 2.5 / 4)]
    [(implies,)], [(profile_side, capability_side)] = closure_calls, overlap_calls
    assert (
        find_string_columns(
            implies.select("from_skill_id", "to_skill_id"),
            profile_side.rows,
            capability_side.rows,
        )
        == []
    )
    assert profile_side.rows.count() == 5


def test_suggested_implications_include_largest_profiles():
    skills_by_profile = generate_random_profiles()
    skill_counts = Counter(
        name for names in skills_by_profile.values() for name in names
    )
    pair_counts = Counter(
        pair for names in skills_by_profile.values() for pair in permutations(names, 2)
    )
    expected = [
        (
            a,
            b,
            support,
            skill_counts[a],
            skill_counts[b],
            support / skill_counts[a],
            support / skill_counts[a] / (skill_counts[b] / len(skills_by_profile)),
        )
        for (a, b), support in pair_counts.items()
        if support >= 10
        and 5 * support >= 3 * skill_counts[a]
        and (a, b) != ("p1", "p2")
    ]
    existing_edges = make_serving_tables(bridge_skill_implies=[("p1", "p2")] * 2)[
        "bridge_skill_implies"
    ]
    assert_same_rows(
        suggest_implications(make_profile_skills_df(skills_by_profile), existing_edges),
        expected,
    )


def test_hidden_skill_is_excluded_but_still_traversed():
    def make_edge(source, target, strength):
        return source, target, Decimal(strength), "manual", "published"

    serving = make_serving_tables(
        dim_skills=map(skill, ["old", "a", "b", "c", "d"]),
        dim_skill_synonyms=[("old", "ay", True), ("d", "dee", False)],
        dim_skill_redirects=[("old", "a")],
        bridge_skill_implies=[
            make_edge("a", "b", "0.5"),
            make_edge("b", "c", "0.5"),
            make_edge("a", "c", "0.1"),
            make_edge("c", "a", "1"),
        ],
        dim_capabilities=[
            (name, name, None, None, "published") for name in ("open", "secret")
        ],
        bridge_capability_skills=[
            make_link_row(capability, name)
            for capability in ("open", "secret")
            for name in "abcd"
        ],
        tenant_skill_visibility=[
            ("t", "b", "hidden", make_timestamp(2)),
            ("t", "b", "enabled", make_timestamp(2)),
            ("t", "c", "odd"),
        ],
        tenant_capability_visibility=[("t", "secret", "hidden")],
    )
    expanded = profiles.expanded_skills(
        make_mentions_df({(" T", 1): [" AY", "ay", "dee", "unknown", None]}), serving
    )
    assert collect_sorted_rows(expanded) == [
        ("t", 1, "a", True, 1.0, 0),
        ("t", 1, "c", False, 0.25, 1),
        ("t", 1, "d", True, 1.0, 0),
    ]
    assert collect_sorted_rows(profiles.score_capabilities(expanded, serving)) == [
        ("t", 1, "open", 3, 4, 2.25 / 4)
    ]


def test_skill_is_unused_only_if_no_mention_matches_any_synonym():
    synonyms = {
        "winner": "orb",
        "loser": "orb",
        "long": "arc welding",
        "short": "welding",
        "jp": "溶接",
        "idle": "weld",
    }
    serving = make_serving_tables(
        dim_skills=map(skill, synonyms),
        dim_skill_synonyms=[
            (name, term, name == "winner") for name, term in synonyms.items()
        ],
        bridge_capability_skills=[make_link_row("c", "idle")],
    )
    mentions = make_mentions_df(
        {("t", 1): ["Orb", "Ten years of arc welding.", "溶接", None]}
    )
    assert collect_sorted_rows(unused_skills(mentions, serving)) == [
        ("idle", "idle", "published", 1)
    ]


def test_reach_is_within_tolerance_above_sketch_size_and_ignores_duplicates():
    mentions = make_mentions_df(
        {(f"t{profile_id % 7}", profile_id): ["orb"] for profile_id in range(40_000)}
        | {("T0 ", 0): ["ORB", None]}
    )
    lookup = make_df("term string, skill_id string", [("orb", "orb")])
    reach, reach_with_duplicates = (
        collect_sorted_rows(profiles.skill_reach(df, lookup))
        for df in (mentions, mentions.union(mentions).repartition(5))
    )
    assert (
        reach
        == reach_with_duplicates
        == [
            ("orb", period, pytest.approx(40_000, rel=0.03), 7)
            for period in ("2025-01", "all")
        ]
    )
