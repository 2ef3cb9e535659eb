"""Tests of the models' held-out accuracy on synthetic data with known structure and on the generated tables."""

import random
from collections import ChainMap, Counter, defaultdict
from decimal import Decimal
from itertools import combinations, permutations
from statistics import mean
from string import ascii_lowercase

import pytest

from skillweave.learning import discovery, recommendations
from skillweave.learning.co_usage import skill_neighbours
from skillweave.learning.discovery import discover_capabilities
from skillweave.learning.duplicates import propose_redirects
from skillweave.learning.naive_bayes import NaiveBayes
from skillweave.learning.recommendations import recommend, recommend_with_holdout
from skillweave.learning.skill_labels import (
    CATEGORY_MODEL,
    as_documents,
    predict_categories,
    predict_types,
)
from skillweave.model import REDIRECTS
from skillweave.operators import joins
from skillweave.operators.ranking import top_per_key
from skillweave.queries import predictions
from skillweave.queries.inputs import open_catalogue
from skillweave.sources.schemas import FEED_SNAPSHOTS
from skillweave.storage.store import Store
from tests.samples import make_feed_row, make_link_row, make_serving_tables, skill
from tests.support import (
    assert_same_rows,
    run_sql_file,
    connect_duckdb,
    get_data_folder,
    make_timestamp,
    make_df,
    record_arguments,
    collect_sorted_rows,
    find_string_columns,
)

STATED_SKILLS_SCHEMA = (
    "tenant_id string, profile_id bigint, skill_id string, first_observed_at timestamp"
)
HIDDEN_SKILLS_SCHEMA = "tenant_id string, skill_id string"


def test_leave_one_out_matches_retraining_without_the_example(store):
    rng = random.Random(1)
    schema = "doc_id int, words array<string>, label string"
    rows = [
        (index, rng.sample("abcdefghij", rng.randint(0, 5)), rng.choice("xy"))
        for index in range(30)
    ]
    rows += [(30, ["a", "b", "once"], "x"), (31, ["c"], "only")]
    examples_df = make_df(schema, rows)
    model = NaiveBayes.train(examples_df, store, "all")
    for doc_id in (30, 31):
        document_df = make_df(schema, [(doc_id, ["a", "c", "once", "never"])])
        retrained_model = NaiveBayes.train(
            examples_df.filter(f"doc_id != {doc_id}"), store, "without"
        )
        assert_same_rows(
            model.probabilities(document_df, held_out=examples_df),
            collect_sorted_rows(retrained_model.probabilities(document_df)),
        )


def test_predicts_categories_for_mislabelled_unlabelled_and_unseen_skills(spark, store):
    descriptions = {1: "flour oven dough", 2: "steel torch weld"}
    rows = [
        make_feed_row(
            f"s{n}", description=descriptions[n % 2 + 1], category_id=n % 2 + 1
        )
        for n in range(20)
    ]
    rows += [
        make_feed_row("misplaced", description=descriptions[1], category_id=2),
        make_feed_row("new", description=descriptions[1]),
    ]
    predictions_df = predict_categories(
        make_df(FEED_SNAPSHOTS, [*rows, make_feed_row("blank", name="?")]), store
    )

    category_by_id = dict(
        collect_sorted_rows(
            predictions_df.filter("confidence BETWEEN 0 AND 1"),
            "source_id",
            "predicted_category_id",
        )
    )
    assert (
        len(category_by_id),
        category_by_id["F-misplaced"],
        category_by_id["F-new"],
        category_by_id["F-blank"],
    ) == (23, 1, 1, 2)
    assert_same_rows(store["category_model_evaluation"], [(21, 20 / 21, 11 / 21)])
    unseen_df = as_documents(
        make_df(FEED_SNAPSHOTS, [make_feed_row("later", description="Torch!")]),
        "skill_id",
    )
    scores_df = NaiveBayes.load(Store(spark, store.root), CATEGORY_MODEL).probabilities(
        unseen_df
    )
    assert collect_sorted_rows(scores_df.filter("probability > 0.5"), "label") == [(2,)]


@pytest.mark.parametrize(
    "texts",
    [("мука печь тесто", "сталь горелка сварка"), ("小麦粉で焼く", "鋼を溶接する")],
)
def test_category_model_learns_from_non_latin_text(store, texts):
    rows = [
        make_feed_row(
            f"s{n}", name="?", description=texts[n % 2].upper(), category_id=n % 2
        )
        for n in range(20)
    ]
    predict_categories(make_df(FEED_SNAPSHOTS, rows), store)
    assert collect_sorted_rows(store["category_model_evaluation"]) == [(20, 1.0, 0.5)]


def test_predicts_null_category_and_hard_type_without_labels(store):
    batch_df = make_df(FEED_SNAPSHOTS, [make_feed_row("a")])
    assert collect_sorted_rows(predict_categories(batch_df, store)) == [
        ("F-a", None, None, None)
    ]
    skills_df = make_serving_tables(dim_skills=[skill("a"), skill(None, "No id")])[
        "dim_skills"
    ]
    assert collect_sorted_rows(predict_types(batch_df, skills_df, store)) == [
        ("a", "hard", 0.0, "hard")
    ]


def test_category_model_beats_majority_class_baseline_on_generated_data(spark):
    predictions_df = predictions.predict_skill_category(
        spark, get_data_folder("sf0.01")
    ).filter("category_id IS NOT NULL")
    pairs = collect_sorted_rows(predictions_df, "category_id", "predicted_category_id")
    majority_count = max(Counter(category for category, _ in pairs).values())
    assert sum(
        category == prediction for category, prediction in pairs
    ) > majority_count + 0.25 * len(pairs)


def test_soft_skills_outscore_hard_skills_on_generated_data(spark):
    data_folder = get_data_folder("sf0.01")
    scored_rows = collect_sorted_rows(
        predictions.predict_skill_type(spark, data_folder)
    )
    curated_ids = {
        skill_id
        for (skill_id,) in collect_sorted_rows(
            run_sql_file(data_folder, "curated_skills"), "skill_id"
        )
    } - {None}
    soft_scores, hard_scores = (
        [score for _, skill_type, score, _ in scored_rows if skill_type == label]
        for label in ("soft", "hard")
    )
    assert [row[0] for row in scored_rows] == sorted(curated_ids)
    assert sum(
        soft_score > hard_score
        for soft_score in soft_scores
        for hard_score in hard_scores
    ) > 0.8 * len(soft_scores) * len(hard_scores)


def generate_topic_profiles(topic_count=12, profile_count=400):
    """Generate profiles that each sample from one eight-skill topic, plus one profile with every skill."""
    rng = random.Random(2)
    topics = [
        [f"t{topic}-{index}" for index in range(8)] for topic in range(topic_count)
    ]
    skills_by_profile = {
        profile: rng.sample(rng.choice(topics), rng.randint(1, 6))
        for profile in range(profile_count)
    }
    skills_by_profile[profile_count] = [
        skill_id for topic in topics for skill_id in topic
    ]
    rows = [
        (
            "north" if profile % 2 else "south",
            profile,
            skill_id,
            make_timestamp(day) if day else None,
        )
        for profile, skill_ids in skills_by_profile.items()
        for day, skill_id in zip(
            [*range(6), *[1] * len(skill_ids)], skill_ids, strict=False
        )
    ]
    return topics, skills_by_profile, make_df(STATED_SKILLS_SCHEMA, rows)


def test_skill_neighbours_counts_all_pairs_in_large_profiles(monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 100)
    rng = random.Random(4)
    skill_ids = [f"s{index}" for index in range(900)]
    profiles = [rng.sample(skill_ids, size) for size in [400, 400, 30, *[8] * 200]]
    skill_counts = Counter(skill_id for profile in profiles for skill_id in profile)
    cooccurrences = Counter(
        pair for profile in profiles for pair in permutations(profile, 2)
    )
    similarities = [
        (a, b, pair_count / (skill_counts[a] * skill_counts[b]) ** 0.5)
        for (a, b), pair_count in cooccurrences.items()
        if pair_count > 1
    ]
    stated_skills_df = make_df(
        STATED_SKILLS_SCHEMA,
        [
            ("t", profile_id, skill_id)
            for profile_id, profile in enumerate(profiles)
            for skill_id in profile
        ],
    )
    assert_same_rows(
        skill_neighbours(stated_skills_df),
        [row for row in similarities if row[2] >= 0.1],
    )


def test_recommendations_are_eligible_complete_and_beat_popularity_baseline(store):
    _, skills_by_profile, stated_skills_df = generate_topic_profiles()
    recommendations_by_profile = defaultdict(list)
    for tenant, profile, *row in collect_sorted_rows(
        recommend_with_holdout(
            stated_skills_df, make_df(HIDDEN_SKILLS_SCHEMA, [("north", "t0-0")]), store
        )
    ):
        recommendations_by_profile[tenant, profile].append(row)

    assert {profile for _, profile in recommendations_by_profile} == set(
        skills_by_profile
    )
    for (tenant, profile), rows in recommendations_by_profile.items():
        ranks, skill_ids, scores, held_out_flags = zip(*rows, strict=True)
        held_out_skill = (
            skills_by_profile[profile][:6][-1]
            if len(skills_by_profile[profile]) >= 4
            else None
        )
        assert ranks == ((1,) if profile == 400 else tuple(range(1, 11)))
        assert len(set(skill_ids)) == len(skill_ids) and list(scores) == sorted(
            scores, reverse=True
        )
        assert set(skill_ids) & set(skills_by_profile[profile]) <= {held_out_skill}
        assert held_out_flags == tuple(
            skill_id == held_out_skill for skill_id in skill_ids
        )
        assert tenant != "north" or "t0-0" not in skill_ids
    metrics = store["recommender_evaluation"].first()
    assert metrics.hit_rate > 0.9 and 0 < metrics.baseline_hit_rate < 0.3


def test_votes_have_no_string_columns_and_are_ranked_without_a_shuffle(
    monkeypatch, capsys
):
    ranking_calls = record_arguments(monkeypatch, recommendations, "top_per_key")
    recommend(
        generate_topic_profiles()[2], make_df(HIDDEN_SKILLS_SCHEMA, [("north", "t0-0")])
    )
    vote_totals_df, *ranking_args = ranking_calls[0]
    assert find_string_columns(vote_totals_df) == []
    top_per_key(vote_totals_df, *ranking_args).explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition("Generate")
    assert (
        generate_node
        and "Window" in downstream_plan
        and "Exchange" not in downstream_plan
    )


def test_recommendations_and_hit_rates_match_reference_implementation(
    monkeypatch, store
):
    monkeypatch.setattr(recommendations, "VOTES_PER_TASK", 100)
    rng = random.Random(5)
    skill_ids = [f"s{index}" for index in range(14)]
    top_k = 3
    stated_skills = {
        (f"t{profile_id % 3}", profile_id): rng.sample(skill_ids, rng.randint(1, 6))
        for profile_id in range(90)
    }
    held_out_skills = {
        profile: skills[-1]
        for profile, skills in stated_skills.items()
        if len(skills) >= 4
    }
    training_skills = {
        profile: set(skills) - {held_out_skills.get(profile)}
        for profile, skills in stated_skills.items()
    }
    skill_counts = Counter(
        skill_id for skills in training_skills.values() for skill_id in skills
    )
    # Add single-skill profiles to break ties in skill popularity.
    for position, skill_id in enumerate(sorted(skill_ids, key=skill_counts.get)):
        skill_counts[skill_id] += position
        single_skill_profiles = {
            ("t0", 100 * position + offset): [skill_id] for offset in range(position)
        }
        stated_skills, training_skills = (
            stated_skills | single_skill_profiles,
            training_skills | single_skill_profiles,
        )
    hidden_skills = {
        ("t1", "s3"),
        ("t1", "unknown"),
        *(("t2", skill_id) for skill_id in skill_ids[4:]),
    }
    cooccurrences = Counter(
        pair for skills in training_skills.values() for pair in permutations(skills, 2)
    )
    similarities = {
        (a, b): pair_count / (skill_counts[a] * skill_counts[b]) ** 0.5
        for (a, b), pair_count in cooccurrences.items()
        if pair_count > 1
    }
    votes = {
        pair: round(cosine * 1e6)
        for pair, cosine in similarities.items()
        if cosine >= 0.1
    }
    popularity_scores = {
        skill_id: 1 / popularity_rank - 1
        for popularity_rank, (skill_id, _) in enumerate(skill_counts.most_common(), 1)
    }
    expected, baseline_hits = [], 0
    for profile, skills in training_skills.items():
        candidates = [
            skill_id
            for skill_id in popularity_scores
            if skill_id not in skills and (profile[0], skill_id) not in hidden_skills
        ]
        baseline_hits += held_out_skills.get(profile) in candidates[:top_k]
        scores = {
            skill_id: sum(
                votes.get((profile_skill, skill_id), 0) for profile_skill in skills
            )
            / 1e6
            or popularity_scores[skill_id]
            for skill_id in candidates
        }
        for rank, (_, skill_id) in enumerate(
            sorted((-score, skill_id) for skill_id, score in scores.items())[:top_k], 1
        ):
            expected.append(
                (
                    *profile,
                    rank,
                    skill_id,
                    scores[skill_id],
                    skill_id == held_out_skills.get(profile),
                )
            )

    rows = [
        (*profile, skill_id, make_timestamp(day))
        for profile, skills in stated_skills.items()
        for day, skill_id in enumerate(skills, 1)
    ]
    assert_same_rows(
        recommend_with_holdout(
            make_df(STATED_SKILLS_SCHEMA, rows),
            make_df(HIDDEN_SKILLS_SCHEMA, hidden_skills),
            store,
            top_k,
        ),
        expected,
    )
    metrics = store["recommender_evaluation"].first()
    assert metrics.hit_rate == sum(row[-1] for row in expected) / len(held_out_skills)
    assert metrics.baseline_hit_rate == baseline_hits / len(held_out_skills)


def test_recommends_most_held_out_skills_on_generated_data(spark):
    data_folder = get_data_folder("sf0.01")
    profile_sizes = Counter(
        collect_sorted_rows(
            run_sql_file(data_folder, "profile_skills"), "tenant_id", "profile_id"
        )
    )
    held_out_flags = collect_sorted_rows(
        predictions.recommend_profile_skills(spark, data_folder), "is_withheld"
    )
    assert len(held_out_flags) == 10 * len(profile_sizes)
    assert held_out_flags.count((True,)) > 0.5 * sum(
        size >= 4 for size in profile_sizes.values()
    )


def test_popularity_fallback_fills_top_k_when_tenant_hides_most_skills():
    popularity_rows = [
        ("a", 100 * index + offset, f"s{index}")
        for index in range(1, 31)
        for offset in range(index)
    ]
    hidden_skills_df = make_df(
        HIDDEN_SKILLS_SCHEMA,
        [("b", f"s{index}") for index in range(5, 31) if index != 20],
    )
    recommendations_df = recommend(
        make_df(STATED_SKILLS_SCHEMA, [*popularity_rows, ("b", 1, "s4")]),
        hidden_skills_df,
        count=3,
    ).filter("tenant_id = 'b'")
    assert collect_sorted_rows(recommendations_df, "suggestion_rank", "skill_id") == [
        (1, "s20"),
        (2, "s3"),
        (3, "s2"),
    ]


def test_discovers_synthetic_topics_not_covered_by_a_capability():
    topics, _, stated_skills_df = generate_topic_profiles(topic_count=5)
    skills = [
        skill(
            skill_id,
            description=f"about {skill_id[:2]}" if skill_id[-1] < "6" else None,
        )
        for topic in topics
        for skill_id in topic
    ]
    links = [make_link_row("covered", skill_id) for skill_id in topics[0]] + [
        make_link_row("near", "t1-0"),
        make_link_row(None, "t2-0"),
    ]
    proposals_df = discover_capabilities(
        make_serving_tables(dim_skills=skills, bridge_capability_skills=links),
        stated_skills_df,
    )

    members = defaultdict(dict)
    for *proposal, skill_id, weight in collect_sorted_rows(
        proposals_df, "capability_id", "closest_capability_id", "skill_id", "weight"
    ):
        members[tuple(proposal)][skill_id] = weight
    assert [list(weights) for weights in members.values()] == topics[1:]
    assert [closest_id for _, closest_id in members] == ["near", None, None, None]
    assert all(
        min(weights.values()) > 0 and max(weights.values()) == 1
        for weights in members.values()
    )


def test_discovery_pairs_skills_and_propagates_labels_without_string_columns(
    monkeypatch,
):
    calls = [
        record_arguments(monkeypatch, discovery, name)
        for name in ("skill_neighbours", "propagate_labels")
    ]
    stated_skills_df = make_df(
        STATED_SKILLS_SCHEMA,
        [
            ("t", profile_id, skill_id)
            for profile_id in range(3)
            for skill_id in ("a", "b", "c", "unserved")
        ],
    )
    serving_tables = make_serving_tables(
        dim_skills=map(skill, ["a", "b", "c", "unused"]),
        bridge_skill_implies=[
            (skill_id, "b", Decimal(1), "manual", "published")
            for skill_id in ("unused", "unknown")
        ],
    )
    proposals = collect_sorted_rows(
        discover_capabilities(serving_tables, stated_skills_df),
        "capability_id",
        "skill_id",
    )
    assert proposals == [
        ("discovered-b", skill_id) for skill_id in ("a", "b", "c", "unused")
    ]
    assert find_string_columns(*(df for [(df,)] in calls)) == []


def test_discovered_members_tend_to_share_a_subcategory_on_generated_data(spark):
    data_folder = get_data_folder("sf0.01")
    subcategory_by_skill = dict(
        collect_sorted_rows(
            run_sql_file(data_folder, "feed_capability_skills"),
            "skill_id",
            "capability_id",
        )
    )
    members = collect_sorted_rows(
        predictions.discover_capabilities(spark, data_folder),
        "capability_id",
        "skill_id",
    )
    assignments = [
        (proposal, subcategory_by_skill[skill_id])
        for proposal, skill_id in members
        if subcategory_by_skill.get(skill_id)
    ]
    agreement = defaultdict(list)
    for left, right in combinations(assignments, 2):
        agreement[left[0] == right[0]].append(left[1] == right[1])
    assert mean(agreement[True]) > 5 * mean(agreement[False])


def test_recovers_held_out_duplicate_redirects_on_generated_data(spark, store):
    data_folder = get_data_folder("sf0.1")
    known_ids = {
        skill_id
        for (skill_id,) in collect_sorted_rows(
            run_sql_file(data_folder, "dim_skills"), "skill_id"
        )
    } - {None}
    redirects = collect_sorted_rows(run_sql_file(data_folder, "dim_skill_redirects"))
    held_out_redirects = dict(
        sorted(
            {
                row[:2]
                for row in redirects
                if row[2] == "duplicate" and set(row[:2]) <= known_ids
            }
        )[::4]
    )
    training_redirects_df = make_df(
        REDIRECTS.columns,
        [row for row in redirects if row[0] not in held_out_redirects],
    )
    normalized_ids_sql = "lower(trim(skill_id)), lower(trim(other_skill_id))"
    labelled_pairs = {
        frozenset(pair)
        for pair in connect_duckdb(data_folder)
        .sql(f"SELECT {normalized_ids_sql} FROM distinct_skill_pairs")
        .fetchall()
    }
    labelled_pairs -= {frozenset(row[:2]) for row in redirects}
    negative_pairs = sorted(
        sorted(pair) for pair in labelled_pairs if len(pair & known_ids) == 2
    )
    training_negatives_df = make_df(
        "skill_id string, other_skill_id string", map(tuple, negative_pairs[::2])
    )

    proposals_df = propose_redirects(
        ChainMap(
            {REDIRECTS.name: training_redirects_df}, open_catalogue(spark, data_folder)
        ),
        store,
        training_negatives_df,
    )
    proposed_pairs = set(
        map(
            frozenset, collect_sorted_rows(proposals_df, "from_skill_id", "to_skill_id")
        )
    )
    true_positives, false_positives = (
        sum(frozenset(pair) in proposed_pairs for pair in pairs)
        for pairs in (held_out_redirects.items(), negative_pairs[1::2])
    )
    assert (
        true_positives / len(held_out_redirects) > 0.8
        and true_positives / (true_positives + false_positives) > 0.75
    ), (true_positives, false_positives, len(held_out_redirects), len(proposed_pairs))
    assert not proposed_pairs & set(map(frozenset, negative_pairs[::2]))
    assert store["duplicate_model_evaluation"].first().auc > 0.9


def test_proposes_unlabelled_duplicates_but_not_distinct_skills_with_similar_names(
    store,
):
    rng = random.Random(3)

    def generate_words(count):
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)
        )

    skills = [skill(None, "No id"), ("nameless",)]
    duplicates = []
    for _ in range(40):
        name = generate_words(1)
        description = generate_words(6)
        skills += [skill(name, None, description), skill(f"{name}s", None, description)]
        duplicates.append((f"{name}s", name, "duplicate"))
        non_duplicate_name = generate_words(1)
        skills += [
            skill(non_duplicate_name, None, generate_words(6)),
            skill(f"{non_duplicate_name}s", None, generate_words(6)),
        ]

    proposals_df = propose_redirects(
        make_serving_tables(dim_skills=skills, dim_skill_redirects=duplicates[:28]),
        store,
    )
    assert_same_rows(
        proposals_df.select("from_skill_id", "to_skill_id", "reason"), duplicates[28:]
    )
    assert store["duplicate_model_evaluation"].first().auc > 0.7
    assert propose_redirects(make_serving_tables(dim_skills=skills), store).isEmpty()


def test_compares_short_names_and_same_name_skills_that_differ_from_the_canonical_skill(
    store,
):
    def make_skill_pair(id_suffix, name, other_name, description, other_description):
        return [
            skill(f"a{id_suffix}", name, description),
            skill(f"bb{id_suffix}", other_name, other_description),
        ]

    skills = [
        *make_skill_pair("x", "sql", "sqls", "язык запросов", "язык запросов"),
        *make_skill_pair("y", "Go", "Go", "a game", "a game"),
    ]
    for index, letter in enumerate(ascii_lowercase):
        name, description = letter * 8, f"about {letter}"
        skills += make_skill_pair(
            index,
            name,
            name + "s" * (index % 4 < 2),
            description,
            description if index % 2 else "other",
        )
    serving_tables = make_serving_tables(
        dim_skills=[*skills, skill("g", "Go", "programming language")],
        dim_skill_redirects=[
            (f"bb{index}", f"a{index}", "duplicate") for index in range(1, 26, 2)
        ],
    )
    training_negatives_df = make_df(
        "skill_id string, other_skill_id string",
        [(f" A{n}", f"bb{n}") for n in range(0, 26, 2)],
    )
    assert collect_sorted_rows(
        propose_redirects(serving_tables, store, training_negatives_df),
        "from_skill_id",
        "to_skill_id",
    ) == [("bbx", "ax"), ("bby", "ay")]
