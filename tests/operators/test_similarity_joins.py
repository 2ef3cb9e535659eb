"""Test the similarity joins against brute force. Lowered limits make small inputs exercise the hot-key code paths."""

import random
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from skillweave.operators import edit_distance, joins, overlap, set_similarity
from skillweave.operators.overlap import SetMembership, overlap_join
from skillweave.operators.phrases import match_phrases
from tests.support import (
    assert_same_rows,
    find_connected_components,
    make_df,
    collect_sorted_rows,
)

MEMBER_SCHEMA = "set_id string, member string"


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(overlap, "POPULAR_ABOVE", 4)
    monkeypatch.setattr(joins, "TILE_SIDE", 6)
    monkeypatch.setattr(edit_distance, "COMPARISONS_PER_TEXT", 6)


def generate_random_sets(seed, sizes, set_count=150, member_count=120):
    """Generate sets with skewed member frequencies, one hot member, many duplicate sets, and nulls."""
    rng = random.Random(seed)
    members = [f"m{i}" for i in range(member_count)]
    weights = [1 / (rank + 3) for rank in range(member_count)]
    sets = {}
    for i in range(set_count):
        extra_members = {
            member
            for member, probability in (("hot", 0.6), (None, 0.1))
            if rng.random() < probability
        }
        sets[f"s{i}"] = (
            set(rng.choices(members, weights, k=rng.choice(sizes))) | extra_members
        )
    sets |= {f"copy{i}": sets["s1"] for i in range(15)}
    return sets | {
        "null1": {None},
        "null2": {None},
        "half1": {None, "rare"},
        "half2": {None, "rare"},
    }


def make_members_df(sets):
    return make_df(
        MEMBER_SCHEMA,
        [(set_id, member) for set_id, members in sets.items() for member in members],
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = []
    for left_id, right_id in combinations(sorted(sets), 2):
        intersection_size = len(sets[left_id] & sets[right_id] - {None})
        union_size = len(sets[left_id]) + len(sets[right_id]) - intersection_size
        if Fraction(intersection_size, union_size) >= threshold:
            pairs.append((left_id, right_id, intersection_size, union_size))
    return pairs


def test_tiled_join_returns_all_pairs_and_spreads_hot_key_across_partitions():
    left = [("hot", i % 30) for i in range(40)] + [("cold", 1), ("alone", 2), (None, 3)]
    right = [("hot", i) for i in range(30)] + [("cold", 4), (None, 5)]
    right += [("unmatched", i) for i in range(50)]
    joined_df = joins.tiled_join(
        make_df("key string, a int", left), make_df("key string, b int", right), ["key"]
    )
    expected = [
        (left_key, a, b)
        for (left_key, a), (right_key, b) in product(left, right)
        if left_key and left_key == right_key
    ]
    assert_same_rows(joined_df, expected)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < len(expected) / 2
    )


@pytest.mark.parametrize(("least_required", "pairs_per_row"), [(1, 1_000), (3, 0)])
def test_overlap_join_includes_deferred_members_in_counts_and_weights(
    monkeypatch, least_required, pairs_per_row
):
    monkeypatch.setattr(overlap, "PAIRS_PER_ROW", pairs_per_row)
    left = {
        set_id: members - {None}
        for set_id, members in generate_random_sets(1, [2, 5, 9, 40], 60).items()
    }
    right = {
        set_id: members - {None}
        for set_id, members in generate_random_sets(2, [3, 8, 60], 60).items()
    }
    min_overlap = {
        set_id: max(least_required, len(members) // 2)
        for set_id, members in left.items()
    }
    left_rows = [
        (set_id, min_overlap[set_id], member, len(member))
        for set_id in left
        for member in left[set_id]
    ]
    actual_df = overlap_join(
        SetMembership(
            make_df("one string, required int, member string, worth int", left_rows),
            ["one", "required"],
        ),
        SetMembership(make_members_df(right), ["set_id"]),
        member=["member"],
        weight=col("worth") * length("set_id"),
    )
    expected = [
        (
            left_id,
            min_overlap[left_id],
            right_id,
            len(shared),
            sum(map(len, shared)) * len(right_id),
        )
        for left_id, right_id in product(left, right)
        if len(shared := left[left_id] & right[right_id]) >= min_overlap[left_id]
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(599, 2000), Fraction(1, 7), Fraction(3, 5)], ids=str
)
def test_find_similar_sets_matches_brute_force(threshold):
    sets = generate_random_sets(3, [0, 1, 1, 2, 3, 5, 8, 30])
    sets = {set_id: members for set_id, members in sets.items() if members}
    assert_same_rows(
        set_similarity.find_similar_sets(make_members_df(sets), threshold),
        brute_force_similar_pairs(sets, threshold),
    )


def test_similarity_edges_preserve_connected_components_with_fewer_edges():
    sets = generate_random_sets(4, [1, 1, 2, 5, 9], member_count=900)
    threshold = Fraction(599, 2000)
    edges = collect_sorted_rows(
        set_similarity.similarity_edges(make_members_df(sets), threshold)
    )
    pairs = brute_force_similar_pairs(sets, threshold)
    assert find_connected_components(edges) == find_connected_components(
        pair[:2] for pair in pairs
    )
    assert len(edges) < len(pairs) / 2


def make_pairs_with_overlap(shared, own):
    """Build 150 disjoint pairs of sets much larger than a sketch, each pair sharing exactly ``shared`` members."""
    return {
        f"{pair}{side}": {f"{pair}-{i}" for i in range(shared)}
        | {f"{pair}{side}{n}" for n in range(size)}
        for pair in range(150)
        for side, size in zip(
            "ab", (own, own) if pair % 2 else (0, 2 * own), strict=True
        )
    }


def test_sketches_find_most_large_pairs_at_threshold_and_all_small_pairs():
    small_sets = generate_random_sets(5, [1, 2, 4, 9], 60)
    threshold = Fraction(3, 10)
    sets = make_pairs_with_overlap(shared=150, own=175) | small_sets
    actual = set(
        collect_sorted_rows(
            set_similarity.find_similar_sets_by_sketch(make_members_df(sets), threshold)
        )
    )
    expected = set(brute_force_similar_pairs(sets, threshold))
    assert set(brute_force_similar_pairs(small_sets, threshold)) <= actual <= expected
    assert len(expected - actual) <= 15


def test_join_excludes_common_members_whose_overlap_is_just_below_threshold(
    monkeypatch,
):
    common_members = {f"core{i}" for i in range(80)}
    sets = {
        f"s{i}": common_members | {f"{i // 2}-{j}" for j in range(19)} | {f"{i}"}
        for i in range(40)
    }
    join_row_counts = []

    def tiled_join_spy(*args):
        join_row_counts.append(joins.tiled_join(*args).count())
        return joins.tiled_join(*args)

    monkeypatch.setattr(overlap, "tiled_join", tiled_join_spy)
    threshold = Fraction(7, 10)
    assert_same_rows(
        set_similarity.find_similar_sets(make_members_df(sets), threshold),
        brute_force_similar_pairs(sets, threshold),
    )
    assert join_row_counts == [40 * (19 * 2 + 1)]


def compute_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def generate_random_texts(seed):
    """Generate short texts from a small alphabet with non-ASCII and non-BMP characters, often sharing a suffix."""
    rng = random.Random(seed)
    stems = ("".join(rng.choices("abé😀", k=rng.randint(0, 7))) for _ in range(160))
    return sorted({stem + rng.choice(["", " framework"]) for stem in stems})


def test_edit_distance_self_join_matches_brute_force():
    texts = generate_random_texts(6)
    actual_df = edit_distance.edit_distance_self_join(
        make_df("name string", [(text,) for text in texts]), max_edits=2
    )
    expected = [
        (*pair, edits)
        for pair in combinations(texts, 2)
        if (edits := compute_edit_distance(*pair)) <= 2
    ]
    assert_same_rows(
        actual_df.selectExpr(
            "least(text, other)", "greatest(text, other)", "edit_distance"
        ),
        expected,
    )


def test_edit_distance_join_matches_brute_force():
    sides = generate_random_texts(7), generate_random_texts(8)
    actual_df = edit_distance.edit_distance_join(
        *(make_df("name string", [(text,) for text in side]) for side in sides), 1
    )
    assert_same_rows(
        actual_df,
        [
            (*pair, edits)
            for pair in product(*sides)
            if (edits := compute_edit_distance(*pair)) <= 1
        ],
    )


def test_match_phrases_returns_leftmost_longest_matches():
    rng = random.Random(9)
    phrases = {
        tuple(rng.choices("abcd", k=rng.choice([1, 2, 2, 3, 4, 6]))) for _ in range(25)
    } | {("x",) * 40}
    texts = [rng.choices("abcde", k=rng.randint(0, 30)) for _ in range(60)]
    texts += [["x"] * 130, rng.choices("abcd", k=5_000)]

    expected = []
    for text_id, tokens in enumerate(texts):
        start = 0
        while start < len(tokens):
            matches = [
                phrase
                for phrase in phrases
                if tuple(tokens[start : start + len(phrase)]) == phrase
            ]
            longest = max(matches, key=len, default=())
            if longest:
                expected.append((text_id, start, len(longest), "".join(longest)))
            start += len(longest) or 1

    dictionary_df = make_df(
        "phrase string, meaning string",
        [("-".join(phrase), "".join(phrase)) for phrase in phrases],
    )
    assert_same_rows(
        match_phrases(
            make_df("text_id int, tokens array<string>", enumerate(texts)),
            dictionary_df,
        ),
        expected,
    )
