"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from skillweave.llm import candidate_tiles
from skillweave.llm.candidate_tiles import HOME_BAND, Candidates
from skillweave.llm.jaccard_join import find_near_duplicates, similar_pairs
from skillweave.llm.minhash import MinHasher, posterior_above_threshold
from skillweave.llm.queries import near_duplicates
from tests.llm.support import (
    brute_force_clusters,
    brute_force_similar_pairs,
    make_documents_df,
    load_generated_rows,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    make_df,
    collect_sorted_rows,
)

COLUMNS = ["doc_id", "keep_id", "class_size", "n_links"]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(999)}"
    return " ".join(words)


def generate_edge_case_texts() -> list[str]:
    """Generate near-threshold variants, duplicates, a transitive chain, boilerplate and a pair at the threshold."""
    variants = [
        apply_random_edits(generate_text("family", 120), seed, seed % 5)
        for seed in range(200)
    ]
    chain_words = generate_text("chain", 300).split()
    boundary_words = [f"w{n}" for n in range(14)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    boilerplate = [
        f"{generate_text('footer', 40)} {generate_text(seed, seed % 30)}"
        for seed in range(90)
    ]
    normalization_cases = [
        variants[1].upper(),
        variants[1].replace(" ", "\n "),
        "two words",
        "Two  words",
        "two more words",
    ]
    return [
        *variants,
        *chain,
        *boilerplate,
        *normalization_cases,
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(candidate_tiles, "MIN_BLOCK_TEXTS", 2)
    monkeypatch.setattr(candidate_tiles, "MAX_BLOCK_TEXTS", 12)


def test_clusters_and_link_counts_are_exact_across_tiles(small_blocks, monkeypatch):
    monkeypatch.setattr("skillweave.llm.key_join.MAX_BROADCAST_KEYS", 0)
    result = find_near_duplicates(
        make_documents_df(enumerate(generate_edge_case_texts()))
    )
    expected = brute_force_clusters(generate_edge_case_texts())
    assert_same_rows(result.per_row().select(COLUMNS), expected)
    assert_same_rows(
        result.survivors().select("doc_id"), {(row[1],) for row in expected}
    )


def test_probing_large_cluster_finds_same_clusters_with_fewer_comparisons(monkeypatch):
    monkeypatch.setattr(candidate_tiles, "CROWDED_ABOVE", 100)
    texts = generate_edge_case_texts() + [
        f"{generate_text('template', 100)} page{n}" for n in range(600)
    ]
    captured_tiles = []

    def capture_tiles(candidates, original_tiles=Candidates.tiles):
        captured_tiles.append(original_tiles(candidates))
        return captured_tiles[-1]

    monkeypatch.setattr(Candidates, "tiles", capture_tiles)
    result = find_near_duplicates(
        make_documents_df(enumerate(texts)), count_links=False
    ).per_row()
    assert_same_rows(
        result.select(COLUMNS[:3]), [row[:3] for row in brute_force_clusters(texts)]
    )
    assert "n_links" not in result.columns and captured_tiles[0].select(
        "node"
    ).distinct().count() < len(generate_edge_case_texts())


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.5)])
def test_similar_pairs_match_brute_force_for_distinct_texts(width, threshold):
    texts = list(
        {" ".join(text.lower().split()): None for text in generate_edge_case_texts()}
    )
    result = similar_pairs(
        make_documents_df(enumerate(texts)), shingle_words=width, threshold=threshold
    )
    assert_same_rows(
        result,
        [
            (*pair, score)
            for pair, score in brute_force_similar_pairs(
                texts, width, threshold
            ).items()
        ],
    )


@pytest.mark.parametrize("min_votes", [1, 3])
def test_tiles_have_bounded_size_and_cover_all_candidate_pairs(
    small_blocks, monkeypatch, min_votes
):
    monkeypatch.setattr(candidate_tiles, "MIN_VOTES", min_votes)
    rng = random.Random(0)
    buckets = [
        [int(rng.paretovariate(0.4)) * 3 + band for band in range(3)]
        for _ in range(400)
    ]
    nodes = make_df(
        "node bigint, n_words bigint, buckets array<bigint>",
        [(n, 9, node_buckets) for n, node_buckets in enumerate(buckets)],
    )
    tiles = defaultdict(list)
    home_by_node = {}
    pair_counts = Counter()
    for *tile, block, node, home in collect_sorted_rows(
        Candidates.among(nodes).tiles()
    ):
        tiles[tuple(tile)].append((node, block))
        home_by_node[node] = home
    for (band, _, low, high), members in tiles.items():
        pair_counts.update(
            (band, a, b)
            for (a, block_a), (b, block_b) in combinations(sorted(members), 2)
            if {block_a, block_b} == {low, high}
        )
    assert max(map(len, tiles.values())) < 45 and set(pair_counts.values()) == {1}
    for a, b in combinations(range(400), 2):
        for band in (band for band in range(3) if buckets[a][band] == buckets[b][band]):
            assert pair_counts[
                HOME_BAND if home_by_node[a] == home_by_node[b] else band, a, b
            ]


def test_posterior_assumes_uniform_prior():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    assert posterior_above_threshold(0.8, 20, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-3
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    hasher, match_rates = MinHasher(1, 0.8, 1e-6), []
    for trial in range(300):
        words = [f"{trial}-{n}".encode() for n in range(100)]
        signatures = hasher.matrix(
            [hasher.signature(words[:size]) for size in (100, 80, 40, 5)]
        )
        assert hasher.prune(signatures, 0, np.arange(1, 4)).tolist() == [1]
        match_rates.append((signatures[0] == signatures[1]).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.006)
    assert np.std(match_rates) == pytest.approx(
        (0.8 * 0.2 / signatures.shape[1]) ** 0.5, rel=0.15
    )


def test_handles_edge_case_rows():
    result = find_near_duplicates(make_edge_case_documents_df())
    large_id = 2**62
    blank_rows = [(doc_id, None, 4, 3) for doc_id in (None, 1, 2, 3)]
    duplicate_rows = [
        (4, -5, 3, 2),
        (4, -5, 3, 2),
        (-5, -5, 3, 2),
        (large_id, large_id, 2, 1),
        (large_id, large_id, 2, 1),
    ]
    assert_same_rows(
        result.per_row().select(COLUMNS),
        [*blank_rows, *duplicate_rows, (4, 4, 1, 0), (None, None, 1, 0)],
    )
    assert collect_sorted_rows(result.survivors(), "doc_id", "node") == [
        (doc_id, "theirs") for doc_id in (-5, 4, large_id, None, None)
    ]


def test_empty_input_returns_no_clusters():
    assert find_near_duplicates(make_documents_df([])).per_row().count() == 0


def test_query_matches_brute_force_on_generated_corpus(spark):
    texts = [row["text"] for _, row in sorted(load_generated_rows("documents").items())]
    result = near_duplicates(spark, get_data_folder("sf0.01")).select(
        "doc_id", "class_id", "class_size", "n_links"
    )
    assert_same_rows(result, brute_force_clusters(texts))
