"""Test the graph operators against naive implementations on graphs with hubs, cycles and long paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from skillweave.operators import components, joins, paths
from skillweave.operators.communities import propagate_labels
from skillweave.operators.components import (
    connected_components,
    strongly_connected_components,
)
from skillweave.operators.pagerank import pagerank
from tests.support import (
    assert_same_rows,
    find_connected_components,
    make_df,
    collect_sorted_rows,
)

EDGE_SCHEMA = "src string, dst string, strength double"


def make_path_edges(prefix, length):
    return list(pairwise(f"{prefix}{i}" for i in range(length + 1)))


def make_cycle_edges(prefix, length):
    return [
        *make_path_edges(prefix, length - 1),
        (f"{prefix}{length - 1}", f"{prefix}0"),
    ]


def make_path_with_skip_edges(prefix, length):
    return [
        (f"{prefix}{i}", f"{prefix}{i + stride}")
        for i in range(length)
        for stride in (1, 2)
    ]


def generate_skewed_graph(seed, node_count=60, edge_count=80):
    """Generate a random graph in which about a third of the edges are incident to one hub node."""
    rng = random.Random(seed)
    nodes = [f"n{i}" for i in range(node_count)]
    edges = {tuple(rng.sample(nodes, 2)) for _ in range(edge_count)}
    hub_edges = {
        tuple(rng.sample(["hub", rng.choice(nodes)], 2)) for _ in range(edge_count // 2)
    }
    return sorted(edges | hub_edges)


def add_random_weights(edges, seed=0):
    rng = random.Random(seed)
    return [(*edge, rng.choice([1.0, 1.0, 0.95, 0.9, 0.4, 0.05])) for edge in edges]


def compute_distances(edges, start):
    distances, frontier, hops = {start: 0}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances |= dict.fromkeys(frontier, hops)
    return distances


def compute_max_path_products(edges, start):
    max_products = defaultdict(float, {start: 1.0})
    improved = True
    while improved:
        improved = False
        for src, dst, strength in edges:
            if max_products[src] * strength > max_products[dst]:
                max_products[dst], improved = max_products[src] * strength, True
    return max_products


def components_to_rows(groups):
    return [(node, min(group), len(group)) for group in groups for node in group]


def assert_transitive_closure(edges):
    weighted_edges = add_random_weights(edges)
    expected = []
    for start in {src for src, _ in edges}:
        products = compute_max_path_products(weighted_edges, start)
        expected += [
            (start, end, hops, products[end])
            for end, hops in compute_distances(edges, start).items()
            if hops
        ]
    assert_same_rows(
        paths.transitive_closure(make_df(EDGE_SCHEMA, weighted_edges)), expected
    )


def test_resolve_chains_handles_any_depth_and_detects_cycles():
    lengths = {"a": 1, "b": 4, "c": 16, "d": 17, "e": 300}
    cyclic_chain_edges = [
        *make_cycle_edges("r", 5),
        *make_path_edges("t", 40),
        ("t40", "r2"),
        ("self", "self"),
    ]
    edges = [
        edge
        for prefix, length in lengths.items()
        for edge in make_path_edges(prefix, length)
    ] + cyclic_chain_edges
    expected = [
        (f"{prefix}{i}", f"{prefix}{end}", end - i)
        for prefix, end in lengths.items()
        for i in range(end)
    ]
    assert_same_rows(
        paths.resolve_chains(make_df(EDGE_SCHEMA, edges)),
        expected + [(src, None, None) for src, _ in cyclic_chain_edges],
    )


def test_transitive_closure_of_long_paths_and_cycles():
    assert_transitive_closure(
        [
            *make_path_edges("c", 70),
            ("c3", "c40"),
            ("c10", "c12"),
            *make_cycle_edges("r", 9),
            ("r4", "c0"),
        ]
    )


def test_transitive_closure_of_dense_graph(monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 15)
    assert_transitive_closure(generate_skewed_graph(1, node_count=30, edge_count=60))


def test_alternate_paths_exclude_the_direct_edge(monkeypatch):
    monkeypatch.setattr(paths, "PASSES_BEFORE_SKIPPING", 3)
    monkeypatch.setattr(paths, "PASSES_BEFORE_CLOSURE", 5)
    cyclic_subgraph = [("u", "v"), ("u", "w"), ("w", "u"), ("x", "v")]
    edges = [
        *generate_skewed_graph(2, edge_count=50),
        *cyclic_subgraph,
        *make_path_edges("c", 200),
        ("c0", "c200"),
        *make_cycle_edges("r", 6),
    ]
    edges += [*make_path_with_skip_edges("l", 40), ("l0", "l41")]
    expected = []
    for edge in edges:
        other_edges = [other for other in edges if other != edge]
        if hops := compute_distances(other_edges, edge[0]).get(edge[1]):
            expected.append((*edge, hops))
    assert_same_rows(
        paths.find_shortest_alternate_paths(make_df("src string, dst string", edges)),
        expected,
    )


def test_connected_components():
    edges = [
        *generate_skewed_graph(3, node_count=200),
        *make_path_edges("c", 300),
        ("alone", "alone"),
        ("a", "b"),
        ("b", "a"),
        ("a", "b"),
    ]
    assert_same_rows(
        connected_components(make_df(EDGE_SCHEMA, edges)),
        components_to_rows(find_connected_components(edges)),
    )


@pytest.mark.parametrize("closure_budget", [0, components.CLOSURE_BUDGET])
def test_strongly_connected_components(monkeypatch, closure_budget):
    monkeypatch.setattr(components, "CLOSURE_BUDGET", closure_budget)
    bridges = [("r5", "between"), ("between", "s1"), ("s0", "t0"), ("c9", "r0")]
    edges = [
        *generate_skewed_graph(4, edge_count=40),
        *make_cycle_edges("r", 100),
        *make_cycle_edges("s", 2),
        *make_cycle_edges("t", 3),
        *make_path_edges("c", 9),
        *bridges,
    ]
    reachable = {src: compute_distances(edges, src) for src, _ in edges}
    groups = {
        frozenset(
            other for other in reachable[node] if node in reachable.get(other, ())
        )
        for node in reachable
    }
    assert_same_rows(
        strongly_connected_components(make_df(EDGE_SCHEMA, edges)),
        components_to_rows(group for group in groups if len(group) > 1),
    )


def test_pagerank_matches_power_iteration():
    edges = add_random_weights(generate_skewed_graph(5))
    nodes = {node for edge in edges for node in edge[:2]} | {"isolated"}
    out_weights = Counter()
    for src, _, strength in edges:
        out_weights[src] += strength

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        inflow = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst, strength in edges:
            inflow[dst] += scores[src] * strength / out_weights[src]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}

    in_degree = Counter(dst for _, dst, _ in edges)
    ranks_df = pagerank(
        make_df("node string", [(node,) for node in nodes]),
        make_df(EDGE_SCHEMA, edges),
        iterations=7,
    )
    assert_same_rows(
        ranks_df, [(node, scores[node], in_degree[node]) for node in nodes]
    )


def test_label_propagation_separates_communities_linked_by_low_weight_edges():
    groups = [["a1", "a2", "a3", "a4"], ["b1", "b2", "b3"], ["c1", "c2"]]
    undirected_edges = [
        (*pair, 10) for group in groups for pair in combinations(group, 2)
    ] + [("a4", "b1", 1), ("b3", "c1", 1)]
    edges_df = make_df(
        "src string, dst string, weight bigint",
        undirected_edges
        + [(dst, src, weight) for src, dst, weight in undirected_edges],
    )
    assert find_connected_components(
        collect_sorted_rows(propagate_labels(edges_df, passes=3))
    ) == set(map(frozenset, groups))
