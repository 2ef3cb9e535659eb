"""Test that count-based ID allocation matches processing the requests sequentially."""

import random
from itertools import count

import pytest

from skillweave.operators import id_allocation, ranking
from skillweave.operators.id_allocation import allocate_ids
from tests.support import make_df, collect_sorted_rows


def allocate_ids_sequentially(bases, taken):
    used_ids, ids = set(taken), []
    for base in bases:
        candidates = (
            base if suffix == 1 else f"{base}-{suffix}" for suffix in count(1)
        )
        ids.append(
            next(candidate for candidate in candidates if candidate not in used_ids)
        )
        used_ids.add(ids[-1])
    return ids


def run_id_allocation(bases, taken):
    # Positions are non-contiguous and restart for each value of `piece`.
    rows = [(index // 50, index % 50 * 3, base) for index, base in enumerate(bases)]
    requests_df = make_df("piece int, position bigint, base string", rows).repartition(
        3
    )
    ids_df = allocate_ids(
        requests_df,
        make_df("id string", [(existing_id,) for existing_id in taken]),
        ["piece", "position"],
    )
    return [row[-1] for row in collect_sorted_rows(ids_df, "piece", "position", "id")]


def test_resolves_collisions_between_numbered_bases_and_generated_suffixes():
    bases = [
        "a",
        "a",
        "a-2",
        "b-2",
        "b",
        "b",
        "c",
        "c",
        "d-02",
        "d-1",
        "d",
        "d",
        "e-99999999999999999999",
        "e",
    ]
    expected = [
        "a",
        "a-2",
        "a-2-2",
        "b-2",
        "b",
        "b-3",
        "c-2",
        "c-4",
        "d-02",
        "d-1",
        "d",
        "d-2",
        bases[-2],
        "e",
    ]
    assert run_id_allocation(bases, taken=["c", "c-3"]) == expected


def test_empty_input_allocates_no_ids():
    assert run_id_allocation([], taken=["a"]) == []


@pytest.mark.parametrize("in_slices", [False, True])
def test_matches_sequential_allocation_on_skewed_random_bases(monkeypatch, in_slices):
    if in_slices:
        monkeypatch.setattr(ranking, "SLICE_WIDTH", 7)
        monkeypatch.setattr(id_allocation, "CONTEST_BLOCK", 4)
    rng = random.Random(in_slices)

    def generate_name():
        if rng.random() < 0.4:
            return "hot" if rng.random() < 0.8 else f"hot-{rng.randint(1, 120)}"
        suffixes = (
            f"-{rng.randint(1, 4)}" for _ in range(rng.choice([0, 0, 0, 1, 1, 2, 3]))
        )
        return f"n{rng.randrange(25)}" + "".join(suffixes)

    bases = [generate_name() for _ in range(900)]
    taken = {generate_name() for _ in range(80)}
    assert run_id_allocation(bases, taken) == allocate_ids_sequentially(bases, taken)
