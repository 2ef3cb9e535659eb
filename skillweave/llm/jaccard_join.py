"""Jaccard similarity self-join over word shingles, with Bayesian candidate pruning.

1. Texts with the same word sequence are collapsed into one node, so duplicates add no further work.
2. Nodes that share a band of their MinHash signatures are candidates. They are compared in tiles of bounded size.
3. Within a tile, signatures are compared incrementally, and a pair is pruned once the posterior probability that it
   meets the threshold falls below the tolerance.
4. Texts are fetched only for nodes that are still in a candidate pair, and each remaining pair is verified on the
   actual shingles rather than their hashes.

The resulting similarity graph has no false positive edges (links). A pair exactly at the threshold is missed with a
probability on the order of the tolerance, and more similar pairs far less often. Candidates are not capped: counting
the edges among n similar texts takes O(n^2) comparisons, distributed across tasks.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from skillweave.frames import union_all
from skillweave.llm.candidate_tiles import (
    HOME_BAND,
    TILE_KEY,
    TILE_KEY_TYPES,
    Candidates,
)
from skillweave.llm.corpus import ROW_KEY_TYPE, keyed_texts, shuffle_partitions
from skillweave.llm.duplicate_groups import DuplicateGroups
from skillweave.llm.key_join import join_on_row_key
from skillweave.llm.minhash import MinHasher
from skillweave.llm.tasks import map_rows
from skillweave.operators.components import connected_components
from skillweave.operators.joins import lookup_join
from skillweave.storage.scratch import materialize, materialize_counted

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
    count_links: bool = True,
) -> DuplicateGroups:
    """Group near-duplicate rows into connected components. The smallest ``doc_id`` (nulls first) is canonical.

    Two rows are linked if the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``.
    Texts are lowercased and split on ASCII whitespace, and are never truncated. Each row gets ``class_size``, the size
    of its group, and ``n_links``, the number of other rows it is linked to, including exact duplicates. If
    ``count_links`` is false, ``n_links`` is omitted. The groups are the same, but a very large cluster is connected
    using a few links per text, and further comparisons within it are skipped.

    A text shorter than one shingle is linked only to texts with the same words, so null, empty and blank texts form
    one group. Rows with the same id and text are all counted, and one is kept. Empty input produces no groups. Other
    columns are ignored, whatever their names.
    """
    hasher = MinHasher(shingle_words, threshold, tolerance)
    sketches, nodes = _compute_signatures(docs, hasher)

    def summarise_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for members in _iter_tiles(rows):
            yield from _summarise_links(
                members, _verify_pairs(members, shingle_words, threshold)
            )

    def summarise_tiles(tiles: DataFrame) -> DataFrame:
        tile_members = _candidate_tile_members(docs, nodes, tiles, hasher)
        return materialize(
            map_rows(
                tile_members,
                summarise_partition,
                "node bigint, root bigint, linked_rows bigint",
            )
        )

    candidates = _candidates(nodes, hasher)
    probe_summaries = []
    if not count_links and not candidates.probes().isEmpty():
        probe_summaries.append(summarise_tiles(candidates.probes()))
        candidates = candidates.settled_by(_components(*probe_summaries))
    summaries = union_all([*probe_summaries, summarise_tiles(candidates.tiles())])

    components = _components(summaries)
    degrees = summaries.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    node_attrs = nodes.select("node", "digest", "first_row", "copies")
    linked = materialize(
        node_attrs.join(components.select("node", "component_id"), "node").join(
            degrees, "node"
        )
    )

    groups = linked.groupBy("component_id").agg(
        F.min("first_row").alias("leader"), F.sum("copies").alias("size")
    )
    assigned = lookup_join(linked, groups, "component_id").select(
        "digest", "leader", "size", "linked_rows"
    )
    node_groups = node_attrs.join(assigned, "digest", "left").selectExpr(
        "digest",
        "coalesce(leader, first_row) AS leader",
        "coalesce(size, copies) AS class_size",
        "copies - 1 + coalesce(linked_rows, 0) AS n_links",
    )
    key_counts = sketches.groupBy("row_key", "digest").agg(
        F.count("*").alias("repeats")
    )
    members = lookup_join(key_counts, node_groups, "digest").drop("digest")
    return DuplicateGroups(docs, members if count_links else members.drop("n_links"))


def similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the pairs of distinct texts that ``find_near_duplicates`` links.

    Each row has ``doc_id``, a larger ``other_id``, and ``jaccard``. Texts with the same words are represented by their
    smallest id. A cluster of n similar texts produces O(n^2) rows.
    """
    hasher = MinHasher(shingle_words, threshold, tolerance)

    def emit_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for members in _iter_tiles(rows):
            for i, neighbours, similarities in _verify_pairs(
                members, shingle_words, threshold
            ):
                for j, similarity in zip(
                    neighbours.tolist(), similarities.tolist(), strict=True
                ):
                    yield members[i].doc_id, members[j].doc_id, similarity

    _, nodes = _compute_signatures(docs, hasher)
    tile_members = _candidate_tile_members(
        docs, nodes, _candidates(nodes, hasher).tiles(), hasher
    )
    pairs = map_rows(
        tile_members, emit_pairs, "one bigint, other bigint, jaccard double"
    )
    sorted_ids = sort_array(array("one", "other"))
    return pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
    )


def split_words(text: str) -> list[bytes]:
    """Split a text on ASCII whitespace into lowercase, UTF-8 encoded words."""
    return text.lower().encode().split()


def _compute_signatures(
    docs: DataFrame, hasher: MinHasher
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches with a ``digest`` of the words, and one ``node`` id and signature per distinct digest."""

    def compute_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            words = split_words(text)
            yield key, hashlib.sha256(b" ".join(words)).digest()[:16], len(
                words
            ), hasher.signature(words)

    schema = f"row_key {ROW_KEY_TYPE}, digest binary, n_words bigint, signature binary"
    sketches = materialize(map_rows(keyed_texts(docs), compute_sketches, schema))
    nodes = sketches.groupBy("digest", "n_words", "signature").agg(
        F.min("row_key").alias("first_row"), F.count("*").alias("copies")
    )
    # The generated ids are non-deterministic, but stable once materialized.
    return sketches, materialize(
        nodes.withColumn("node", monotonically_increasing_id())
    )


def _candidates(nodes: DataFrame, hasher: MinHasher) -> Candidates:
    width = 2 * hasher.band_values
    buckets = ", ".join(
        f"xxhash64(substring(signature, {band * width + 1}, {width}))"
        for band in range(hasher.bands)
    )
    with_signatures = nodes.filter("signature IS NOT NULL")
    return Candidates.among(
        with_signatures.selectExpr("node", "n_words", f"array({buckets}) AS buckets")
    )


def _components(summaries: DataFrame) -> DataFrame:
    return connected_components(
        summaries.filter("node != root")
        .selectExpr("node AS src", "root AS dst")
        .distinct()
    )


def _candidate_tile_members(
    docs: DataFrame, nodes: DataFrame, tiles: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the tile key and ``_Member`` fields of every node still paired after pruning, partitioned by tile."""

    def prune_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tile_key, members in groupby(rows, lambda row: row[: len(TILE_KEY)]):
            yield from _prune_tile(
                hasher, tile_key, [row[len(TILE_KEY) :] for row in members]
            )

    with_signatures = tiles.join(nodes.select("node", "signature"), "node").select(
        *tiles.columns, "signature"
    )
    schema = f"{TILE_KEY_TYPES}, seat int, node bigint, partners binary"
    candidates = materialize(
        map_rows(
            _partition_by_tile(with_signatures, "block", "node"),
            prune_partition,
            schema,
        )
    )

    candidate_keys, key_count = materialize_counted(
        nodes.join(candidates.select("node").distinct(), "node").selectExpr(
            "first_row AS row_key", "node", "copies"
        )
    )
    texts = join_on_row_key(
        keyed_texts(docs), candidate_keys, key_count
    ).dropDuplicates(["node"])
    members = candidates.join(texts.withColumn("doc_id", col("row_key.doc_id")), "node")
    return _partition_by_tile(members.select(*TILE_KEY, *_Member._fields), "seat")


def _partition_by_tile(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Assign each bucket's tiles to partitions round-robin, avoiding the skew that hash partitioning would cause."""
    n_partitions = shuffle_partitions(df)
    part_id = expr(
        f"int(pmod(hash(band, bucket) + high_block * (high_block + 1) DIV 2 + low_block, {n_partitions}))"
    )
    return df.repartitionById(n_partitions, part_id).sortWithinPartitions(
        *TILE_KEY, *sort_cols
    )


def _prune_tile(
    hasher: MinHasher, tile_key: tuple, members: list[tuple]
) -> Iterator[tuple]:
    """Prune a tile's pairs and yield each member still in a pair, with a bitmap of its higher-indexed candidates."""
    band, _, low_block, high_block = tile_key
    blocks, nodes, home_buckets, signatures = zip(*members, strict=True)
    blocks = np.array(blocks)
    home_buckets = np.array(home_buckets)
    signatures = hasher.matrix(signatures)
    high_indices = np.flatnonzero(blocks == high_block)
    is_paired = np.zeros(len(nodes), bool)
    bitmaps = {}
    for i in np.flatnonzero(blocks == low_block).tolist():
        candidates = high_indices[high_indices > i]
        if band == HOME_BAND:
            candidates = hasher.prune(signatures, i, candidates)
        else:
            candidates = hasher.prune(
                signatures, i, candidates[home_buckets[candidates] != home_buckets[i]]
            )
            candidates = hasher.first_meet_in(band, signatures, i, candidates)
        if len(candidates):
            is_paired[i] = is_paired[candidates] = True
            bitmaps[i] = np.packbits(np.bincount(candidates)).tobytes()
    return (
        (*tile_key, position, nodes[position], bitmaps.get(position))
        for position in np.flatnonzero(is_paired).tolist()
    )


class _Member(NamedTuple):
    seat: int
    node: int
    doc_id: int | None
    copies: int
    partners: bytes | None
    text: str


_Links = tuple[int, np.ndarray, np.ndarray]


def _iter_tiles(rows: Iterator[tuple]) -> Iterator[list[_Member]]:
    for _, members in groupby(rows, lambda row: row[: len(TILE_KEY)]):
        yield [_Member(*row[len(TILE_KEY) :]) for row in members]


def _shingle_sets(
    texts: Iterable[str], shingle_words: int
) -> tuple[list[np.ndarray], int]:
    """Encode shingles as integer ids. Return each text's distinct ids and an upper bound on all ids."""
    vocabulary = defaultdict(count().__next__)
    encoded = [
        np.fromiter(map(vocabulary.__getitem__, split_words(text)), np.int64)
        for text in texts
    ]
    shingles = words = np.concatenate(encoded)
    for offset in range(1, shingle_words):
        shingles = np.unique(
            shingles[:-1] * len(vocabulary) + words[offset:], return_inverse=True
        )[1]
    ends = np.cumsum([len(doc) for doc in encoded])
    per_doc = (
        np.sort(shingles[end - len(doc) : end - shingle_words + 1])
        for doc, end in zip(encoded, ends, strict=True)
    )
    return [ids[np.diff(ids, prepend=-1) > 0] for ids in per_doc], len(words)


def _verify_pairs(
    members: list[_Member], shingle_words: int, threshold: float
) -> Iterator[_Links]:
    """Verify a tile's pairs by exact Jaccard similarity.

    Yield a member's index, the indices of later members that meet the threshold with it, and their similarities.
    """
    shingle_sets, id_bound = _shingle_sets(
        (member.text for member in members), shingle_words
    )
    positions = np.array([member.seat for member in members])
    sizes = np.array([len(ids) for ids in shingle_sets])
    shingle_mask = np.zeros(id_bound, np.uint8)
    for i, member in enumerate(members):
        if member.partners:
            candidates = positions.searchsorted(
                np.flatnonzero(np.unpackbits(np.frombuffer(member.partners, np.uint8)))
            )
            shingle_mask[shingle_sets[i]] = 1
            is_shared = shingle_mask[
                np.concatenate([shingle_sets[j] for j in candidates.tolist()])
            ]
            shingle_mask[shingle_sets[i]] = 0
            overlaps = np.add.reduceat(
                is_shared,
                sizes[candidates].cumsum() - sizes[candidates],
                dtype=np.int64,
            )
            similarities = overlaps / (sizes[i] + sizes[candidates] - overlaps)
            if (is_match := similarities >= threshold).any():
                yield i, candidates[is_match], similarities[is_match]


def _summarise_links(
    members: list[_Member], links: Iterable[_Links]
) -> Iterator[tuple[int, int, int]]:
    """Yield each linked node, the root of its connected component within the tile, and its number of linked rows."""
    row_counts = np.array([member.copies for member in members])
    linked_rows = np.zeros_like(row_counts)
    roots = np.arange(len(members))
    for i, neighbours, _ in links:
        linked_rows[i] += row_counts[neighbours].sum()
        linked_rows[neighbours] += row_counts[i]
        merge_mask = np.zeros(len(members), bool)
        merge_mask[roots[neighbours]] = True
        roots[merge_mask[roots]] = roots[i]
    return (
        (members[i].node, members[roots[i]].node, int(linked_rows[i]))
        for i in np.flatnonzero(linked_rows)
    )
