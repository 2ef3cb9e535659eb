"""Top-k set overlap search that scales even when every member is very frequent.

Query sets (``seeker_id``) and candidate sets (``offer_id``) traverse a prefix tree together. Each node is a list of
members in a global order and holds the sets containing all of them. A set expands to one child per remaining member,
until that would cost more than joining with the entire other side of its node; it is then joined there and stops.

Two sets follow the same path through their shared members. If neither stops early, they are paired at the end of the
path only if the candidate is in the first k by id there. Those k outrank the rest, as they have at least as much overlap
and smaller ids. The search is therefore exact, and the work per set is bounded by its size, not by the number of sets.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, expr, lit, size

from skillweave.frames import union_all
from skillweave.operators.joins import count_rows_per_join_key, lookup_join, tiled_join
from skillweave.operators.ranking import top_per_key
from skillweave.storage.scratch import materialize_counted


def find_top_overlap_candidates(
    queries: DataFrame, candidates: DataFrame, scope: Sequence[str], top_k: int
) -> DataFrame:
    """Return (``seeker_id``, ``offer_id``) pairs within each scope that include every query's ``top_k`` candidates.

    Candidates rank by overlap (``shared``), then by id. Both inputs need the scope columns, an ``id``, the minimum
    overlap ``required``, and a ``members`` array sorted consistently within the scope, ideally rarest first.
    A pair may appear more than once; for top-k pairs, the maximum ``shared`` value is the exact overlap.
    """
    node_keys, levels = [*scope, "path"], []
    pruned_candidates = top_per_key(
        candidates, [*scope, "members"], ["id"], top_k
    ).drop("rank")
    sides = (
        queries.withColumn("seeks", lit(True)),
        pruned_candidates.withColumn("seeks", lit(False)),
    )
    # ``spread`` estimates how many nodes per level a set is replicated to; ``members`` is the suffix after ``path``.
    frontier = union_all(sides).selectExpr(
        "*", "slice(members, 1, 0) AS path", "1D AS spread"
    )
    for depth in count():
        node_sizes = count_rows_per_join_key(
            frontier.filter("seeks"), frontier.filter("NOT seeks"), node_keys
        ).filter("pairs > 0")
        child_count_sql = (
            f"greatest(size(members) - greatest(int(required) - {depth + 1}, 0), 0)"
        )
        fanout_columns = {
            "children": expr(child_count_sql),
            "spread": expr(f"spread * {child_count_sql} / {depth + 1}"),
        }
        with_fanout = lookup_join(frontier, node_sizes, node_keys).withColumns(
            fanout_columns
        )
        stops_sql = f"if(seeks, right_rows, left_rows) <= greatest(spread, children, {top_k}) AS stops"
        level, active_query_count = materialize_counted(
            with_fanout.selectExpr(*frontier.columns, "children", stops_sql),
            expr("seeks AND NOT stops AND children > 0"),
        )
        levels.append(level)
        if not active_query_count:
            break
        expanded = level.filter("NOT stops").selectExpr(
            "*", "posexplode(slice(members, 1, children))"
        )
        child_columns = {
            "path": expr("array_append(path, col)"),
            "members": expr("slice(members, pos + 2, size(members))"),
        }
        frontier = expanded.withColumns(child_columns).select(*frontier.columns)
    return _join_candidates_at_node(union_all(levels), node_keys, top_k).select(
        *scope, "seeker_id", "offer_id", "shared"
    )


def _join_candidates_at_node(
    sets: DataFrame, node_keys: Sequence[str], top_k: int
) -> DataFrame:
    """Join queries to candidates at each tree node.

    A stopped query joins all candidates. Other queries join the stopped candidates and the first ``top_k`` of the rest.
    """
    queries = sets.filter("seeks").selectExpr(
        *node_keys, "stops AS meets_all", "id AS seeker_id", "required", "members"
    )
    candidates = sets.filter("NOT seeks")
    top_candidates = top_per_key(
        candidates.filter("NOT stops AND size(path) >= required"),
        node_keys,
        ["id"],
        top_k,
    )
    candidate_groups = (
        (candidates, True),
        (candidates.filter("stops"), False),
        (top_candidates, False),
    )
    tagged_candidates = union_all(
        df.selectExpr(
            *node_keys,
            f"{joins_all} AS meets_all",
            "id AS offer_id",
            "members AS offered",
        )
        for df, joins_all in candidate_groups
    )
    overlap = size("path") + size(array_intersect("members", "offered"))
    pairs = tiled_join(
        queries, tagged_candidates, [*node_keys, "meets_all"]
    ).withColumn("shared", overlap.cast("bigint"))
    return pairs.filter("shared >= required")
