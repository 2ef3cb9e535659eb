"""Allocate readable ids in first-come, first-served order without processing requests sequentially.

A request with the base ``foo`` gets the first free id among ``foo``, ``foo-2``, ``foo-3`` and so on. These are
slots 1, 2, 3 of the base. The k-th request for a base gets its k-th unblocked slot, which can be computed
from running counts.

Different bases can collide in only one way: ``foo-2`` is both slot 2 of ``foo`` and slot 1 of the base ``foo-2``.
The conflict is between the requests for the parent base and the first request for the suffixed base (role
``rival``). Conflicts are resolved first, and each one blocks the slot for the losing base.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from skillweave.functions.sql import quoted
from skillweave.operators.joins import lookup_join
from skillweave.operators.ranking import (
    first_per_key,
    with_free_slot,
    with_running_total,
)
from skillweave.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Matches ids whose suffix could have been generated: a base, a hyphen, and a number >= 2 that fits in a bigint.
_NUMBERED_ID_PATTERN = r"(?s)\A(.*)-([2-9]|[1-9][0-9]{1,17})\z"
_SLOT_ID_SQL = "if(slot = 1, base, base || '-' || slot)"

# Conflicts for this many consecutive slots of a base are collected and resolved in a single row.
CONTEST_BLOCK = 4_096


def allocate_ids(
    requests: DataFrame, taken: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add an ``id`` column to ``requests``, with the same result as allocating ids sequentially.

    ``requests`` must have a non-null ``base`` and the ``order_by`` columns, which form a unique key ending in an
    integer position. ``taken`` has one row per previously issued ``id``.
    """
    requests = materialize(requests)
    occupants, counts = materialize_measured(
        _find_slot_occupants(requests, taken, order_by),
        rows=count("*"),
        rivals=expr("count_if(role = 'rival')"),
    )
    row_bound = counts["rows"]
    blocked = occupants.filter("role = 'taken'").select("base", "slot")
    if counts["rivals"]:
        blocked = blocked.unionByName(
            _find_skipped_slots(_find_slot_conflicts(occupants, order_by, row_bound))
        )
    ranked = with_running_total(
        requests, "turn", "1", ["base"], order_by, row_bound=row_bound
    )
    return with_free_slot(ranked, blocked, ["base"], row_bound).selectExpr(
        *requests.columns, f"{_SLOT_ID_SQL} AS id"
    )


def _find_slot_occupants(
    requests: DataFrame, taken: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return all rows that can occupy a slot of a requested base, with ``role`` ``claim``, ``taken`` or ``rival``."""
    prefix, suffix = (
        f"regexp_extract(id, {quoted(_NUMBERED_ID_PATTERN)}, {group})"
        for group in (1, 2)
    )
    parsed_id_sql = (
        f"struct({prefix} AS base, try_cast(nullif({suffix}, '') AS bigint) AS slot)"
    )
    taken_slots = taken.selectExpr(
        f"inline(array(struct(id AS base, 1L AS slot), {parsed_id_sql}))",
        "'taken' AS role",
    )
    competing_requests = (
        first_per_key(
            requests.filter(col("base").rlike(_NUMBERED_ID_PATTERN)), ["base"], order_by
        )
        .selectExpr("base AS id", *order_by)
        .join(taken, "id", "left_anti")
        .selectExpr(f"inline(array({parsed_id_sql}))", "'rival' AS role", *order_by)
    )
    slots = taken_slots.unionByName(
        competing_requests, allowMissingColumns=True
    ).filter("slot IS NOT NULL")
    relevant = lookup_join(
        slots, requests.select("base").distinct(), "base", "left_semi"
    )
    return relevant.unionByName(
        requests.selectExpr("base", "'claim' AS role", *order_by),
        allowMissingColumns=True,
    )


def _find_slot_conflicts(
    occupants: DataFrame, order_by: Sequence[str], row_bound: int
) -> DataFrame:
    """Return each conflicting slot with its ``lead``: how many more slots the parent base must skip to get it first.

    The parent base cannot reach slots above ``row_bound``, so those are excluded.
    """
    conflicts = occupants.filter(f"role = 'rival' AND slot <= {row_bound}")
    for role, sort_by in (("claim", order_by), ("taken", ["slot"])):
        combined = conflicts.unionByName(
            occupants.filter(f"role = '{role}'"), allowMissingColumns=True
        )
        counted = with_running_total(
            combined,
            f"{role}_before",
            f"int(role = '{role}')",
            ["base"],
            sort_by,
            (),
            row_bound,
        )
        conflicts = counted.filter("role = 'rival'")
    return conflicts.selectExpr(
        "base", "slot", "slot - claim_before - taken_before AS lead"
    )


def _find_skipped_slots(conflicts: DataFrame) -> DataFrame:
    """Return the ``base`` and ``slot`` that the losing side of each conflict must skip.

    Each slot the parent base loses shifts its later requests up by one, so conflicts are resolved in slot order
    within blocks. A block starts from ``skipped``, the number of lower slots its base has skipped. That offset
    depends on other blocks, so resolution repeats until the offsets reach a fixed point.
    """
    blocks = _resolve_conflicts(
        conflicts.groupBy("base", expr(f"slot DIV {CONTEST_BLOCK} AS block")).agg(
            expr("sort_array(collect_list(struct(slot, lead))) AS contests"),
            expr("0L AS skipped"),
        )
    )
    prior_lost_sql = "sum(lost) OVER (PARTITION BY base ORDER BY block) - lost"
    while True:
        retained_slots = blocks.selectExpr(
            "base", "explode(array_except(contests.slot, lost_slots)) AS slot"
        )
        blocked_first_slots = retained_slots.selectExpr(
            f"{_SLOT_ID_SQL} AS base", "1L AS slot"
        )
        corrections, correction_count = materialize_counted(
            blocks.selectExpr("base", "block", "skipped", "size(lost_slots) AS lost")
            .join(blocked_first_slots, "base", "left")
            .selectExpr(
                "base",
                "block",
                f"int(slot IS NOT NULL) + {prior_lost_sql} - skipped AS correction",
            )
            .filter("correction != 0")
        )
        if not correction_count:
            return blocks.selectExpr("base", "explode(lost_slots) AS slot").unionByName(
                blocked_first_slots
            )
        corrected = blocks.join(corrections, ["base", "block"], "left")
        blocks = _resolve_conflicts(
            corrected.withColumn("skipped", expr("skipped + coalesce(correction, 0)"))
        )


def _resolve_conflicts(blocks: DataFrame) -> DataFrame:
    """Add each block's ``lost_slots``: the slots allocated to a suffixed base instead of the parent base."""
    lost_slots_sql = """aggregate(contests, CAST(array() AS array<bigint>), (lost, contest) ->
        if(skipped + size(lost) < contest.lead, array_append(lost, contest.slot), lost))"""
    return materialize(
        blocks.selectExpr(
            "base", "block", "contests", "skipped", f"{lost_slots_sql} AS lost_slots"
        )
    )
