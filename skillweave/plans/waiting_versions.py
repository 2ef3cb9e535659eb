"""Dry-run the import of all pending feed versions at once.

The input is the ``feed_exports`` table, with one row per array element of each version.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, lit, unix_micros

from skillweave.concurrency import run_concurrently
from skillweave.functions.times import utc_stamp
from skillweave.plans import feed_changes, ledger
from skillweave.plans.feed_records import (
    IS_SKILL,
    list_violations,
    parse_elements,
    find_duplicate_ids,
)
from skillweave.plans.skill_ids import assign_stable_ids
from skillweave.sources.feed_files import BATCH_PREFIX
from skillweave.storage.scratch import materialize

IMPORT_ORDER = ("imported_at", "version_label", "file_position")

_LOCATION_COLUMNS = ("version_label", "array_name", "file_position")


def _parse_exports(exports: DataFrame, *columns: str) -> DataFrame:
    """Parse the elements once and materialize only the given columns and those needed for validation."""
    batch_id = concat_ws(
        "_", lit(BATCH_PREFIX), "version_label", utc_stamp("received_at")
    )
    parsed = parse_elements(exports).withColumns(
        {"import_batch_id": batch_id, "imported_at": col("received_at")}
    )
    return materialize(
        parsed.selectExpr(
            *dict.fromkeys([*_LOCATION_COLUMNS, "source_id", "violations", *columns])
        )
    )


def violations(exports: DataFrame) -> DataFrame:
    """Return one row per element and violation that would fail its version's import."""
    return list_violations(
        _parse_exports(exports), _LOCATION_COLUMNS, version=["version_label"]
    )


def get_accepted_elements(exports: DataFrame, *columns: str) -> DataFrame:
    """Return the elements of the versions that pass validation, with at least the given columns.

    ``columns`` may include input columns, parsed columns, and the prospective ``import_batch_id`` and ``imported_at``.
    """
    parsed = _parse_exports(exports, *columns)
    invalid_versions = parsed.filter("size(violations) > 0").select("version_label")
    rejected_versions = invalid_versions.union(
        find_duplicate_ids(parsed, ["version_label"]).select("version_label")
    ).distinct()
    # Safe to broadcast: at most one row per version.
    return parsed.join(broadcast(rejected_versions), "version_label", "left_anti")


def records_with_skill_ids(exports: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each accepted record's ``source_id`` and ``name`` with its existing or newly allocated ``skill_id``."""
    elements, id_map = run_concurrently(
        lambda: get_accepted_elements(exports, "name", *IMPORT_ORDER),
        lambda: materialize(snapshots.select("source_id", "skill_id").distinct()),
    )
    return assign_stable_ids(
        elements.filter(IS_SKILL).select(*IMPORT_ORDER, "source_id", "name"),
        id_map,
        IMPORT_ORDER,
    )


def promotion_diffs(
    exports: DataFrame, snapshots: DataFrame, batches: DataFrame
) -> DataFrame:
    """Count the changes between each version that would be promoted and the batch it would replace."""
    version_cols = ["imported_at", "version_label", "import_batch_id"]
    promoted = get_accepted_elements(
        exports.filter("set_current"), *version_cols, *feed_changes.CHANGE_TYPES
    )
    loaded_batches = ledger.read_batches(batches)
    # Collects only one row per version to the driver.
    pending_versions = sorted(
        promoted.select(unix_micros(version_cols[0]), *version_cols[1:])
        .distinct()
        .collect()
    )
    lineage = [batch.batch_id for batch in loaded_batches.values() if batch.is_current]
    lineage += [
        row.import_batch_id
        for row in pending_versions
        if row.import_batch_id not in loaded_batches
    ]

    new_rows = promoted.filter(IS_SKILL).filter(
        ~col("import_batch_id").isin(list(loaded_batches))
    )
    predecessors = dict(zip(lineage[1:], lineage, strict=False))
    return feed_changes.count_changes_by_batch(
        snapshots.unionByName(new_rows, allowMissingColumns=True), predecessors
    )
