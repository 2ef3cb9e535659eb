"""Import feed versions into a store, each as one atomic batch.

A batch's skills, attributions, id map and ledger entry are staged first and committed together. A rejected or
interrupted import therefore changes no tables, consumes no skill ids and is safe to retry.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit, size

from skillweave.concurrency import map_concurrently, run_concurrently
from skillweave.errors import ImportRejected, UnknownBatch
from skillweave.frames import union_all
from skillweave.operators.partitioning import spread_out
from skillweave.plans import feed_records, ledger
from skillweave.plans.feed_changes import count_changes_between
from skillweave.plans.skill_ids import build_id_map, allocate_new_ids, upsert_id_map
from skillweave.sources.feed_files import FeedExport, open_export
from skillweave.sources.schemas import FEED_BATCHES, FEED_SNAPSHOTS, FEED_TABLES
from skillweave.storage.scratch import materialize, materialize_measured, release
from skillweave.storage.store import Store, TableFiles

logger = logging.getLogger(__name__)

_FILE_ORDER = ("piece", "file_position")


@dataclass(frozen=True)
class ValidExport:
    """A feed export that passed validation, with its parsed elements and record counts."""

    export: FeedExport
    parsed: DataFrame
    skill_count: int
    attribution_count: int


@dataclass(frozen=True)
class StagedBatch:
    """A validated export whose tables are written but not yet committed."""

    export: FeedExport
    previous_batch_id: str | None
    tables: dict[str, TableFiles]


@dataclass(frozen=True)
class ImportedBatch:
    """A committed batch. If promoted, ``changes`` holds counts by change type relative to the batch it replaced."""

    batch_id: str
    previous_batch_id: str | None
    changes: dict[str, int] = field(default_factory=dict)


def import_feed(
    store: Store,
    metadata_path: str,
    set_current: bool = True,
    imported_at: datetime | None = None,
) -> ImportedBatch:
    """Import the export referenced by a metadata file, and make it the current batch if ``set_current`` is true.

    Raises ``ImportRejected``, with the violations, if any element violates a constraint.
    """
    export = open_export(
        store.spark, str(metadata_path), imported_at or datetime.now(UTC), set_current
    )
    return commit_batch(store, stage_batch(store, validate(export)))


def import_exports(
    store: Store, exports: Iterable[FeedExport]
) -> dict[str, ImportedBatch | ImportRejected]:
    """Import exports in order and return the results by batch id. A rejected export does not block later ones.

    Exports already in the ledger are skipped, so rerunning an interrupted job resumes it.
    """
    store.create_missing(FEED_TABLES)
    existing_batches = ledger.read_batches(store["feed_batches"])
    pending_exports = {
        export.batch_id: export
        for export in exports
        if export.batch_id not in existing_batches
    }

    def try_validate(export: FeedExport) -> ValidExport | ImportRejected:
        try:
            return validate(export)
        except ImportRejected as exc:
            logger.warning("%s", exc)
            return exc

    # Validation does not depend on the store, so all exports can be validated concurrently.
    results = dict(
        zip(
            pending_exports,
            map_concurrently(try_validate, pending_exports.values()),
            strict=True,
        )
    )
    if valid_exports := [
        result for result in results.values() if isinstance(result, ValidExport)
    ]:
        skill_ids_df = plan_skill_ids(store, valid_exports)
        for validated in valid_exports:
            results[validated.export.batch_id] = commit_batch(
                store, stage_batch(store, validated, skill_ids_df)
            )
            release(validated.parsed)
    return results


def validate(export: FeedExport) -> ValidExport:
    """Parse and materialize an export, raising ``ImportRejected`` if any element violates a constraint."""
    parsed_df, counts = materialize_measured(
        feed_records.parse_elements(export.elements),
        elements=count("*"),
        skills=count_if(expr(feed_records.IS_SKILL)),
        violating=count_if(size("violations") > 0),
    )
    if counts["violating"] or not feed_records.find_duplicate_ids(parsed_df).isEmpty():
        violations_df = feed_records.list_violations(
            parsed_df, ["piece", "array_name", "file_position"]
        )
        raise ImportRejected(
            f"Version {export.version_label} has invalid or repeated records.",
            violations_df,
        )
    return ValidExport(
        export, parsed_df, counts["skills"], counts["elements"] - counts["skills"]
    )


def plan_skill_ids(store: Store, valid_exports: Sequence[ValidExport]) -> DataFrame:
    """Map each ``source_id`` to its ``skill_id``, assuming the exports are committed next in the given order."""
    existing_df = store["feed_id_map"].select("source_id", "skill_id")
    records_df = union_all(
        feed_records.extract_skill_records(validated.parsed, *_FILE_ORDER).withColumn(
            "version", lit(index)
        )
        for index, validated in enumerate(valid_exports)
    )
    return existing_df.union(
        materialize(
            allocate_new_ids(records_df, existing_df, ["version", *_FILE_ORDER]).select(
                *existing_df.columns
            )
        )
    )


def stage_batch(
    store: Store, validated: ValidExport, skill_ids_df: DataFrame | None = None
) -> StagedBatch:
    """Stage all four raw feed tables for an export, allocating skill ids unless ``skill_ids_df`` is provided."""
    store.create_missing(FEED_TABLES)
    export = validated.export
    existing_batches = ledger.read_batches(store["feed_batches"])
    if export.batch_id in existing_batches:
        raise ImportRejected(f"The ledger already has a batch {export.batch_id}.")
    if skill_ids_df is None:
        skill_ids_df = plan_skill_ids(store, [validated])

    audit_columns = {
        "import_batch_id": lit(export.batch_id),
        "imported_at": lit(export.imported_at),
    }
    elements_df = validated.parsed.withColumns(audit_columns)
    skills_df = (
        feed_records.extract_skill_records(elements_df, *audit_columns)
        .join(skill_ids_df, "source_id")
        .selectExpr(*FEED_SNAPSHOTS)
    )
    ledger_df = ledger.register_batch(
        store["feed_batches"],
        export,
        validated.skill_count,
        validated.attribution_count,
    )
    if export.set_current:
        ledger_df = ledger.promote_batch(ledger_df, export.batch_id)

    snapshot_files = store.stage_append(
        "feed_snapshots", skills_df, partition_by="import_batch_id"
    )
    staged_skills_df = store.read_appended("feed_snapshots", snapshot_files)
    writers = {
        "feed_attributions": lambda name: store.stage_append(
            name, feed_records.extract_attributions(elements_df)
        ),
        "feed_id_map": lambda name: store.stage(
            name, upsert_id_map(store[name], staged_skills_df)
        ),
        "feed_batches": lambda name: store.stage(name, ledger_df.hint("rebalance")),
    }
    staged = {"feed_snapshots": snapshot_files} | dict(
        map_concurrently(lambda name: (name, writers[name](name)), writers)
    )
    return StagedBatch(
        export,
        next(
            (batch.batch_id for batch in existing_batches.values() if batch.is_current),
            None,
        ),
        staged,
    )


def commit_batch(store: Store, staged: StagedBatch) -> ImportedBatch:
    """Commit a staged batch and, if it replaces the current batch, count the changes between them."""
    store.commit(staged.tables)
    batch_id, changes = staged.export.batch_id, {}
    if staged.export.set_current and staged.previous_batch_id is not None:
        changes = dict(
            sorted(
                count_changes_between(
                    store["feed_snapshots"], batch_id, staged.previous_batch_id
                ).collect()
            )
        )
    logger.info("Imported %s. Changes: %s", batch_id, changes or "none reported")
    return ImportedBatch(batch_id, staged.previous_batch_id, changes)


def promote(store: Store, batch_id: str) -> None:
    """Mark a registered batch as the only current one, e.g. to release a trial version or roll back to an older one."""
    if batch_id not in ledger.read_batches(store["feed_batches"]):
        raise UnknownBatch(f"The ledger has no batch {batch_id}.")
    store.publish(
        {"feed_batches": ledger.promote_batch(store["feed_batches"], batch_id)}
    )


def adopt_history(store: Store, batches_df: DataFrame, snapshots_df: DataFrame) -> None:
    """Bootstrap a store from batches imported elsewhere, preserving their skill ids."""
    store.create_missing(FEED_TABLES)
    if store.paths("feed_batches"):
        raise ImportRejected(f"{store.root} already has a feed history.")
    counts_df = snapshots_df.groupBy("import_batch_id").agg(
        count("*").alias("skill_count")
    )
    ledger_df = (
        batches_df.drop("skill_count")
        .join(counts_df, "import_batch_id", "left")
        .fillna(0, "skill_count")
    )
    derived_tables = {
        "feed_batches": ledger_df.selectExpr(*FEED_BATCHES),
        "feed_id_map": build_id_map(snapshots_df),
    }
    output_df = spread_out(snapshots_df.selectExpr(*FEED_SNAPSHOTS))
    snapshot_files, staged = run_concurrently(
        lambda: store.stage(
            "feed_snapshots", output_df, partition_by="import_batch_id"
        ),
        lambda: store.stage_all(derived_tables),
    )
    store.commit({"feed_snapshots": snapshot_files, **staged})
