"""End-to-end jobs that build and validate the serving tables from a store's inputs.

Each step is a single commit, so a job is safe to retry after failing at any point. Quality checks run after
publishing: failures are reported to the caller and do not roll back the tables or the report.
"""

from collections import ChainMap
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skillweave.analysis.builds import table_sizes
from skillweave.frames import Tables
from skillweave.jobs.build import build
from skillweave.jobs.curated_load import load_curated
from skillweave.jobs.feed_import import import_exports, promote
from skillweave.plans import feed, quality
from skillweave.plans.catalogue import Catalogue
from skillweave.plans.curated import curated_source
from skillweave.sources.feed_files import FeedExport
from skillweave.sources.schemas import RAW_TABLES
from skillweave.storage.store import Store

REPORT = "quality_report"


@dataclass(frozen=True)
class CheckOutcome:
    """Quality check results: whether all ``passed``, a ``report`` row per check and a ``summary`` per serving table.

    ``catalogue`` is the catalogue whose layers were checked, if any.
    """

    passed: bool
    report: DataFrame
    summary: DataFrame
    catalogue: Catalogue | None = None


def check(store: Store, catalogue: Catalogue | None = None) -> CheckOutcome:
    """Run quality checks on the stored serving tables and all layers of ``catalogue``, if given. Save the report."""
    results_df = (
        quality.check_serving(store)
        if catalogue is None
        else quality.check_all(catalogue, store)
    )
    store.publish({REPORT: results_df}, recreate=True)
    report_df = store[REPORT]
    summary_df = table_sizes(store).join(
        quality.failures_by_table(report_df), "table_name"
    )
    return CheckOutcome(quality.all_passed(report_df), report_df, summary_df, catalogue)


def deploy(
    store: Store,
    curated_dir: str,
    full_refresh: bool = False,
    check_sources: bool = True,
    feed_lifecycle_state: str = "published",
    earlier: Catalogue | None = None,
) -> CheckOutcome:
    """Create any missing raw tables, load the curated files, publish the serving tables and run quality checks.

    A schema change in a curated or serving table fails the deployment unless ``full_refresh`` is set, in which
    case the table is recreated. The raw feed and ontology tables are never modified.

    If only the curated files have changed since a catalogue was deployed in this session, pass it as ``earlier``. Its
    other sources are then merged and checked without being recomputed, and the feed keeps its previous lifecycle state.
    """
    store.create_missing(RAW_TABLES)
    load_curated(store, curated_dir, recreate=full_refresh)
    if earlier is None:
        catalogue = Catalogue.from_raw(store, feed_lifecycle_state)
    else:
        catalogue = earlier.with_source(curated_source(store))
    if check_sources:
        catalogue = catalogue.for_all_layers()
    build(store, catalogue, recreate=full_refresh)
    return check(store, catalogue if check_sources else None)


def upgrade_feed(
    store: Store,
    exports: Iterable[FeedExport],
    inputs: Tables | None = None,
    feed_lifecycle_state: str = "published",
    earlier: Catalogue | None = None,
) -> CheckOutcome:
    """Import pending feed versions, rebuild from the resulting current batch, and run quality checks.

    ``inputs`` supplies any raw tables missing from the store. If only the feed has changed since a catalogue
    was built in this session, pass it as ``earlier`` to avoid parsing the ontology again.
    """
    import_exports(store, exports)
    catalogue = Catalogue.from_raw(ChainMap(store, inputs or {}), feed_lifecycle_state)
    build(
        store,
        (
            catalogue
            if earlier is None
            else earlier.with_source(catalogue.sources[feed.SOURCE_LABEL])
        ),
    )
    return check(store)


def promote_and_rebuild(
    store: Store,
    batch_id: str,
    inputs: Tables | None = None,
    feed_lifecycle_state: str = "published",
) -> None:
    """Promote a registered batch to current and rebuild from it. See ``upgrade_feed`` for ``inputs``."""
    promote(store, batch_id)
    build(
        store, Catalogue.from_raw(ChainMap(store, inputs or {}), feed_lifecycle_state)
    )
