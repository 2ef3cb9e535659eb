"""Queries that run a streaming job over all currently available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from skillweave.analysis.mentions import term_lookup
from skillweave.analysis.vocabulary import served_terms
from skillweave.plans.catalogue import Catalogue
from skillweave.plans.ledger import get_current_snapshot
from skillweave.queries.inputs import create_store_with_history
from skillweave.sources.table_folder import TableFolder
from skillweave.storage.store import Store
from skillweave.streaming import edits, feed, mentions


def stream_feed_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import feed versions as they arrive and return the current batch once the stream finishes."""
    folder = TableFolder(spark, data_dir)
    root = create_store_with_history(folder).root
    # A micro-batch size limit could split a feed version across micro-batches.
    feed.import_arriving_versions(
        folder.stream("feed_exports", max_batch_bytes=None), root
    ).awaitTermination()
    store = Store(spark, root)
    return get_current_snapshot(store["feed_snapshots"], store["feed_batches"]).select(
        "source_id",
        "skill_id",
        "name",
        "type_name",
        "category_id",
        "subcategory_id",
        "import_batch_id",
        "imported_at",
    )


def stream_skill_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each feed skill was first and last seen, handling out-of-order snapshot rows."""
    root = Store.temporary(spark).root
    feed.track_sightings(
        TableFolder(spark, data_dir).stream("feed_snapshots"), root
    ).awaitTermination()
    return feed.SIGHTINGS.read(Store(spark, root)).drop(
        "first_batch_id", "last_batch_id"
    )


def stream_tenant_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each tenant's effective overrides, handling toggled, duplicate and late-arriving events."""
    root = Store.temporary(spark).root
    edits.track_overrides(
        TableFolder(spark, data_dir).stream("tenant_overrides"), root
    ).awaitTermination()
    return edits.EFFECTIVE_OVERRIDES.read(Store(spark, root))


def stream_capability_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge curator edits into the capability links, without a full rebuild."""
    folder = TableFolder(spark, data_dir)
    store = Store.temporary(spark)
    edits.initialize_live_links(store, Catalogue.from_raw(folder))
    edits.merge_link_edits(
        folder.stream("curated_links"), store.root
    ).awaitTermination()
    return edits.LIVE_LINKS.read(Store(spark, store.root))


def stream_daily_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each skill's daily mentions by vacancies (demand) and by people (supply)."""
    folder = TableFolder(spark, data_dir)
    root = Store.temporary(spark).root
    lookup_df = term_lookup(Catalogue.from_raw(folder))
    mentions.count_daily_demand(
        folder.stream("skill_mentions"), lookup_df, root
    ).awaitTermination()
    return mentions.DAILY_DEMAND.read(Store(spark, root))


def stream_unresolved_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the backlog of user-entered terms that the catalogue cannot resolve."""
    folder = TableFolder(spark, data_dir)
    root = Store.temporary(spark).root
    known_terms_df = served_terms(Catalogue.from_raw(folder))
    mentions.track_unresolved_terms(
        folder.stream("skill_mentions"), known_terms_df, root
    ).awaitTermination()
    return mentions.backlog(Store(spark, root))
