"""Streaming jobs that import complete feed versions and maintain the ID map from snapshot rows.

Each version is imported in its own commit, and versions already in the ledger are skipped. A rejected version does
not stop the stream: its violations are appended to the ``feed_rejections`` table.
"""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from skillweave.errors import ImportRejected
from skillweave.frames import union_all
from skillweave.functions.times import from_unix_micros
from skillweave.jobs.feed_import import import_exports
from skillweave.plans.skill_ids import merge_sightings, snapshots_to_observations
from skillweave.sources.feed_files import (
    FeedExport,
    read_metadata_stream,
    exports_in,
    open_export,
    make_unreadable_export,
)
from skillweave.storage.merged import MergedTable
from skillweave.storage.store import Store
from skillweave.streaming.sink import commit_each_batch, for_each_batch

logger = logging.getLogger(__name__)

REJECTIONS = "feed_rejections"
SIGHTINGS = MergedTable("feed_sightings", merge_sightings)


def import_arriving_versions(
    exports: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Import each version in a stream of ``feed_exports`` rows. A version must arrive within one micro-batch."""
    return _start_import_stream(exports, exports_in, root, "feed_rows", interval)


def watch_inbox(
    spark: SparkSession,
    inbox: str,
    root: str,
    set_current: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Import each export when its ``*meta.json`` metadata file, which must be written last, appears under ``inbox``.

    The metadata file's modification time is the import time, so a replayed micro-batch produces the same batch IDs.
    Invalid metadata and missing exports are rejected like any malformed version, with the metadata file as the label.
    """

    def try_open_export(path: str, imported_at: datetime) -> FeedExport:
        try:
            return open_export(spark, path, imported_at, set_current)
        except (ImportRejected, FileNotFoundError) as error:
            logger.warning("%s", error)
            return make_unreadable_export(spark, path, imported_at)

    def get_exports(batch_df: DataFrame) -> list[FeedExport]:
        # Collects one row per version to the driver.
        metadata_files = sorted(
            batch_df.select(unix_micros("modificationTime"), "path").collect()
        )
        return [
            try_open_export(path, from_unix_micros(mtime_micros))
            for mtime_micros, path in metadata_files
        ]

    return _start_import_stream(
        read_metadata_stream(spark, inbox), get_exports, root, "feed_inbox", interval
    )


def _start_import_stream(
    stream: DataFrame,
    get_exports: Callable[[DataFrame], list[FeedExport]],
    root: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    def process_batch(store: Store, batch_df: DataFrame, micro_batch_id: int) -> None:
        rejections = [
            result.violations.select(lit(import_batch_id).alias("import_batch_id"), "*")
            for import_batch_id, result in import_exports(
                store, get_exports(batch_df)
            ).items()
            if isinstance(result, ImportRejected)
        ]
        staged = (
            {REJECTIONS: store.stage_append(REJECTIONS, union_all(rejections))}
            if rejections
            else {}
        )
        store.commit(staged, progress={name: micro_batch_id})

    return for_each_batch(stream, root, name, process_batch, interval)


def track_sightings(
    snapshots: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Track when each feed skill was first and last seen in ``feed_sightings``. Snapshots may arrive out of order."""
    return commit_each_batch(
        snapshots_to_observations(snapshots),
        root,
        SIGHTINGS.name,
        SIGHTINGS.stage_upsert,
        interval,
    )
