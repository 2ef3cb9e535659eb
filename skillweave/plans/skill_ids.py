"""Maintain the stable mapping from publisher ids to human-readable skill ids.

A skill id is derived from the record's name when it is first seen. It stays the same if the record is renamed
or missing from later batches, and is never reused.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skillweave.functions.text import id_base
from skillweave.operators.id_allocation import allocate_ids
from skillweave.operators.ranking import first_per_key


def snapshots_to_observations(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot row to a single-observation history in the schema ``merge_sightings`` expects."""
    return snapshots.selectExpr(
        "source_id",
        "skill_id",
        "imported_at AS first_seen_at",
        "imported_at AS last_seen_at",
        "name AS first_name",
        "name AS last_name",
        "1L AS batch_count",
        "import_batch_id AS first_batch_id",
        "import_batch_id AS last_batch_id",
    )


def merge_sightings(histories: DataFrame) -> DataFrame:
    """Aggregate partial histories into one row per ``source_id``, regardless of input order."""
    return (
        histories.groupBy("source_id")
        .agg(
            F.min(
                struct("first_seen_at", "first_batch_id", "first_name", "skill_id")
            ).alias("first"),
            F.max(struct("last_seen_at", "last_batch_id", "last_name")).alias("last"),
            F.sum("batch_count").alias("batch_count"),
        )
        .select("source_id", "first.*", "last.*", "batch_count")
        .select(*histories.columns)
    )


def build_id_map(snapshots: DataFrame) -> DataFrame:
    """Reconstruct the id map from the imported snapshots."""
    return merge_sightings(snapshots_to_observations(snapshots)).drop(
        "batch_count", "first_batch_id", "last_batch_id"
    )


def allocate_new_ids(
    records: DataFrame, id_map: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Allocate a ``skill_id`` to each unmapped ``source_id``, keeping the ``order_by`` columns of its first record.

    Records are processed in ``order_by`` order; the last of those columns is an integer position. Each gets the
    first available id among ``base``, ``base-2``, ``base-3`` and so on, where ``base`` is derived from its name.
    """
    unmapped = records.select("source_id", "name", *order_by).join(
        id_map, "source_id", "left_anti"
    )
    requests = first_per_key(unmapped, ["source_id"], order_by).select(
        "source_id", *order_by, id_base("name").alias("base")
    )
    new_ids = allocate_ids(
        requests, id_map.select(col("skill_id").alias("id")), order_by
    )
    return new_ids.select("source_id", col("id").alias("skill_id"), *order_by)


def assign_stable_ids(
    records: DataFrame, id_map: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add each record's existing or newly allocated ``skill_id``. ``is_new`` flags the first record of a new id."""
    new_ids = allocate_new_ids(records, id_map, order_by).select(
        "source_id", "skill_id", struct(*order_by).alias("taken_at")
    )
    all_ids = id_map.select("source_id", "skill_id").unionByName(
        new_ids, allowMissingColumns=True
    )
    is_new = col("taken_at").eqNullSafe(struct(*order_by))
    return records.join(all_ids, "source_id").select(
        *records.columns, "skill_id", is_new.alias("is_new")
    )


def upsert_id_map(id_map: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch: insert new ids, update the last-seen time and name of matched ids, and keep the rest."""
    updates = batch.selectExpr(
        "source_id", "skill_id AS issued_id", "name", "imported_at"
    )
    return id_map.join(updates, "source_id", "full").selectExpr(
        "source_id",
        "coalesce(skill_id, issued_id) AS skill_id",
        "coalesce(first_seen_at, imported_at) AS first_seen_at",
        "coalesce(imported_at, last_seen_at) AS last_seen_at",
        "coalesce(first_name, name) AS first_name",
        "coalesce(name, last_name) AS last_name",
    )
