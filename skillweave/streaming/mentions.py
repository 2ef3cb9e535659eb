"""Streaming aggregations of skill mentions against a static catalogue.

Duplicates can arrive at any time, so deduplication keeps mention ids in Spark's state store without a watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from skillweave.analysis.mentions import join_term_lookup
from skillweave.functions.text import normalize_text
from skillweave.functions.times import utc_date
from skillweave.operators.joins import lookup_join
from skillweave.storage.merged import MergedTable
from skillweave.storage.scratch import materialize
from skillweave.storage.store import Store, TableFiles
from skillweave.streaming.sink import commit_each_batch

_DEMAND_KEY = ["observed_date", "skill_id"]
_DEMAND_COUNTS = ["vacancy_mentions", "person_mentions"]
_USAGE_AGGREGATES = {
    "mention_count": F.sum,
    "first_received_at": F.min,
    "last_received_at": F.max,
}


def _aggregate_demand(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_DEMAND_KEY).agg(
        *(F.sum(column).alias(column) for column in _DEMAND_COUNTS)
    )


def _build_usage_aggregates() -> list[Column]:
    return [
        agg_func(column).alias(column) for column, agg_func in _USAGE_AGGREGATES.items()
    ]


DAILY_DEMAND = MergedTable("daily_skill_demand", _aggregate_demand)
UNRESOLVED_USES = MergedTable(
    "unresolved_uses",
    lambda df: df.groupBy("term", "tenant_id").agg(*_build_usage_aggregates()),
)
LATE_OR_UNDATED_MENTIONS = "untimely_mentions"


def count_daily_demand(
    mentions: DataFrame,
    lookup: DataFrame,
    root: str,
    max_delay: timedelta = timedelta(hours=168),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert vacancy and person mention counts per skill and UTC day into ``daily_skill_demand``.

    Mentions with a missing timestamp, or received more than ``max_delay`` after their event time, are routed to
    ``untimely_mentions``. Lateness depends only on the row's own timestamps, never on processing time.
    """
    delay = unix_micros("received_at") - unix_micros("observed_at")
    is_on_time = coalesce(delay <= max_delay // timedelta(microseconds=1), lit(False))
    vacancy_flag = (col("profile_kind") == "vacancy").cast("bigint")

    def stage_tables(store: Store, batch: DataFrame) -> dict[str, TableFiles]:
        late_or_undated_files = store.stage_append(
            LATE_OR_UNDATED_MENTIONS, batch.filter(~is_on_time)
        )
        resolved = join_term_lookup(batch.filter(is_on_time), lookup)
        counts = resolved.select(
            utc_date("observed_at"), "skill_id", vacancy_flag, 1 - vacancy_flag
        )
        staged_demand = DAILY_DEMAND.stage_upsert(
            store, counts.toDF(*_DEMAND_KEY, *_DEMAND_COUNTS)
        )
        return staged_demand | {LATE_OR_UNDATED_MENTIONS: late_or_undated_files}

    return commit_each_batch(
        mentions.dropDuplicates(["mention_id"]),
        root,
        DAILY_DEMAND.name,
        stage_tables,
        interval,
    )


def track_unresolved_terms(
    mentions: DataFrame, known_terms: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert per-tenant counts and first/last received times of terms matching no synonym into ``unresolved_uses``."""
    term_lookup = materialize(known_terms.select("term").distinct())

    def stage_tables(store: Store, batch: DataFrame) -> dict[str, TableFiles]:
        unresolved = lookup_join(batch, term_lookup, "term", "left_anti")
        usage = unresolved.selectExpr(
            "term", "tenant_id", "1L", "received_at", "received_at"
        )
        return UNRESOLVED_USES.stage_upsert(
            store, usage.toDF("term", "tenant_id", *_USAGE_AGGREGATES)
        )

    terms = (
        mentions.withColumns(
            {
                "term": normalize_text("raw_text"),
                "tenant_id": normalize_text("tenant_id"),
            }
        )
        .select("mention_id", "term", "tenant_id", "received_at")
        .filter("term != ''")
    )
    return commit_each_batch(
        terms.dropDuplicates(["mention_id"]),
        root,
        UNRESOLVED_USES.name,
        stage_tables,
        interval,
    )


def backlog(store: Store) -> DataFrame:
    """Return one row per unresolved term, with exact mention and distinct tenant counts."""
    mention_count, *timestamp_aggs = _build_usage_aggregates()
    return (
        UNRESOLVED_USES.read(store)
        .groupBy("term")
        .agg(mention_count, count("*").alias("tenant_count"), *timestamp_aggs)
    )
