"""Streaming jobs for curator and tenant edits.

Every merge function is commutative and associative, so late edits are always handled and no watermark is needed.
The stored table is the only state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from skillweave.analysis.tenants import get_latest_overrides
from skillweave.model import LINKS, VISIBILITY_STATES
from skillweave.plans.catalogue import Catalogue
from skillweave.plans.curated import clean_columns, clean_curated
from skillweave.plans.merge import link_aggregates
from skillweave.storage.merged import MergedTable
from skillweave.storage.store import Store, TableFiles
from skillweave.streaming.sink import commit_each_batch


def _aggregate_links(links: DataFrame) -> DataFrame:
    return links.groupBy(*LINKS.key).agg(
        *link_aggregates(), F.sum("curated_rows").alias("curated_rows")
    )


EFFECTIVE_OVERRIDES = MergedTable(
    "effective_overrides",
    lambda overrides: get_latest_overrides(
        overrides, ["kind", "tenant_id", "entity_id"]
    ),
)
LIVE_LINKS = MergedTable("live_capability_links", _aggregate_links)
UNUSABLE_OVERRIDES = "unusable_overrides"


def track_overrides(
    overrides: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest override for each tenant and entity into ``effective_overrides``.

    Rows with a missing ID or an unknown visibility state are quarantined in ``unusable_overrides``.
    """
    has_ids = col("tenant_id").isNotNull() & col("entity_id").isNotNull()
    is_valid = has_ids & coalesce(
        col("visibility_state").isin(*VISIBILITY_STATES), lit(False)
    )

    def stage_batch(store: Store, batch_df: DataFrame) -> dict[str, TableFiles]:
        quarantined = store.stage_append(UNUSABLE_OVERRIDES, batch_df.filter(~is_valid))
        return EFFECTIVE_OVERRIDES.stage_upsert(store, batch_df.filter(is_valid)) | {
            UNUSABLE_OVERRIDES: quarantined
        }

    cleaned_df = clean_columns(overrides, dict(overrides.dtypes))
    return commit_each_batch(
        cleaned_df, root, EFFECTIVE_OVERRIDES.name, stage_batch, interval
    )


def initialize_live_links(store: Store, catalogue: Catalogue) -> None:
    """Seed ``live_capability_links`` from the catalogue's imported sources if the table does not exist."""
    if LIVE_LINKS.log not in store:
        imported = Catalogue(
            [source for name, source in catalogue.sources.items() if name != "curated"]
        )
        links = imported[LINKS.name].withColumn("curated_rows", lit(0).cast("bigint"))
        store.publish({LIVE_LINKS.log: links})


def merge_link_edits(
    curated_links: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert curated links into ``live_capability_links`` using the full build's merge logic, and count them."""
    edits = clean_curated(curated_links, LINKS).withColumn(
        "curated_rows", lit(1).cast("bigint")
    )
    return commit_each_batch(
        edits, root, LIVE_LINKS.name, LIVE_LINKS.stage_upsert, interval
    )
