"""Read-only views of the intermediate layers between a deployed store's inputs and its serving tables.

The layers are ``curated``, ``feed`` and ``ontology``, which hold each source's cleaned rows, and ``merged``. Views
are named ``<layer>_<table>`` after the corresponding serving table, e.g. ``feed_dim_skills``.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skillweave.concurrency import map_concurrently, once
from skillweave.errors import MissingTable
from skillweave.frames import union_all
from skillweave.model import SERVING_TABLES
from skillweave.operators.checks import explode_violations
from skillweave.plans import feed_changes, ledger, quality
from skillweave.plans.catalogue import Catalogue
from skillweave.sources.schemas import RAW_TABLES
from skillweave.storage.scratch import union_in_parallel
from skillweave.storage.store import Store

_INPUTS = {*RAW_TABLES, *(table.curated_file for table in SERVING_TABLES.values())}


def layer_views(
    store: Store, catalogue: Catalogue | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Return DataFrame factories, keyed by view name, for the layer tables, the current batch pair and its diff.

    The views are derived from the stored inputs. Pass an up-to-date ``catalogue`` to reuse its computed results.
    """

    @once
    def get_version_diff() -> DataFrame:
        return feed_changes.diff_snapshots(
            store["feed_snapshots"],
            *ledger.get_current_and_previous_ids(store["feed_batches"]),
        )

    if catalogue is None:
        catalogue = Catalogue.from_raw(store)
    return {
        f"{layer}_{table}": partial(catalogue.layer_rows, layer, table)
        for layer, table in catalogue.layers()
    } | {
        "feed_batch_pair": lambda: ledger.get_batch_pair(store["feed_batches"]),
        "feed_version_diff": get_version_diff,
        "feed_diff_summary": lambda: feed_changes.summarize_diff(
            get_version_diff()
        ).orderBy("change_type"),
    }


def expose_layers(store: Store, catalogue: Catalogue | None = None) -> None:
    """Register ``layer_views`` as temp views, refreshed on each load, import or promotion via this store instance."""

    def register_views(
        changed_tables: Collection[str], current_catalogue: Catalogue | None = None
    ) -> None:
        if _INPUTS.intersection(changed_tables):
            views = layer_views(store, current_catalogue)
            map_concurrently(
                lambda name: views[name]().createOrReplaceTempView(name), views
            )

    register_views(store, catalogue)
    store.after_commit(register_views)


def failing_rows(
    store: Store,
    layer: str | Sequence[str] | None = None,
    table: str | None = None,
    check_name: str | None = None,
    catalogue: Catalogue | None = None,
) -> DataFrame:
    """Return rows that fail source-layer checks, once per failed check, optionally filtered by layer, table or check.

    Each result has the key values, the ``bad_value`` for accepted-values failures, and the full row as ``row_json``.
    See ``layer_views`` for ``catalogue``. When all layer tables are selected, the expensive ones are materialized once,
    and their views read from scratch tables until an input changes.
    """
    if catalogue is None and layer is None and table is None:
        catalogue = Catalogue.from_raw(store).for_all_layers()
    requested_layers = [layer] if isinstance(layer, str) else layer
    selected_tables = [
        (source, name)
        for source, name in Catalogue.from_raw(store).layers()
        if (requested_layers is None or source in requested_layers)
        and table in (None, name)
    ]
    if not selected_tables:
        raise MissingTable(f"There is no layer table {layer or '*'}_{table or '*'}.")
    expose_layers(store, catalogue)
    violations_by_layer = defaultdict(list)
    for (source, _), df in zip(
        selected_tables,
        map_concurrently(
            lambda pair: _find_violations(store.spark, *pair), selected_tables
        ),
        strict=True,
    ):
        violations_by_layer[source].append(df)
    violations_df = union_in_parallel(union_all, violations_by_layer.values())
    return (
        violations_df
        if check_name is None
        else violations_df.filter(col("check_name") == check_name)
    )


def _find_violations(spark: SparkSession, layer: str, table_name: str) -> DataFrame:
    df = spark.table(f"{layer}_{table_name}")
    table = SERVING_TABLES[table_name]
    return explode_violations(df, quality.layer_checks(layer, table)).select(
        lit(layer).alias("layer"),
        lit(table_name).alias("table_name"),
        "check_name",
        "column_names",
        *quality.key_values(table),
        "bad_value",
        quality.row_as_json(df.columns),
    )
