"""Per-tenant visibility. Overrides are sparse: an entity is enabled unless the tenant has hidden it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from skillweave import model
from skillweave.concurrency import map_concurrently
from skillweave.frames import Tables, union_all
from skillweave.operators.joins import lookup_join
from skillweave.operators.ranking import first_per_key
from skillweave.plans.catalogue import filter_served
from skillweave.storage.scratch import materialize_counted

_KINDS = {
    "skill": (model.SKILLS, model.SKILL_VISIBILITY),
    "capability": (model.CAPABILITIES, model.CAPABILITY_VISIBILITY),
}


def get_latest_overrides(overrides: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest override per key. Null timestamps sort as oldest, and ``hidden`` takes precedence on ties."""
    order_by = [
        "updated_at DESC NULLS LAST",
        "visibility_state != 'hidden'",
        "updated_by NULLS LAST",
    ]
    return first_per_key(overrides, key_columns, order_by)


def hidden_entities(visibility: DataFrame, id_column: str = "skill_id") -> DataFrame:
    """Return the hidden (tenant, entity id) pairs in a visibility table. Rows with unknown states are ignored."""
    key_columns = ["tenant_id", id_column]
    valid = visibility.dropna(subset=key_columns).filter(
        col("visibility_state").isin(*model.VISIBILITY_STATES)
    )
    return (
        get_latest_overrides(valid, key_columns)
        .filter("visibility_state = 'hidden'")
        .select(*key_columns)
    )


def catalogue_sizes(serving: Tables) -> DataFrame:
    """Count served, hidden and visible skills and capabilities for each tenant with at least one override."""
    tenants = union_all(
        serving[visibility.name].select("tenant_id")
        for _, visibility in _KINDS.values()
    ).dropna()

    def count_entities(kind: str) -> DataFrame:
        entity_table, visibility = _KINDS[kind]
        (id_column,) = entity_table.key
        entities, served_count = materialize_counted(
            filter_served(serving[entity_table.name], id_column).select(id_column)
        )
        hidden = lookup_join(
            hidden_entities(serving[visibility.name], id_column),
            entities,
            id_column,
            "left_semi",
        )
        return (
            tenants.unionByName(hidden, allowMissingColumns=True)
            .groupBy("tenant_id")
            .agg(count(id_column).alias("hidden_count"))
            .selectExpr(
                "tenant_id",
                f"'{kind}' AS kind",
                f"{served_count}L AS served_count",
                "hidden_count",
            )
            .withColumn("visible_count", col("served_count") - col("hidden_count"))
        )

    return union_all(map_concurrently(count_entities, _KINDS))
