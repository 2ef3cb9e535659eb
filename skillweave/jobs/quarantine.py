"""Publish a catalogue that passes every quality check by quarantining invalid rows.

Skills and capabilities are validated first, because quarantining a row cascades to rows that reference it. The clean
tables and the quarantine table are committed atomically, and together contain exactly the rows of a regular build.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from skillweave import model
from skillweave.concurrency import map_concurrently
from skillweave.frames import Tables, union_all
from skillweave.jobs.deploy import CheckOutcome, check
from skillweave.model import SERVING_TABLES, TIME, ServingTable
from skillweave.operators.joins import lookup_join
from skillweave.operators.ranking import first_per_key, nulls_last
from skillweave.plans import quality
from skillweave.plans.catalogue import Catalogue, between_known_skills
from skillweave.storage.scratch import materialize
from skillweave.storage.store import Store

QUARANTINE = "quarantined_rows"

# Row-level and referential integrity checks. The first one a row fails becomes its rejection reason.
_REASONS = (
    "not_null",
    "accepted_values",
    "range",
    "self_loop",
    "preferred_synonym",
    "relationship",
)

# Sort order for deduplicating valid rows by key. Ties are broken by the value columns in ascending order.
_LATEST_OVERRIDE_ORDER = ["updated_at DESC", "visibility_state != 'hidden'"]
_DEDUP_ORDER = {
    model.REDIRECTS.name: ["created_at DESC"],
    model.IMPLIES.name: ["input_rank", "strength DESC"],
    model.CAPABILITY_SOURCES.name: ["imported_at"],
    model.SKILL_VISIBILITY.name: _LATEST_OVERRIDE_ORDER,
    model.CAPABILITY_VISIBILITY.name: _LATEST_OVERRIDE_ORDER,
}


def publish_with_quarantine(store: Store, catalogue: Catalogue) -> CheckOutcome:
    """Overwrite the ten serving tables and ``quarantined_rows``, then run the serving checks on the published tables.

    Each quarantined row has its ``table_name``, key values, last timestamp column as ``row_time``, rejection ``reason``
    and the full row as ``row_json``.
    """
    catalogue = catalogue.for_all_tables()
    synonyms_df = materialize(catalogue[model.SYNONYMS.name])
    parent_tables = {model.SYNONYMS.name: synonyms_df.dropna()}

    def validate_table(table: ServingTable) -> tuple[str, DataFrame]:
        if table is model.IMPLIES:
            input_df = between_known_skills(
                catalogue.candidates(table.name), catalogue.skill_ids()
            )
        else:
            input_df = synonyms_df if table is model.SYNONYMS else catalogue[table.name]
        return table.name, materialize(
            _with_rejection_reason(input_df, table, parent_tables)
        )

    checked_dfs = dict(
        map_concurrently(
            validate_table,
            [table for table in SERVING_TABLES.values() if not table.foreign_keys],
        )
    )
    parent_tables |= {
        name: df.filter("fault IS NULL") for name, df in checked_dfs.items()
    }
    checked_dfs |= dict(
        map_concurrently(
            validate_table,
            [table for table in SERVING_TABLES.values() if table.foreign_keys],
        )
    )

    valid_dfs, quarantined_dfs = zip(
        *(
            _split_valid_and_quarantined(checked_dfs[name], table)
            for name, table in SERVING_TABLES.items()
        ),
        strict=True,
    )
    store.publish(
        dict(zip(SERVING_TABLES, valid_dfs, strict=True))
        | {QUARANTINE: union_all(quarantined_dfs)}
    )
    return check(store)


def _with_rejection_reason(
    df: DataFrame, table: ServingTable, parent_tables: Tables
) -> DataFrame:
    """Add a ``fault`` column with the first row-level or referential check that each row fails, or null if none."""
    columns, reason_exprs = df.columns, []
    rules = [
        rule
        for reason in _REASONS
        for rule in quality.serving_checks(table)
        if rule.name == reason
    ]
    for index, rule in enumerate(rules):
        is_violation = expr(rule.where)
        if parent := rule.parent:
            parent_keys_df = (
                parent_tables[parent.table]
                .filter(parent.where)
                .select(parent.column, lit(True))
                .distinct()
            )
            df = lookup_join(
                df,
                parent_keys_df.toDF(*rule.columns, f"found_{index}"),
                rule.columns,
                "left",
            )
            is_violation &= col(f"found_{index}").isNull()
        reason_exprs.append(when(is_violation, rule.name))
    return df.select(*columns, coalesce(*reason_exprs).alias("fault"))


def _split_valid_and_quarantined(
    checked_df: DataFrame, table: ServingTable
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows deduplicated by key, and all remaining rows in the quarantine schema."""
    valid_df = checked_df.filter("fault IS NULL")
    deduped_df = first_per_key(
        valid_df,
        table.key,
        [*_DEDUP_ORDER.get(table.name, []), *nulls_last(*table.value_columns)],
    )
    rejected_df = checked_df.filter("fault IS NOT NULL").union(
        valid_df.exceptAll(deduped_df).withColumn("fault", lit("unique"))
    )
    last_timestamp_column = [
        "NULL",
        *(column for column, data_type in table.columns.items() if data_type == TIME),
    ][-1]
    quarantined_df = rejected_df.select(
        lit(table.name).alias("table_name"),
        *quality.key_values(table),
        expr(f"timestamp({last_timestamp_column}) AS row_time"),
        col("fault").alias("reason"),
        quality.row_as_json(table.columns),
    )
    return deduped_df.select(*table.columns), quarantined_df
