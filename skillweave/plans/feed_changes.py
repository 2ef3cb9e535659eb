"""Change detection between feed batches. Skills are matched on the publisher's id."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    struct,
)

from skillweave.frames import empty_frame, literal_frame, union_all
from skillweave.operators.diff import (
    align_by_key,
    change_label,
    first_changed_column_label,
)
from skillweave.plans.ledger import Batch, get_snapshot
from skillweave.sources.schemas import FEED_ATTRIBUTES

# Columns tracked for changes, in descending priority, mapped to their change type.
CHANGE_TYPES = {
    "name": "renamed",
    "type_name": "type_changed",
    "description": "description_changed",
    "category_id": "category_changed",
    "subcategory_id": "subcategory_changed",
}


def _align_snapshots(
    snapshots: DataFrame, current_id: str | None, previous_id: str | None, *columns: str
) -> DataFrame:
    before, after = (
        get_snapshot(snapshots, batch_id).select("source_id", *columns)
        for batch_id in (previous_id, current_id)
    )
    return align_by_key(before, after, ["source_id"])


def find_changed_skills(
    snapshots: DataFrame, current_id: str | None, previous_id: str | None
) -> DataFrame:
    """Return changed skills as ``before`` and ``after`` structs, with their highest-priority ``change_type``."""
    aligned = _align_snapshots(
        snapshots, current_id, previous_id, "skill_id", *CHANGE_TYPES
    )
    labelled = aligned.withColumn(
        "change_type", change_label("added", "removed", CHANGE_TYPES)
    )
    return labelled.filter("change_type IS NOT NULL")


def diff_snapshots(
    snapshots: DataFrame, current_id: str | None, previous_id: str | None
) -> DataFrame:
    """Return each changed skill's previous and current values. Without a previous batch, all count as added."""
    value_exprs = (
        f"{side}.{column} AS {prefix}_{column}"
        for column in CHANGE_TYPES
        for side, prefix in (("before", "prev"), ("after", "curr"))
    )
    return find_changed_skills(snapshots, current_id, previous_id).selectExpr(
        "source_id", *value_exprs, "change_type"
    )


def summarize_diff(diff: DataFrame) -> DataFrame:
    """Return the skill count (``cnt``) for each change type present in the diff."""
    return diff.groupBy("change_type").agg(count("*").alias("cnt"))


def count_changes_between(
    snapshots: DataFrame, current_id: str | None, previous_id: str | None
) -> DataFrame:
    """Count changes by type between any two batches."""
    return summarize_diff(find_changed_skills(snapshots, current_id, previous_id))


def count_changes_by_batch(
    snapshots: DataFrame, predecessors: Mapping[str, str]
) -> DataFrame:
    """Count changes by type for each batch in ``predecessors``, which maps batch ids to previous batch ids."""
    schema = {
        "import_batch_id": "string",
        "previous_batch_id": "string",
        "change_type": "string",
        "cnt": "bigint",
    }
    reports = (
        count_changes_between(snapshots, *batch_pair).select(*map(lit, batch_pair), "*")
        for batch_pair in predecessors.items()
    )
    return union_all(
        [
            empty_frame(snapshots.sparkSession, schema),
            *(report.toDF(*schema) for report in reports),
        ]
    )


def find_column_changes(
    snapshots: DataFrame, current_id: str | None, previous_id: str | None
) -> DataFrame:
    """Return column-level changes for skills in both batches. ``reported`` flags the one that sets the change type."""
    column_structs_sql = ", ".join(
        f"struct('{name}' AS column_name, string(before.{name}) AS prev_value, string(after.{name}) AS curr_value)"
        for name in FEED_ATTRIBUTES
    )
    reported_column = first_changed_column_label(
        {column: column for column in CHANGE_TYPES}
    ).alias("named")
    return (
        _align_snapshots(snapshots, current_id, previous_id, *FEED_ATTRIBUTES)
        .filter("before != after")
        .select(
            "source_id", reported_column, expr(f"inline(array({column_structs_sql}))")
        )
        .filter("prev_value IS DISTINCT FROM curr_value")
        .selectExpr(
            "source_id",
            "column_name",
            "prev_value",
            "curr_value",
            "column_name <=> named AS reported",
        )
    )


def build_skill_history(snapshots: DataFrame, lineage: Sequence[Batch]) -> DataFrame:
    """Build SCD Type 2 history: one row per skill and run of consecutive batches where it is present and unchanged.

    A run is valid from the import time of its first batch to that of the batch after its last, or is open-ended.
    Windows are partitioned by skill, and each skill has at most one row per batch.
    """
    valid_to_micros = [*(batch.imported_micros for batch in lineage[1:]), None]
    batch_intervals = literal_frame(
        snapshots.sparkSession,
        [
            (batch.batch_id, index, batch.imported_micros, valid_to_micros[index])
            for index, batch in enumerate(lineage)
        ],
        {
            "import_batch_id": "string",
            "step": "int",
            "starts": "bigint",
            "ends": "bigint",
        },
    )
    skill_window = Window.partitionBy("source_id").orderBy("step")
    is_consecutive = lag("step").over(skill_window) == col("step") - 1
    is_unchanged = lag("state").over(skill_window) == col("state")
    return (
        snapshots.filter(
            col("import_batch_id").isin([batch.batch_id for batch in lineage])
        )
        .join(broadcast(batch_intervals), "import_batch_id")
        .withColumn("state", struct(*CHANGE_TYPES))
        .withColumn("starts_run", ~coalesce(is_consecutive & is_unchanged, lit(False)))
        .withColumn("run", count_if("starts_run").over(skill_window))
        .withColumn(
            "last",
            F.max(struct("step", "ends")).over(Window.partitionBy("source_id", "run")),
        )
        .filter("starts_run")
        .selectExpr(
            "source_id",
            "import_batch_id AS first_batch_id",
            "skill_id",
            "state.*",
            "last.step - step + 1 AS batch_count",
            "timestamp_micros(starts) AS valid_from",
            "timestamp_micros(last.ends) AS valid_to",
        )
    )
