"""Data quality rules and reports for the catalogue, derived from the table declarations.

Checks run on five layers: each cleaned source, the merged rows, and the serving tables. A report has one row
per check, including those that pass. A failed check does not prevent the others from running.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    split,
    struct,
    to_json,
)

from skillweave import model
from skillweave.concurrency import run_concurrently
from skillweave.frames import Tables, union_all
from skillweave.functions.sql import quoted_list
from skillweave.model import SERVING_TABLES, ServingTable
from skillweave.operators import checks
from skillweave.operators.checks import Check, ParentReference, run_checks
from skillweave.plans.catalogue import MERGED, PASSTHROUGH_TABLES, Catalogue
from skillweave.sources.schemas import FEED_ATTRIBUTIONS, FEED_ID_MAP
from skillweave.storage.scratch import materialize, union_in_parallel

PREFERRED_SYNONYM_CHECK = Check(
    "preferred_synonym",
    ("skill_id",),
    where=f"lifecycle_state IN ({quoted_list(model.SERVED_STATES)})",
    parent=ParentReference(model.SYNONYMS.name, "skill_id", where="is_preferred"),
)

# Serving table rules that cannot be derived from the table declarations.
_SERVING_RULES = {
    model.SKILLS.name: [checks.one_row_per_id("skill_id"), PREFERRED_SYNONYM_CHECK],
    model.REDIRECTS.name: [checks.no_self_loop("from_skill_id", "to_skill_id")],
    model.IMPLIES.name: [
        checks.no_self_loop("from_skill_id", "to_skill_id"),
        checks.in_range("strength", 0, 1),
    ],
    model.LINKS.name: [checks.in_range("weight", 0, 1)],
}

# Imported sources set their own enum values, so they are validated against the values they should produce.
# All other sources are validated against the full enumerations.
_IMPORTED_SOURCE_RULES = {
    "feed": {
        model.SKILLS.name: [checks.accepted_values("skill_type", model.SKILL_TYPES)]
    },
    "ontology": {
        model.SKILLS.name: [
            checks.accepted_values("skill_type", ["hard"]),
            checks.accepted_values("lifecycle_state", ["published"]),
        ],
        model.CAPABILITIES.name: [
            checks.accepted_values("lifecycle_state", ["published", "draft"])
        ],
        model.SKILL_SOURCES.name: [checks.not_null("source_uri")],
    },
}

_KNOWN_BATCH_CHECK = checks.relationship(
    "import_batch_id", ParentReference("feed_batches", "import_batch_id")
)
_ONTOLOGY_CONSTRAINTS = [
    *map(checks.not_null, ["name", "payload", "imported_at"]),
    checks.unique("name"),
]

# Constraints that the import jobs guarantee on the raw tables.
RAW_CONSTRAINTS = {
    "feed_batches": [
        *map(
            checks.not_null,
            ["import_batch_id", "version_label", "file_path", "file_sha256"],
        ),
        *map(checks.not_null, ["imported_at", "is_current"]),
        checks.unique("import_batch_id"),
        checks.at_most_one("is_current"),
    ],
    "feed_snapshots": [
        *map(
            checks.not_null,
            [
                "import_batch_id",
                "source_id",
                "skill_id",
                "name",
                "payload",
                "imported_at",
            ],
        ),
        checks.unique("import_batch_id", "source_id"),
        _KNOWN_BATCH_CHECK,
    ],
    "feed_id_map": [
        *map(checks.not_null, FEED_ID_MAP),
        checks.unique("source_id"),
        checks.unique("skill_id"),
    ],
    "feed_attributions": [*map(checks.not_null, FEED_ATTRIBUTIONS), _KNOWN_BATCH_CHECK],
    "ontology_skills": _ONTOLOGY_CONSTRAINTS,
    "ontology_concepts": _ONTOLOGY_CONSTRAINTS,
}


def schema_checks(table: ServingTable) -> list[Check]:
    """Return the not-null and key uniqueness checks that apply to every layer."""
    return [*map(checks.not_null, table.required_columns), checks.unique(*table.key)]


def enumeration_checks(table: ServingTable) -> list[Check]:
    """Return an accepted-values check for each enum column."""
    return [
        checks.accepted_values(column, values)
        for column, values in table.accepted_values.items()
    ]


def serving_checks(table: ServingTable) -> list[Check]:
    """Return all checks for a serving table."""
    fk_checks = [
        checks.relationship(column, ParentReference(parent.name, *parent.key))
        for column, parent in table.foreign_keys.items()
    ]
    return [
        *schema_checks(table),
        *enumeration_checks(table),
        *fk_checks,
        *_SERVING_RULES.get(table.name, []),
    ]


def layer_checks(layer: str, table: ServingTable) -> list[Check]:
    """Return all checks for a table in a cleaned source layer or the merged layer."""
    overrides = {} if layer == MERGED else _IMPORTED_SOURCE_RULES.get(layer)
    return [
        *schema_checks(table),
        *(
            enumeration_checks(table)
            if overrides is None
            else overrides.get(table.name, [])
        ),
    ]


def key_values(table: ServingTable) -> list[Column]:
    """Return the key columns as ``key_1`` and ``key_2`` so rows from different tables can be unioned."""
    return [
        expr(f"string({column}) AS key_{index}")
        for index, column in enumerate([*table.key, "NULL"][:2], 1)
    ]


def row_as_json(columns: Iterable[str]) -> Column:
    """Serialize the columns to ``row_json``, keeping nulls and writing UTC timestamps with microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return to_json(struct(*columns), options).alias("row_json")


def check_serving(serving: Tables) -> DataFrame:
    """Return the data quality report for the ten serving tables."""
    table_checks = {
        name: serving_checks(table) for name, table in SERVING_TABLES.items()
    }
    return run_checks(serving, table_checks).selectExpr("'serving' AS layer", "*")


def check_sources(catalogue: Catalogue, skip_served: bool = False) -> DataFrame:
    """Return the data quality report for each cleaned source layer (named after its source) and the merged layer.

    All merged tables except implications are served unchanged. ``skip_served`` excludes these passthrough tables.
    """
    catalogue, jobs = catalogue.for_all_tables(), defaultdict(list)
    for layer, name in catalogue.layers():
        if not (skip_served and layer == MERGED and name in PASSTHROUGH_TABLES):
            # A merge reuses its sources' shuffles when they run in the same job. Otherwise one job per layer is enough.
            jobs[layer if skip_served else name].append((layer, name))

    def build_report(layer_tables: list[tuple[str, str]]) -> DataFrame:
        tables = {
            f"{name}.{layer}": catalogue.layer_rows(layer, name)
            for layer, name in layer_tables
        }
        table_checks = {
            f"{name}.{layer}": layer_checks(layer, SERVING_TABLES[name])
            for layer, name in layer_tables
        }
        report = run_checks(tables, table_checks).withColumn(
            "place", split("table_name", "[.]", 2)
        )
        return report.selectExpr(
            "place[1] AS layer",
            "place[0] AS table_name",
            "* EXCEPT (table_name, place)",
        )

    return union_in_parallel(build_report, jobs.values())


def check_all(catalogue: Catalogue, published: Tables) -> DataFrame:
    """Return the data quality report for the source layers, the merged layer and the published tables.

    A passthrough table's merged-layer checks are a subset of its serving checks, so the serving results are reused.
    """
    source_report, serving_report = run_concurrently(
        lambda: check_sources(catalogue, skip_served=True),
        lambda: materialize(check_serving(published)),
    )
    shared_keys = [
        ",".join([name, check.name, *check.columns])
        for name in PASSTHROUGH_TABLES
        for check in layer_checks(MERGED, SERVING_TABLES[name])
    ]
    merged_report = serving_report.filter(
        concat_ws(",", "table_name", "check_name", "column_names").isin(shared_keys)
    )
    return union_all(
        [source_report, merged_report.withColumn("layer", lit(MERGED)), serving_report]
    )


def check_raw(raw: Tables) -> DataFrame:
    """Return the data quality report for whichever of the six raw feed and ontology tables are present."""
    table_checks = {
        name: constraints
        for name, constraints in RAW_CONSTRAINTS.items()
        if name in raw
    }
    return run_checks(raw, table_checks)


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in the report passed."""
    return report.filter("NOT passed").isEmpty()


def failures_by_table(report: DataFrame) -> DataFrame:
    """Aggregate ``check_count``, ``failed_checks`` and ``failures`` per table across all layers."""
    return report.groupBy("table_name").agg(
        count("*").alias("check_count"),
        count_if(~col("passed")).alias("failed_checks"),
        F.sum("failures").alias("failures"),
    )
