"""Parse and validate the elements of feed exports. Any violation rejects the entire version."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit

from skillweave.frames import with_computed
from skillweave.functions import json_values
from skillweave.operators.joins import lookup_join
from skillweave.operators.partitioning import spread_out
from skillweave.sources.schemas import FEED_SNAPSHOTS

# Maps each column of the raw skills table to its JSON path in a data element.
SKILL_FIELDS = {
    "source_id": "id",
    "name": "name",
    "type_id": "type.id",
    "type_name": "type.name",
    "info_url": "infoUrl",
    "description": "description",
    "description_source": "descriptionSource",
    "category_id": "category.id",
    "category_name": "category.name",
    "subcategory_id": "subcategory.id",
    "subcategory_name": "subcategory.name",
    "is_software": "isSoftware",
    "is_language": "isLanguage",
}

# Fields that must have a specific JSON type unless they are null or missing.
OBJECT_FIELDS = ("type", "category", "subcategory")
BOOLEAN_FIELDS = ("isSoftware", "isLanguage")
INTEGER_FIELDS = ("category.id", "subcategory.id")

ATTRIBUTION_FIELDS = ("name", "text")

# Whether an element is a skill record rather than an attribution.
IS_SKILL = "array_name = 'data'"


def parse_elements(elements: DataFrame) -> DataFrame:
    """Parse each element into typed columns and an array of row-level ``violations``.

    Data elements populate the ``SKILL_FIELDS`` columns; attributions populate ``name`` and ``text``.
    """
    field_exprs = {
        column: _field_sql(path, FEED_SNAPSHOTS[column])
        for column, path in SKILL_FIELDS.items()
    }
    field_exprs["source_id"] = f"if({IS_SKILL}, {field_exprs['source_id']}, NULL)"
    field_exprs |= {
        "text": _field_sql("text", "string"),
        "violations": _violations_sql(),
    }
    raw_records = json_values.allow_duplicate_json_keys(spread_out(elements))
    records = with_computed(
        raw_records, "record", expr(json_values.parse_object("payload"))
    )
    return records.selectExpr(
        *elements.columns,
        *(f"{expression} AS {name}" for name, expression in field_exprs.items()),
    )


def _field_sql(path: str, data_type: str = "variant") -> str:
    return json_values.member("record", path, data_type)


def _violations_sql() -> str:
    def any_field_sql(predicate: Callable[[str], str], paths: Sequence[str]) -> str:
        return " OR ".join(predicate(_field_sql(path)) for path in paths)

    has_invalid_object = any_field_sql(json_values.is_other_than_object, OBJECT_FIELDS)
    has_invalid_boolean = any_field_sql(
        json_values.is_other_than_boolean, BOOLEAN_FIELDS
    )
    skill_rules = {
        "missing_id": f"{_field_sql('id', 'string')} IS NULL",
        "missing_name": f"{_field_sql('name', 'string')} IS NULL",
        "bad_number": any_field_sql(json_values.is_other_than_integer, INTEGER_FIELDS),
        "bad_type": f"{has_invalid_object} OR {has_invalid_boolean}",
    }
    attribution_rules = {
        "null_attribution": any_field_sql(
            "is_variant_null({})".format, ATTRIBUTION_FIELDS
        )
    }

    def failed_rules_sql(rules: dict[str, str]) -> str:
        checks_sql = ", ".join(
            f"if({condition}, '{name}', '')" for name, condition in rules.items()
        )
        return f"array_remove(array({checks_sql}), '')"

    return f"if(record IS NULL, array('malformed'), if({IS_SKILL}, {failed_rules_sql(skill_rules)}, {failed_rules_sql(attribution_rules)}))"


def find_duplicate_ids(parsed: DataFrame, version: Sequence[str] = ()) -> DataFrame:
    """Return source ids duplicated within a version. ``version`` lists the columns that identify a version."""
    key = [*version, "source_id"]
    return (
        parsed.filter("source_id IS NOT NULL")
        .groupBy(*key)
        .count()
        .filter("count > 1")
        .select(*key)
    )


def list_violations(
    parsed: DataFrame, location_columns: Sequence[str], version: Sequence[str] = ()
) -> DataFrame:
    """Return one row per parsed element and ``violation``, with ``location_columns`` identifying the element."""
    row_violations = parsed.select(
        *location_columns, explode("violations").alias("violation"), "source_id"
    )
    duplicates = lookup_join(
        parsed,
        find_duplicate_ids(parsed, version),
        [*version, "source_id"],
        "left_semi",
    )
    return row_violations.union(
        duplicates.select(*location_columns, lit("duplicate_id"), "source_id")
    )


def extract_skill_records(parsed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Project the data elements to ``passthrough_columns`` followed by the columns of the raw skills table."""
    return parsed.filter(IS_SKILL).selectExpr(
        *passthrough_columns, *SKILL_FIELDS, "payload"
    )


def extract_attributions(parsed: DataFrame) -> DataFrame:
    """Return the attributions a version asks users to display, keeping duplicates. Missing fields become empty strings.

    The parsed elements must include the ``import_batch_id`` and ``imported_at`` of their version.
    """
    field_exprs = (f"coalesce({field}, '') AS {field}" for field in ATTRIBUTION_FIELDS)
    return parsed.filter(f"NOT {IS_SKILL}").selectExpr(
        "import_batch_id", *field_exprs, "imported_at"
    )


def profile_schema_drift(snapshots: DataFrame, exports: DataFrame) -> DataFrame:
    """Count records by top-level field and JSON type for each loaded batch and pending version."""
    payloads = snapshots.selectExpr(
        "'loaded' AS stage", "import_batch_id AS delivery", "payload"
    ).union(
        exports.filter(IS_SKILL).selectExpr("'waiting'", "version_label", "payload")
    )
    fields = expr(json_values.parse_object("payload")).cast("map<string,variant>")
    mapped_fields = sorted({path.partition(".")[0] for path in SKILL_FIELDS.values()})
    return (
        json_values.allow_duplicate_json_keys(spread_out(payloads))
        .select("stage", "delivery", explode(fields).alias("field_name", "value"))
        .groupBy(
            "stage",
            "delivery",
            "field_name",
            expr(json_values.json_kind("value")).alias("json_type"),
        )
        .agg(count("*").alias("record_count"))
        .withColumn("is_mapped", col("field_name").isin(mapped_fields))
    )
