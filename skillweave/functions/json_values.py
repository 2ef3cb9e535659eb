"""SQL expressions for strict JSON access using Spark's variant type, which distinguishes missing from null."""

from pyspark.sql import DataFrame

from skillweave.functions.sql import quoted

# JSON type by the first character of the serialized value; anything else is a number.
_KIND_BY_FIRST_CHARACTER = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_INTEGER = r"\A[+-]?\d+\z"
_STARTS_AS_OBJECT = r"\A\s*\{"


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure variant parsing to keep the last value of a duplicate JSON key, and return ``df`` unchanged.

    By default Spark treats such records as malformed. The option is only available at session level, so it is
    enabled even on sessions created by the caller.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_object(text: str) -> str:
    """Parse the text as a variant, returning null unless the entire text is one well-formed JSON object."""
    # Spark's parser ignores content after the first value. Wrap the text in an array ending with its own hash,
    # so that trailing content either makes the array invalid or displaces the hash.
    wrapped = f"try_cast(try_parse_json('[' || {text} || ',' || xxhash64({text}) || ']') AS array<variant>)"
    checksum_matches = (
        f"size(items) = 2 AND try_cast(items[1] AS bigint) = xxhash64({text})"
    )
    validated = f"filter(array({wrapped}), items -> {checksum_matches})"
    return f"if({text} RLIKE {quoted(_STARTS_AS_OBJECT)}, get({validated}, 0)[0], NULL)"


def member(value: str, path: str, data_type: str = "variant") -> str:
    """Return the field at a dotted path, or null if it is missing or cannot be cast to ``data_type``."""
    return f"try_variant_get({value}, '$.{path}', '{data_type}')"


def json_kind(value: str) -> str:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``; NULL if missing."""
    map_entries = ", ".join(
        f"{quoted(char)}, {quoted(kind)}"
        for char, kind in _KIND_BY_FIRST_CHARACTER.items()
    )
    return f"if({value} IS NULL, NULL, coalesce(map({map_entries})[substring(to_json({value}), 1, 1)], 'number'))"


def is_other_than_object(value: str) -> str:
    """Check whether a value is present, non-null and not an object."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}) AND try_cast({value} AS struct<>) IS NULL)"


def is_other_than_boolean(value: str) -> str:
    """Check whether a value is present, non-null and not a boolean."""
    return f"coalesce(schema_of_variant({value}) NOT IN ('BOOLEAN', 'VOID'), false)"


def is_other_than_integer(value: str) -> str:
    """Check whether a value is present, non-null and not an integer or integer string within bigint range."""
    digits = f"regexp_substr(string({value}), {quoted(_INTEGER)})"
    return f"(string({value}) IS NOT NULL AND try_cast({digits} AS bigint) IS NULL)"


def list_items(value: str, item_type: str = "variant") -> str:
    """Return the elements of a JSON array, or null if it is missing or null. Any other non-array fails the job."""
    return f"variant_get({value}, '$', 'array<{item_type}>')"


def unquoted_json(value: str) -> str:
    """Serialize a value to JSON and trim outer double quotes. Escapes are preserved, and null becomes ``null``."""
    return f"""btrim(coalesce(to_json({value}), 'null'), '"')"""
