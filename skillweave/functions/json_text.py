"""Split JSON text without decoding it, preserving numbers and escape sequences verbatim."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    concat,
    exists,
    from_json,
    get_json_object,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

STRING = r'"(?:[^"\\]++|\\.)*+"'

# Maximum nesting depth supported by Spark's JSON parser.
_MAX_DEPTH = 1_000
# Java regexes cannot recurse, so each level is unrolled. Compiling hundreds of levels can overflow a thread's stack.
_PATTERN_DEPTH = 25

_FLAT = r'[^"\[\]{}]++|' + STRING
_CONTAINER = (
    (r"[\[{](?:" + _FLAT + "|") * _PATTERN_DEPTH + "(?!)" + r")*+[\]}]" * _PATTERN_DEPTH
)
_SHALLOW = r"\A\s*+[\[{](?:" + _FLAT + "|" + _CONTAINER + r")*+[\]}]"
_SEGMENT = r"\A\s*+[\[{]|(?:" + _FLAT + ")++|" + _CONTAINER + r"|[\[\]{}]"
_ITEM = (
    r'(?:\A\s*+[\[{]|\G\s*+,)\s*+((?:\s*+(?:[^\s,"\[\]{}]++|'
    + STRING
    + "|"
    + _CONTAINER
    + "))++)"
)
_NAME = rf"\A({STRING})\s*+:\s*+"

# Well-formed JSON never contains these control characters, so they are safe placeholders for structural characters.
_STRUCTURE = "[]{},"
_MASKS = "\x01\x02\x03\x04\x05"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}


def is_well_formed(text: Column, is_object: bool) -> Column:
    """Check whether the entire text is a single JSON object, or a single array if ``is_object`` is false."""
    opening_bracket, data_type = (
        ("{", "struct<>") if is_object else ("[", "array<string>")
    )
    # Spark's parser ignores content after the first value, so append a checksum field holding the text's hash.
    # The parser reaches it only if the text is not truncated or closed early, and the text cannot forge it.
    checksum = xxhash64(text)
    wrapped = concat(
        lit('{"values":['), text, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        wrapped,
        f"values array<{data_type}>, seal bigint, bad string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = exists(
        array(parsed),
        lambda x: (x["seal"] == checksum)
        & (size(x["values"]) == 1)
        & x["bad"].isNull(),
    )
    return text.rlike(rf"\A\s*\{opening_bracket}") & is_valid.eqNullSafe(True)


def items_of(container: Column) -> Column:
    """Split a well-formed JSON array or object into the raw text of its elements or members.

    If nesting exceeds the regex depth limit, inner levels are masked until it fits, then restored after splitting.
    """

    def split_items(text: Column) -> Column:
        return regexp_extract_all(text, lit(_ITEM), 1)

    def reduce_depth(text: Column, _: Column) -> Column:
        return when(text.rlike(_SHALLOW), text).otherwise(_mask_inner_levels(text))

    masked = aggregate(
        array_repeat(lit(0), _MAX_DEPTH // _PATTERN_DEPTH), container, reduce_depth
    )
    restored = transform(
        split_items(masked), lambda item: translate(item, _MASKS, _STRUCTURE)
    )
    return when(container.rlike(_SHALLOW), split_items(container)).otherwise(restored)


def member_name(member: Column) -> Column:
    """Return the decoded key of a JSON object member."""
    return get_json_object(regexp_extract(member, _NAME, 1), "$")


def member_value(member: Column) -> Column:
    """Return the value of a JSON object member as raw text."""
    return substr(member, length(regexp_extract(member, _NAME, 0)) + 1)


def _mask_inner_levels(container: Column) -> Column:
    """Mask the structural characters of every nested array or object that the regex fully matches."""

    def mask(segment: Column) -> Column:
        return when(
            segment.rlike(r"(?s)\A[\[{]."), translate(segment, _STRUCTURE, _MASKS)
        ).otherwise(segment)

    return array_join(
        transform(regexp_extract_all(container, lit(_SEGMENT), 0), mask), ""
    )
