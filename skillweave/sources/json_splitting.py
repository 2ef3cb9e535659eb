"""Split large JSON documents into small, well-formed documents without reading a whole file in one task.

Spark can split a text file on any delimiter, so each file is read as comma-terminated fragments. Running totals of
quotes and brackets give each fragment's starting depth and whether it starts inside a string. This identifies the
commas that separate records, some of which become split points. No validation happens here: a malformed document
produces at least one malformed part.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

from skillweave.frames import with_computed
from skillweave.functions.json_text import STRING
from skillweave.functions.sql import quoted
from skillweave.operators.joins import lookup_join
from skillweave.storage.scratch import materialize

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Each block is split at most once, so this is also the approximate size of a part.
FRAGMENTS_PER_BLOCK = 16_384

_ESCAPE = r"\\."
_NON_BRACKET_PATTERN = r'(?:"[^"]*+"?|[^"\[\]{}]++)++'
_OPENING = STRING + r"\s*:\s*[\[{]"
_MEMBER_OPENING = rf"\A{BYTE_ORDER_MARK}?\s*\{{?\s*({_OPENING})"
# Groups a block's fragments into chunks, starting a new chunk wherever a record or a member's array or object begins.
_CHUNK_PATTERN = rf"(?!\z)[^,]*+,?(?:(?!\s*(?:\{{|{_OPENING}))[^,]*+,?){{0,63}}+"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FILE_WINDOW = "PARTITION BY piece ORDER BY block"
_BLOCK_WINDOW = "PARTITION BY piece, block ORDER BY pos"


def read_blocks(fragments: DataFrame) -> DataFrame:
    """Reassemble each file (``piece``), byte for byte, as ``text`` blocks whose order is given by ``block``.

    ``fragments`` holds the ``value`` rows of a comma-delimited text reader, along with their file metadata.
    """
    # A file split is always read in the same order, so a retried task assigns the same fragment IDs.
    numbered = fragments.selectExpr(
        "* EXCEPT (value)",
        "monotonically_increasing_id() AS place",
        "value || ',' AS text",
    )
    block = expr(
        f"struct(file_block_start, place DIV {FRAGMENTS_PER_BLOCK} AS number) AS block"
    )
    grouped = numbered.groupBy("piece", "file_size", block).agg(
        expr(f"{_ordered_concat_sql('place')} AS text")
    )
    blocks = materialize(grouped.withColumn("size", octet_length("text")))

    # Restore the 3-byte BOM if the reader dropped one, and remove the extra comma appended to the last fragment.
    aggregates = [
        "min(block) AS first",
        "max(block) AS last",
        "max(file_size) - sum(size) AS missing",
    ]
    bom = f"if(block = first AND missing >= 2, {quoted(BYTE_ORDER_MARK)}, '')"
    length = "size - int(block = last AND missing IN (-1, 2))"
    restored_text = expr(f"{bom} || string(substr(binary(text), 1, {length}))")
    file_stats = blocks.groupBy("piece").agg(*map(expr, aggregates))
    return (
        lookup_join(blocks, file_stats, "piece")
        .withColumn("text", restored_text)
        .select(*blocks.columns)
    )


def split_documents(blocks: DataFrame, is_object: bool) -> DataFrame:
    """Split the records of each file (``piece``) across smaller JSON documents (``text``), numbered by ``part``.

    Each file is either an array of records or an object whose members are arrays of records.
    """
    head = "left(text, cut - 1) || closing"
    tail = "opening || substr(text, cut + 1)"
    parts = f"if(cut IS NULL, map(part, text), map(part - 1, {head}, part, {tail}))"
    return (
        blocks.join(_find_split_points(blocks, is_object), ["piece", "block"])
        .selectExpr("piece", "block", f"explode({parts}) AS (part, text)")
        .groupBy("piece", "part")
        .agg(expr(f"{_ordered_concat_sql('block')} AS text"))
    )


def _ordered_concat_sql(order_by: str) -> str:
    return f"array_join(sort_array(collect_list(struct({order_by}, text))).text, '')"


def _with_state_deltas(df: DataFrame) -> DataFrame:
    """Add the unescaped quote count of ``text`` and its depth change when starting inside or outside a string."""

    def depth_delta_sql(text_sql: str) -> str:
        brackets = f"regexp_replace({text_sql}, {quoted(_NON_BRACKET_PATTERN)}, '')"
        return f"length(translate({brackets}, ']}}', '')) - length(translate({brackets}, '[{{', ''))"

    return with_computed(df, "plain", regexp_replace("text", _ESCAPE, "")).selectExpr(
        *df.columns,
        """octet_length(plain) - octet_length(replace(plain, '"')) AS quotes""",
        depth_delta_sql("""'"' || plain""") + " AS descent_from_string",
        depth_delta_sql("plain") + " AS descent",
    )


def _with_start_state(
    deltas: DataFrame, window: str, in_string: str = "false", depth: str = "0"
) -> DataFrame:
    """Add each row's starting ``in_string`` and ``depth``, given their values at the start of the window."""
    over_preceding = f"OVER ({window} {_PRECEDING_ROWS_FRAME})"
    has_odd_quotes = f"coalesce(sum(quotes) {over_preceding}, 0) % 2 = 1"
    depth_change = f"coalesce(sum(if(in_string, descent_from_string, descent)) {over_preceding}, 0)"
    with_string_state = deltas.withColumn(
        "in_string", expr(f"{in_string} != ({has_odd_quotes})")
    )
    return with_string_state.withColumn("depth", expr(f"{depth} + {depth_change}"))


def _find_split_points(blocks: DataFrame, is_object: bool) -> DataFrame:
    """Return, per block, the position (``cut``) of a record-separating comma and the ``part`` number that follows it.

    ``closing`` and ``opening`` replace the comma. File-level windows process only one small row per block.
    """
    block_states = _with_start_state(
        _with_state_deltas(blocks).drop("text"), _FILE_WINDOW
    ).select("piece", "block", "in_string", "depth")
    chunks = posexplode(regexp_extract_all("text", lit(_CHUNK_PATTERN), 0)).alias(
        "pos", "text"
    )
    chunk_deltas = _with_state_deltas(
        blocks.join(block_states, ["piece", "block"]).select(
            *block_states.columns, chunks
        )
    ).select(
        expr("* EXCEPT (text)"),
        F.length("text").alias("size"),
        col("text").rlike(r"\A\s*[\]}]").alias("closes_at_once"),
        col("text").rlike(r"[\[{]\s*,\z").alias("ends_open"),
        regexp_extract("text", _MEMBER_OPENING, 1).alias("member"),
    )
    # Splitting at a leading or trailing comma would mask the syntax error.
    is_valid_separator = (
        f"NOT (closes_at_once OR lag(ends_open, 1, true) OVER ({_BLOCK_WINDOW}))"
    )
    candidates = _with_start_state(
        chunk_deltas, _BLOCK_WINDOW, "in_string", "depth"
    ).selectExpr(
        "piece",
        "block",
        f"sum(size) OVER ({_BLOCK_WINDOW}) - size AS start",
        f"NOT in_string AND depth = {1 + is_object} AND {is_valid_separator} AS between_records",
        f"last(if(NOT in_string AND depth <= 1, member, NULL)) IGNORE NULLS OVER ({_BLOCK_WINDOW}) AS member",
    )
    per_block = candidates.groupBy("piece", "block").agg(
        expr("min(struct(start, member)) FILTER (WHERE between_records) AS first"),
        expr("max_by(member, start) AS last_member"),
    )
    member = f"coalesce(first.member, last(last_member) IGNORE NULLS OVER ({_FILE_WINDOW} {_PRECEDING_ROWS_FRAME}))"
    opening = f"'{{' || nullif({member}, '')" if is_object else "'['"
    closing = "if(endswith(opening, '['), ']}', '}}')" if is_object else "']'"
    return (
        per_block.withColumn("opening", expr(opening))
        .selectExpr(
            "piece",
            "block",
            "opening",
            f"{closing} AS closing",
            "nvl2(opening, first.start, NULL) AS cut",
        )
        .withColumn("part", expr(f"count(cut) OVER ({_FILE_WINDOW})"))
    )
