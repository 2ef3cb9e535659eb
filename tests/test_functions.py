"""Tests for the column expressions used to build keys, ratios and dates."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, concat, lit

from skillweave.functions import json_text
from skillweave.functions.json_values import parse_object
from skillweave.functions.numbers import rounded_ratio
from skillweave.functions.sql import quoted
from skillweave.functions.text import (
    normalize_text,
    id_base,
    slug,
    tokens,
    word_shingles,
)
from skillweave.functions.times import utc_date, utc_month, utc_stamp
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def test_slugs_and_id_bases():
    cases = [
        ("C++", "c-plus-plus", "c-plus-plus"),
        ("C++11", "c-plus-plus11", "c-plus-plus11"),
        ("C+++", "c-plus-plus", "c-plus-plus"),
        ("C#.NET", "c-sharp-net", "c-sharp-net"),
        (" A+", "a", "a"),
        ("Café au lait", "caf-au-lait", "caf-au-lait"),
        ("日本語", "", "unnamed"),
        ("", "", "unnamed"),
        ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}x", "x", "i-x"),
        ("5\N{KELVIN SIGN} run", "5-run", "5k-run"),
        (None, None, None),
    ]
    assert_same_rows(
        make_df("name string", cases).select("name", slug("name"), id_base("name")),
        cases,
    )


def test_normalize_text_trims_only_ascii_spaces():
    cases = [
        ("  Éa B ", "éa b"),
        ("\tA\N{NO-BREAK SPACE} ", "\ta\N{NO-BREAK SPACE}"),
        (" ", ""),
        (None, None),
    ]
    assert_same_rows(
        make_df("text string", cases).select("text", normalize_text("text")), cases
    )


def test_word_shingles():
    cases = [
        ("A b, c; a B c", ["a-b-c", "b-c-a", "c-a-b"]),
        ("a b", None),
        ("?", None),
        (None, None),
    ]
    assert_same_rows(
        make_df("text string", cases).select("text", word_shingles(tokens("text"), 3)),
        cases,
    )


def test_ratios_are_rounded_once_half_away_from_zero():
    cases = [
        (850_042, 2_000_100, "0.42"),
        (1, 8, "0.13"),
        (-1, 8, "-0.13"),
        (0, 3, "0"),
        (999, 100, "9.99"),
    ]
    ratios_df = make_df("n bigint, d bigint", cases).withColumn(
        "ratio", rounded_ratio(col("n"), col("d"), 2)
    )
    assert_same_rows(ratios_df, [(n, d, Decimal(ratio)) for n, d, ratio in cases])


def test_date_functions_use_utc():
    timestamps_df = make_df(
        "time timestamp", [(datetime(2025, 12, 31, 23, 5, 9, 999_999, tzinfo=UTC),)]
    )
    result_df = timestamps_df.select(
        utc_date("time"), utc_month("time"), utc_stamp("time")
    )
    assert collect_sorted_rows(result_df) == [
        (date(2025, 12, 31), "2025-12", "20251231230509")
    ]


def test_parse_object_accepts_only_a_single_valid_json_object():
    valid = ["{}", ' {"a": [1, null]}\n']
    invalid = [
        '{"a": 1} x',
        "{},{}",
        "{}]",
        '{"a": "cut',
        "{'a': 1}",
        '{"a": NaN}',
        "[{}]",
        "null",
        '"{}"',
        "",
        None,
    ]
    json_df = make_df(
        "text string", [(text,) for text in [*valid, *invalid, "{},null]", "{},1]"]]
    )
    assert_same_rows(
        json_df.filter(f"{parse_object('text')} IS NOT NULL"),
        [(text,) for text in valid],
    )


def test_quoted_string_round_trips_through_sql(spark):
    text = "it's a \\n, not a \n: ${spark.app.name}"
    assert collect_sorted_rows(spark.range(1).selectExpr(quoted(text))) == [(text,)]


def test_json_items_preserve_raw_text_at_any_nesting_depth():
    def make_nested_json(depth: int) -> str:
        text = r'"], \" {\u0001😀"'
        for level in range(depth):
            text = (
                f'[1e400, {text} ,\n"[" ]'
                if level % 2
                else f'{{"a,":{text},"}}":null}}'
            )
        return text

    cases = [(None, None), ("5", []), (" [ ] ", []), ("{}", [])]
    for depth in [*range(60), 500, 999]:
        elements = [
            "1.50",
            make_nested_json(depth),
            "[[],{}]",
            make_nested_json(depth // 2),
        ]
        members = [f'"{index}" : {element}' for index, element in enumerate(elements)]
        cases += [
            (f"[{','.join(elements)}]", elements),
            (f"\n{{ {' , '.join(members)} }} ", members),
        ]
    json_df = make_df(
        "number int, text string",
        [(index, text) for index, (text, _) in enumerate(cases)],
    )
    actual_rows = json_df.select("number", json_text.items_of(col("text"))).collect()
    assert [items for _, items in sorted(actual_rows)] == [items for _, items in cases]


def test_json_containing_mask_characters_is_malformed():
    # Corrupt each template by replacing "@" with a control character used to mask JSON structure.
    templates = ['{"a":"@"}', '{"a":[{"b":"@"}]}', '{"@":1}', '{"a":@1}']
    json_df = make_df(
        "text string",
        [
            (template.replace("@", chr(code)),)
            for template in templates
            for code in range(1, 6)
        ],
    )
    array_json = concat(lit("["), "text", lit("]"))
    assert json_df.filter(
        json_text.is_well_formed(json_df.text, True)
        | json_text.is_well_formed(array_json, False)
    ).isEmpty()
