"""Tests for loading the curated CSV files."""

from decimal import Decimal

import pytest

from skillweave.jobs.curated_load import profile_curated_tables, load_curated
from skillweave.model import LINKS, SERVING_TABLES, SKILLS
from skillweave.sources.curated_files import read_curated, write_curated
from tests.samples import SAMPLE_TIMESTAMP, make_raw_tables, write_curated_files
from tests.support import assert_same_rows, make_timestamp, collect_sorted_rows

EDGE_CASE_TEXTS = [
    ' "quoted", ',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nand\rcr",
    "#日本\t",
    "null",
    '"',
    '""',
    " ",
]
EDGE_CASE_TEXTS += [
    "\0",
    "a\0b\x1f",
    "end\r",
    "\n",
    "\N{ZERO WIDTH NO-BREAK SPACE}x",
    "\N{LINE SEPARATOR}😀",
    '\\"',
]


def test_csv_round_trip_preserves_values_except_empty_strings_become_null(
    spark, store, tmp_path
):
    timestamp = make_timestamp(5).replace(microsecond=123_456)
    rows = [
        (text, text, text, None, "x", timestamp, None) for text in EDGE_CASE_TEXTS
    ] * 2 + [(None,) * 7]
    write_curated(
        spark, make_raw_tables(skills=[*rows, ("", "")]), str(tmp_path / "files")
    )
    for _ in range(2):
        load_curated(store, str(tmp_path / "files"))
    assert_same_rows(store["skills"], [*rows, (None,) * 7])

    column_stats = {
        row[:2]: row[2:] for row in collect_sorted_rows(profile_curated_tables(store))
    }
    assert len(column_stats) == sum(
        len(table.columns) for table in SERVING_TABLES.values()
    )
    assert column_stats["skills", "name"] == (
        len(rows) + 1,
        2,
        len(EDGE_CASE_TEXTS),
        2 * sum(map(len, EDGE_CASE_TEXTS)),
    )
    assert column_stats["skills", "created_at"] == (len(rows) + 1, 2, 1, None)
    assert column_stats["skill_synonyms", "synonym"] == (0, 0, 0, 0)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_hand_written_files_are_cast_to_schema_types(spark, tmp_path, line_end):
    curated_dir = write_curated_files(
        tmp_path,
        line_end,
        skills=[
            ("a", " A ", 'say "x",\ny', "", "draft", SAMPLE_TIMESTAMP, SAMPLE_TIMESTAMP)
        ],
    )
    assert collect_sorted_rows(read_curated(spark, curated_dir, SKILLS)) == [
        ("a", " A ", 'say "x",\ny', None, "draft", make_timestamp(1), make_timestamp(1))
    ]
    assert collect_sorted_rows(
        read_curated(spark, curated_dir, LINKS), "weight", "source"
    ) == [(Decimal("0.13"), "manual"), (1, "manual")]


# Intentionally malformed CSV files.
@pytest.mark.parametrize(
    "text",
    [
        "skill_id,capability_id,weight,source\na,b,1,manual\n",
        "capability_id,skill_id,weight,source\na,b,heavy,manual\n",
        "capability_id,skill_id,weight,source\na,b,10,manual\n",
        'capability_id,skill_id,weight,source\na,b,"0,5",manual\n',
        "capability_id,skill_id,weight,source\na,b,1\n",
    ],
)
def test_malformed_file_fails_entire_load(store, tmp_path, text):
    curated_dir = write_curated_files(tmp_path / "files")
    (tmp_path / "files" / "capability_skills.csv").write_text(text)
    with pytest.raises(Exception, match="capability_skills"):
        load_curated(store, curated_dir)
    assert not store


def test_missing_file_raises(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_curated(store, str(tmp_path))
