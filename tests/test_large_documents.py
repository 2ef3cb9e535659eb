"""Tests that whole-file and split JSON reads return the same records. Low thresholds force small files to split."""

import hashlib
import json
import random

import pytest

from skillweave.errors import ImportRejected
from skillweave.model import SKILLS
from skillweave.sources import json_documents, json_splitting
from skillweave.sources.curated_files import read_curated
from skillweave.sources.feed_files import read_feed_elements
from skillweave.sources.ontology_files import read_ontology_records
from tests.support import collect_sorted_rows, setting

JSON_LIKE_STRINGS = [
    "}",
    "},{",
    '"',
    '\\"},{"',
    "\\",
    "]}",
    '"data":[{',
    "é😀",
    "[[",
    "\n",
    ",",
    "",
]


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(json_documents, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(json_splitting, "FRAGMENTS_PER_BLOCK", 9)
    with setting("spark.sql.files.maxPartitionBytes", "1500"):
        yield


@pytest.fixture(params=["cut up", "whole"])
def either_way(request, monkeypatch):
    if request.param == "whole":
        monkeypatch.setattr(json_documents, "LARGE_FILE_BYTES", 2**30)


def generate_adversarial_records(seed, count):
    """Generate records whose strings and nested arrays mimic the enclosing JSON structure."""
    rng = random.Random(seed)

    def generate_text():
        return "".join(rng.choices(JSON_LIKE_STRINGS, k=rng.randint(0, 4)))

    def generate_nested_array():
        return [
            {generate_text(): {"deep": generate_text()}}
            for _ in range(rng.choice([0, 0, 1, 2, 9]))
        ]

    return [
        {"name": f"n{index}", "data": generate_nested_array(), "text": generate_text()}
        for index in range(count)
    ]


def write_part_files(folder, file_contents):
    folder.mkdir()
    for name, text in file_contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize(("indent", "ending"), [(None, ""), (1, "\n")])
def test_split_export_preserves_array_elements_and_order(
    spark, tmp_path, monkeypatch, indent, ending
):
    export = {
        "note": "a } b { c",
        "attributions": generate_adversarial_records(1, 20),
        "extra": generate_adversarial_records(2, 30),
        "meta": {"a": {}, "data": generate_adversarial_records(3, 3)},
        "again": "a { b",
        "data": generate_adversarial_records(4, 60),
        "last": [{}, {}],
    }
    path, split_dfs = tmp_path / "export.json", []
    path.write_text(
        json.dumps(export, indent=indent, ensure_ascii=False) + ending, encoding="utf-8"
    )

    def split_documents_spy(*args):
        split_dfs.append(json_splitting.split_documents(*args))
        return split_dfs[-1]

    monkeypatch.setattr(json_documents, "split_documents", split_documents_spy)
    elements = [
        (*location, json.loads(payload))
        for *location, payload in collect_sorted_rows(
            read_feed_elements(spark, str(path))
        )
    ]
    assert elements == [
        (str(path), name, *indexed_record)
        for name in ("attributions", "data")
        for indexed_record in enumerate(export[name])
    ]
    split_sizes = [len(text) for (text,) in collect_sorted_rows(split_dfs[0], "text")]
    assert len(split_sizes) > 30 and max(split_sizes) < sum(split_sizes) / 8


def test_array_records_in_hidden_file_are_read_verbatim(spark, tmp_path, either_way):
    payloads = {
        record["name"]: json.dumps(record)
        for record in generate_adversarial_records(5, 20)
    } | {
        "numbers": '{"name": "numbers",\n "exact": ['
        + "1234567890" * 5
        + ", 1e400, -0.0, 1.10]}",
        "é": '{"name": "first", "name": "\\u00e9", "x": {"y": 1, "y": 2}}',
        "deep": '{"name":"deep","x":' + "[" * 990 + "]" * 990 + "}",
    }
    path = tmp_path / "__my records.json"
    path.write_text("[ " + " ,\n".join(payloads.values()) + " ]", encoding="utf-8-sig")
    assert (
        dict(collect_sorted_rows(read_ontology_records(spark, str(path)))) == payloads
    )


def test_large_and_small_part_files_are_read_and_hashed_consistently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_documents, "LARGE_FILE_BYTES", 1_000)
    exports = {
        "a b+.json": generate_adversarial_records(7, 30),
        "b c+.json": [{"name": "small"}],
        "c.json": generate_adversarial_records(8, 30),
    }
    file_contents = {name: json.dumps({"data": data}) for name, data in exports.items()}
    file_contents["c.json"] = json_splitting.BYTE_ORDER_MARK + file_contents["c.json"]
    folder = write_part_files(tmp_path / "pieces [1]", file_contents)

    elements = collect_sorted_rows(
        read_feed_elements(spark, folder), "piece", "file_position", "payload"
    )
    expected = [
        (f"file:{folder}/{name}", *indexed_record)
        for name, data in exports.items()
        for indexed_record in enumerate(data)
    ]
    assert [
        (*location, json.loads(payload)) for *location, payload in elements
    ] == expected
    file_contents["d.json"] = file_contents["c.json"] + ","
    (tmp_path / "pieces [1]" / "d.json").write_bytes(file_contents["d.json"].encode())
    digests = [
        (f"file:{folder}/{name}", hashlib.sha256(text.encode()).hexdigest())
        for name, text in file_contents.items()
    ]
    assert (
        collect_sorted_rows(json_documents.fingerprint_files(spark, folder)) == digests
    )


def test_malformed_export_yields_one_null_payload(spark, tmp_path, either_way):
    # Deliberately corrupted variants of a valid export.
    text = json.dumps({"data": generate_adversarial_records(6, 25)})
    malformed_exports = [
        text[:-1],
        text[: text.index(', {"name": "n20"')],
        text.replace('"n20"', '"n20'),
        text.replace(', {"name": "n20"', ' {"name": "n20"'),
        text.replace(', {"name": "n20"', ',, {"name": "n20"'),
        text.replace('{"data"', '{"other"', 1),
        text + text,
        text + ",",
        text + ', "complete": true}',
        '{"data": [{},]}',
        '{"data": [,{}]}',
    ]
    folder = write_part_files(
        tmp_path / "pieces",
        {f"{index}.json": text for index, text in enumerate(malformed_exports)},
    )
    assert collect_sorted_rows(
        read_feed_elements(spark, folder), "array_name", "payload"
    ) == [("data", None)] * len(malformed_exports)


@pytest.mark.parametrize(
    ("name", "text"), [("_b", "[]"), (".b", "[]"), ("c", ""), ("d._COPYING_", "[")]
)
def test_rejects_part_files_that_spark_would_skip(spark, tmp_path, name, text):
    folder = write_part_files(
        tmp_path / "skills.csv", {"a": "[]", "_SUCCESS": "", ".z.crc": "x", name: text}
    )
    with pytest.raises(
        ImportRejected, match=f"1 hidden or empty pieces, such as {name}"
    ):
        read_ontology_records(spark, folder)
    with pytest.raises(ImportRejected, match="hidden or empty"):
        read_curated(spark, str(tmp_path), SKILLS)
