"""Tests for importing feed versions from files."""

import hashlib
import json

import pytest

from skillweave.errors import ImportRejected, UnknownBatch
from skillweave.jobs.feed_import import (
    import_exports,
    import_feed,
    promote,
    stage_batch,
    validate,
)
from skillweave.plans import ledger, quality
from skillweave.sources.feed_files import open_export
from skillweave.storage.store import Store
from tests.samples import make_feed_export, write_export
from tests.support import make_timestamp, collect_sorted_rows

V1 = "feed_v1_20250101000000"
V2 = "feed_v2_20250102000000"
V3 = "feed_v3_20250103000000"


def test_ids_are_stable_across_renames_removals_and_unpromoted_versions(
    store, tmp_path
):
    v1_content = make_feed_export(A="Foo", B="Foo", C="Bar") | {
        "attributions": [{"name": "Archive"}] * 2,
        "unknown": 1,
    }
    v1_content["data"][0]["tags"] = [{"key": None}]
    assert (
        import_feed(
            store,
            write_export(tmp_path, "v1", v1_content),
            imported_at=make_timestamp(1),
        ).changes
        == {}
    )
    v2_path = write_export(tmp_path, "v2", make_feed_export(A="Foo", D="Foo"))
    assert (
        import_feed(
            store, v2_path, set_current=False, imported_at=make_timestamp(2)
        ).changes
        == {}
    )
    v3_result = import_feed(
        store,
        write_export(tmp_path, "v3", make_feed_export(E="Foo", B="Baz", A="Foo")),
        imported_at=make_timestamp(3),
    )

    assert v3_result.changes == {"added": 1, "removed": 1, "renamed": 1}
    columns = (
        "import_batch_id",
        "skill_count",
        "attribution_count",
        "is_current",
        "previous_batch_id",
    )
    assert collect_sorted_rows(store["feed_batches"], *columns) == [
        (V1, 3, 2, False, None),
        (V2, 2, 0, False, V1),
        (V3, 3, 0, True, V1),
    ]
    assert collect_sorted_rows(store["feed_id_map"]) == [
        ("A", "foo", make_timestamp(1), make_timestamp(3), "Foo", "Foo"),
        ("B", "foo-2", make_timestamp(1), make_timestamp(3), "Foo", "Baz"),
        ("C", "bar", make_timestamp(1), make_timestamp(1), "Bar", "Bar"),
        ("D", "foo-3", make_timestamp(2), make_timestamp(2), "Foo", "Foo"),
        ("E", "foo-4", make_timestamp(3), make_timestamp(3), "Foo", "Foo"),
    ]
    assert (
        collect_sorted_rows(store["feed_attributions"])
        == [(V1, "Archive", "", make_timestamp(1))] * 2
    )
    data_path = tmp_path / "v1.json"
    assert collect_sorted_rows(store["feed_batches"], "file_path", "file_sha256")[
        0
    ] == (str(data_path), sha256(data_path.read_bytes()))
    payloads = collect_sorted_rows(
        ledger.get_snapshot(store["feed_snapshots"], V1), "source_id", "payload"
    )
    assert [json.loads(payload) for _, payload in payloads] == v1_content["data"]
    assert quality.all_passed(quality.check_raw(store))

    promote(store, V2)
    assert ledger.get_current_and_previous_ids(store["feed_batches"]) == (V2, V1)
    with pytest.raises(UnknownBatch):
        promote(store, "feed_v9")
    with pytest.raises(ImportRejected, match="already has"):
        import_feed(store, v2_path, imported_at=make_timestamp(2))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


# Intentionally invalid exports.
@pytest.mark.parametrize(
    ("content", "violations"),
    [
        (
            '{"data": [{"id": "A", "name": "Foo"}, {"id": "A", "name": "Foo"}]}',
            ["duplicate_id"] * 2,
        ),
        ('{"data": [{"id": "A", "name": "Foo"}, {"id": "B", "na', ["malformed"]),
        ('{"data": [{"id": "A", "name": "Foo"}]} {"data": []}', ["malformed"]),
        ('{"data": [null, "{}"]}', ["malformed"] * 2),
        ('{"attributions": [], "data": {"id": "A", "name": "Foo"}}', ["malformed"]),
        ('{"error": "try later"}', ["malformed"]),
    ],
)
def test_invalid_export_is_rejected_and_commits_nothing(
    spark, store, tmp_path, content, violations
):
    with pytest.raises(ImportRejected) as exc_info:
        import_feed(store, write_export(tmp_path, "v1", content))
    assert collect_sorted_rows(exc_info.value.violations, "violation") == [
        (name,) for name in violations
    ]
    assert not Store(spark, store.root)


def test_missing_file_raises(store, tmp_path):
    (tmp_path / "meta.json").write_text('{"version": "v1", "filename": "absent.json"}')
    for name in ("meta.json", "absent.meta.json"):
        with pytest.raises(FileNotFoundError):
            import_feed(store, str(tmp_path / name))


def test_part_files_are_imported_in_filename_order(store, tmp_path):
    part_files = {
        "a.json": json.dumps(make_feed_export(Z="Foo", Y="Foo 2")),
        "b.json": json.dumps(make_feed_export(X="Foo")),
    }
    (tmp_path / "pieces").mkdir()
    for name, text in part_files.items():
        (tmp_path / "pieces" / name).write_text(text)
    (tmp_path / "meta.json").write_text(
        '{"version": "2025/1 rc", "filename": "pieces"}'
    )
    import_feed(store, str(tmp_path / "meta.json"))

    snapshot = ledger.get_current_snapshot(
        store["feed_snapshots"], store["feed_batches"]
    )
    assert collect_sorted_rows(snapshot, "source_id", "skill_id") == [
        ("X", "foo-3"),
        ("Y", "foo-2"),
        ("Z", "foo"),
    ]
    digests = "".join(sha256(text.encode()) for text in part_files.values())
    assert collect_sorted_rows(store["feed_batches"], "file_sha256") == [
        (sha256(digests.encode()),)
    ]


def test_interrupted_import_leaves_tables_unchanged_and_allocates_no_ids(
    spark, store, tmp_path
):
    contents = {
        "v1": make_feed_export(A="Foo"),
        "v2": {"data": [{"id": "X"}]},
        "v3": make_feed_export(A="Foo", B="Foo"),
    }
    exports = [
        open_export(
            spark,
            write_export(tmp_path, version, content),
            make_timestamp(day),
            set_current=True,
        )
        for day, (version, content) in enumerate(contents.items(), 1)
    ]
    import_exports(store, exports[:1])
    committed_rows = {name: collect_sorted_rows(table) for name, table in store.items()}
    stage_batch(store, validate(exports[2]))

    reopened = Store(spark, store.root)
    assert {
        name: collect_sorted_rows(table) for name, table in reopened.items()
    } == committed_rows
    results = import_exports(reopened, exports)
    assert list(results) == [V2, V3] and isinstance(results[V2], ImportRejected)
    assert collect_sorted_rows(
        reopened["feed_snapshots"], "import_batch_id", "skill_id"
    ) == [(V1, "foo"), (V3, "foo"), (V3, "foo-2")]
    assert list(import_exports(reopened, exports)) == [V2]
