"""Tests for importing the ontology from files that Spark treats as hidden because of their names."""

import json

import pytest

from skillweave.errors import ImportRejected
from skillweave.jobs.ontology_import import import_ontology, stored_records
from skillweave.sources.ontology_files import METADATA_FILE, ONTOLOGY_FILES
from skillweave.storage.store import Store
from tests.support import make_timestamp, collect_sorted_rows


def write_ontology_release(release_dir, skills, concepts):
    release_dir.mkdir()
    for file_name, content in zip(
        ONTOLOGY_FILES.values(), (skills, concepts), strict=True
    ):
        if content is not None:
            (release_dir / file_name).write_text(
                content if isinstance(content, str) else json.dumps(content)
            )
    return str(release_dir)


def test_new_release_overwrites_previous_release(store, tmp_path):
    import_ontology(
        store,
        write_ontology_release(tmp_path / "old", [{"name": "Old"}], [{"name": "Idea"}]),
    )
    assert collect_sorted_rows(stored_records(store), "kind", "name", "import_ref") == [
        ("concept", "Idea", None),
        ("skill", "Old", None),
    ]

    skills = [
        {"name": "Orb", "notes": {"é": [1.5]}, "synonyms": None},
        {"name": "orb "},
    ]
    release_dir = write_ontology_release(tmp_path / "new", skills, [])
    (tmp_path / "new" / METADATA_FILE).write_text('{"ref": "second"}')
    import_ontology(store, release_dir, imported_at=make_timestamp(2))
    stored = [
        (kind, name, json.loads(payload), *rest)
        for kind, name, payload, *rest in collect_sorted_rows(stored_records(store))
    ]
    assert stored == [
        ("skill", record["name"], record, len(record), "second", make_timestamp(2))
        for record in skills
    ]


def test_failed_import_leaves_both_tables_unchanged(spark, store, tmp_path):
    import_ontology(
        store,
        write_ontology_release(
            tmp_path / "good", [{"name": "Orb"}], [{"name": "Idea"}]
        ),
    )
    # Intentionally missing or invalid concept files.
    failure_cases = [
        (None, FileNotFoundError),
        ("", FileNotFoundError),
        ([{"name": "Twice"}] * 2, ImportRejected),
        ([{"category": []}], ImportRejected),
        ('[{"name": "Whole"}, {"name": "Cu', ImportRejected),
        ({"name": "No array"}, ImportRejected),
    ]
    for index, (concepts, expected_error) in enumerate(failure_cases):
        with pytest.raises(expected_error):
            import_ontology(
                store,
                write_ontology_release(
                    tmp_path / str(index), [{"name": "New"}], concepts
                ),
            )
    assert collect_sorted_rows(stored_records(Store(spark, store.root)), "name") == [
        ("Idea",),
        ("Orb",),
    ]
