"""Tests for feed record validation and change detection between batches."""

from skillweave.plans import feed_changes, feed_records, ledger
from skillweave.sources.schemas import FEED_BATCHES, FEED_SNAPSHOTS
from tests.samples import make_feed_row
from tests.support import assert_same_rows, make_timestamp, make_df, collect_sorted_rows

ELEMENT_SCHEMA = "file_position bigint, array_name string, payload string"


def test_detects_every_violation_type():
    # The invalid records are intentional.
    cases = [
        (
            "data",
            '{"id": "ok", "name": "", "type": {}, "category": {"id": "-7"}, "isSoftware": null}',
            [],
        ),
        ("data", '{"id": "ok", "name": "Cut', ["malformed"]),
        ("data", "[1]", ["malformed"]),
        ("data", '{"id": null}', ["missing_id", "missing_name"]),
        ("data", '{"id": 5, "name": "A"}', ["duplicate_id"]),
        (
            "data",
            '{"id": "5", "name": "A", "subcategory": {"id": 1.5}}',
            ["duplicate_id", "bad_number"],
        ),
        (
            "data",
            '{"id": "a", "name": "A", "category": {"id": true}, "subcategory": {"id": "x"}}',
            ["bad_number"],
        ),
        ("data", '{"id": "b", "name": "A", "category": [3]}', ["bad_type"]),
        ("data", '{"id": "c", "name": "A", "isLanguage": "true"}', ["bad_type"]),
        ("attributions", '{"id": "ok"}', []),
        ("attributions", '{"name": "A", "text": null}', ["null_attribution"]),
    ]
    parsed_df = feed_records.parse_elements(
        make_df(
            ELEMENT_SCHEMA, [(position, *case) for position, case in enumerate(cases)]
        )
    )
    violations_df = feed_records.list_violations(parsed_df, ["file_position"]).drop(
        "source_id"
    )
    assert_same_rows(
        violations_df,
        [
            (position, violation)
            for position, case in enumerate(cases)
            for violation in case[2]
        ],
    )


def test_records_are_flattened_and_decoded():
    payload = r'{"id": 0, "id": 1, "name": " Café ", "type": {"id": 3}, "category": {"id": "12"}, "subcategory": null}'
    record = feed_records.extract_skill_records(
        feed_records.parse_elements(make_df(ELEMENT_SCHEMA, [(0, "data", payload)]))
    ).first()
    non_null_fields = {
        column: value for column, value in record.asDict().items() if value is not None
    }
    assert non_null_fields == {
        "source_id": "1",
        "name": " Café ",
        "type_id": "3",
        "category_id": 12,
        "payload": payload,
    }


def test_snapshot_diff_uses_first_matching_change_type():
    changes = {
        "renamed": {"name": "New", "description": "New"},
        "type_changed": {"type_name": "New", "category_id": 1},
        "description_changed": {"description": ""},
        "category_changed": {"category_id": 1, "subcategory_id": 1},
        "subcategory_changed": {"subcategory_id": 1},
        "unnoticed": {"info_url": "https://feed.example"},
    }
    rows = [make_feed_row(name, "old") for name in [*changes, "removed"]]
    rows += [
        make_feed_row(name, "new", **columns)
        for name, columns in (changes | {"added": {}}).items()
    ]
    snapshots_df = make_df(FEED_SNAPSHOTS, rows)
    expected = [
        (f"F-{name}", name)
        for name in [*changes, "added", "removed"]
        if name != "unnoticed"
    ]
    assert_same_rows(
        feed_changes.diff_snapshots(snapshots_df, "new", "old").select(
            "source_id", "change_type"
        ),
        expected,
    )
    assert collect_sorted_rows(
        feed_changes.count_changes_between(snapshots_df, "new", None)
    ) == [("added", 7)]
    assert (
        collect_sorted_rows(
            feed_changes.count_changes_between(snapshots_df, None, None)
        )
        == []
    )


def test_history_follows_lineage_and_closes_validity_period_when_record_is_missing():
    predecessors = {"b1": None, "b2": "b1", "trial": "b2", "b3": "b2", "b4": "b3"}
    batches = [
        {
            "import_batch_id": batch_id,
            "previous_batch_id": previous_id,
            "imported_at": make_timestamp(i),
            "is_current": batch_id == "b4",
        }
        for i, (batch_id, previous_id) in enumerate(predecessors.items(), 1)
    ]
    snapshots_df = make_df(
        FEED_SNAPSHOTS,
        [make_feed_row("a", batch_id) for batch_id in ("b1", "b2", "trial", "b4")],
    )
    history_df = feed_changes.build_skill_history(
        snapshots_df, ledger.get_lineage(make_df(FEED_BATCHES, batches))
    )
    periods = collect_sorted_rows(
        history_df, "first_batch_id", "batch_count", "valid_from", "valid_to"
    )
    assert periods == [
        ("b1", 2, make_timestamp(1), make_timestamp(4)),
        ("b4", 1, make_timestamp(5), None),
    ]
    assert collect_sorted_rows(feed_changes.build_skill_history(snapshots_df, [])) == []
