"""Test that streams process records exactly once across micro-batches, failures and restarts."""

import json
import os
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skillweave.plans.catalogue import Catalogue
from skillweave.sources.schemas import FOLDER_TABLES
from skillweave.sources.table_folder import TableFolder
from skillweave.storage.scratch import CHECKPOINT_SETTING
from skillweave.storage.store import Store
from skillweave.streaming import edits, feed, mentions
from tests.samples import (
    make_feed_export,
    make_feed_row,
    make_link_row,
    make_raw_tables,
    write_export,
)
from tests.support import (
    make_arrow_table,
    make_timestamp,
    make_df,
    collect_sorted_rows,
    setting,
)


@pytest.fixture
def run_interrupted(spark, store, tmp_path, monkeypatch):
    """Run a stream over two batches, failing and restarting just after the first commit and just before the second."""
    original_commit = Store.commit

    def fail_after_commit(self, staged, progress=None, **options):
        original_commit(self, staged, progress, **options)
        if progress:
            raise RuntimeError("made-up stop")

    def fail_before_commit(self, staged, progress=None, **options):
        if progress:
            raise RuntimeError("made-up stop")
        original_commit(self, staged, **options)

    def run(table, start_query, first_batch, second_batch):
        source_dir = tmp_path / f"{table}.parquet"
        source_dir.mkdir()
        for name, rows, failing_commit in (
            ("first", first_batch, fail_after_commit),
            ("second", second_batch, fail_before_commit),
        ):
            pq.write_table(
                make_arrow_table(FOLDER_TABLES[table], rows),
                source_dir / f"{name}.parquet",
            )
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up stop"
            ):
                patch.setattr(Store, "commit", failing_commit)
                start_query(
                    TableFolder(spark, tmp_path).stream(table), store.root
                ).awaitTermination()
        start_query(
            TableFolder(spark, tmp_path).stream(table), store.root
        ).awaitTermination()
        return Store(spark, store.root)

    return run


def test_overrides_keep_latest_valid_record_per_key(run_interrupted):
    first_batch = [
        ("skill", " T ", "a", "Enabled", make_timestamp(5), " Ann "),
        ("skill", "t", "b", "enabled", make_timestamp(5)),
        ("skill", None),
    ]
    second_batch = [
        ("skill", "t", "a", "hidden", make_timestamp(4)),
        ("skill", "t", "a", "hidden"),
        ("skill", "t", "b", "hidden", make_timestamp(5)),
    ]
    tables = run_interrupted(
        "tenant_overrides",
        edits.track_overrides,
        first_batch,
        [*second_batch, ("skill", "t", "a", "odd", make_timestamp(9))],
    )
    assert collect_sorted_rows(edits.EFFECTIVE_OVERRIDES.read(tables)) == [
        ("skill", "t", "a", "enabled", make_timestamp(5), "Ann"),
        ("skill", "t", "b", "hidden", make_timestamp(5), None),
    ]
    assert collect_sorted_rows(
        tables[edits.UNUSABLE_OVERRIDES], "visibility_state"
    ) == [("odd",), (None,)]


def test_link_edits_merge_into_imported_links(run_interrupted, store):
    raw = make_raw_tables(
        feed_snapshots=[
            make_feed_row(name, subcategory_id=1, subcategory_name="C") for name in "ab"
        ]
    )
    edits.initialize_live_links(store, Catalogue.from_raw(raw))
    first_batch = [
        make_link_row("C", "a", "0.2", "Editor"),
        make_link_row(None, "a", None),
    ]
    second_batch = [make_link_row(None, "A ", "0.4")] * 2
    tables = run_interrupted(
        "curated_links", edits.merge_link_edits, first_batch, second_batch
    )
    assert collect_sorted_rows(edits.LIVE_LINKS.read(tables)) == [
        ("c", "a", 1, "editor", 1),
        ("c", "b", 1, "feed", 0),
        (None, "a", Decimal("0.4"), "manual", 3),
    ]


def test_late_snapshot_row_backdates_first_seen_timestamp(run_interrupted):
    earliest, middle, latest = (
        make_feed_row(
            "a", f"b{version}", name=f"N{version}", imported_at=make_timestamp(version)
        )
        for version in (1, 2, 3)
    )
    tables = run_interrupted(
        "feed_snapshots", feed.track_sightings, [latest], [middle, earliest]
    )
    assert collect_sorted_rows(feed.SIGHTINGS.read(tables)) == [
        ("F-a", "a", make_timestamp(1), make_timestamp(3), "N1", "N3", 3, "b1", "b3")
    ]


def test_feed_versions_are_imported_once_and_rejections_reported(run_interrupted):
    def make_export_rows(version, *records):
        file_metadata = (f"v{version}.json", make_timestamp(version), True)
        return [
            (f"v{version}", "data", i * 5, json.dumps(record), *file_metadata)
            for i, record in enumerate(records)
        ]

    first_batch = make_export_rows(1, {"id": "A", "name": "Foo"})
    second_batch = make_export_rows(10, {"id": "B", "name": "Foo"}) + make_export_rows(
        9, {"id": "X", "name": "Foo"}, {"id": "Y"}
    )
    tables = run_interrupted(
        "feed_exports", feed.import_arriving_versions, first_batch, second_batch
    )
    assert collect_sorted_rows(
        tables["feed_batches"], "version_label", "is_current"
    ) == [("v1", False), ("v10", True)]
    assert collect_sorted_rows(tables["feed_snapshots"], "source_id", "skill_id") == [
        ("A", "foo"),
        ("B", "foo-2"),
    ]
    assert collect_sorted_rows(
        tables[feed.REJECTIONS], "file_position", "violation"
    ) == [(5, "missing_name")]


def test_inbox_exports_are_imported_in_arrival_order(spark, store, tmp_path):
    inbox = tmp_path / "in box"
    inbox.mkdir()

    def write_to_inbox(version, content):
        arrival_time = make_timestamp(version).timestamp()
        os.utime(
            write_export(inbox, f"v{version}", content), (arrival_time, arrival_time)
        )

    write_to_inbox(10, make_feed_export(B="Foo"))
    write_to_inbox(9, make_feed_export(A="Foo"))
    feed.watch_inbox(spark, str(inbox), store.root).awaitTermination()
    # Intentionally truncated export.
    write_to_inbox(11, '{"data": [{"id": "C", ')
    feed.watch_inbox(spark, str(inbox), store.root).awaitTermination()

    tables = Store(spark, store.root)
    assert collect_sorted_rows(tables["feed_id_map"], "skill_id", "first_seen_at") == [
        ("foo", make_timestamp(9)),
        ("foo-2", make_timestamp(10)),
    ]
    assert collect_sorted_rows(
        tables[feed.REJECTIONS], "import_batch_id", "violation"
    ) == [("feed_v11_20250111000000", "malformed")]


def test_micro_batch_cleans_up_scratch_tables(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    scratch_dir = tmp_path / "scratch"
    inbox.mkdir()
    write_export(inbox, "v1", make_feed_export(A="Foo", B="Foo"))
    with setting(CHECKPOINT_SETTING, str(scratch_dir)):
        feed.watch_inbox(spark, str(inbox), store.root).awaitTermination()
    assert list(scratch_dir.iterdir()) and not list(scratch_dir.glob("*/table-*"))
    assert collect_sorted_rows(Store(spark, store.root)["feed_id_map"], "skill_id") == [
        ("foo",),
        ("foo-2",),
    ]


def test_inbox_stream_tolerates_invalid_metadata_and_missing_export(
    spark, store, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # Intentionally invalid metadata files.
    invalid_metadata = [
        '{"version": "v1"}',
        '{"version": "v2", "filename": "absent.json"}',
        '{"version": 3, "filename": 3}',
        "{",
    ]
    for i, text in enumerate(invalid_metadata):
        (inbox / f"{i}.meta.json").write_text(text)
    write_export(inbox, "good", make_feed_export(A="Foo"))
    for _ in range(2):
        feed.watch_inbox(spark, str(inbox), store.root).awaitTermination()

    tables = Store(spark, store.root)
    assert collect_sorted_rows(
        tables["feed_batches"], "version_label", "is_current"
    ) == [("good", True)]
    assert collect_sorted_rows(tables[feed.REJECTIONS], "piece") == [
        (f"file:{inbox}/{i}.meta.json",) for i in range(4)
    ]


def test_daily_demand_counts_each_on_time_mention_once(run_interrupted):
    lookup_df = make_df("term string, skill_id string", [("orb", "orb")])
    event_time = make_timestamp(1, hour=23)
    lateness_cutoff = event_time + timedelta(hours=168)
    first_batch = [
        (1, "t", 1, "vacancy", " Orb", event_time, lateness_cutoff),
        (2, "t", 1, "person", "orb", None, event_time),
    ]
    second_batch = [
        (3, "t", 1, "other", "ORB", event_time, event_time),
        (
            4,
            "t",
            1,
            "person",
            "orb",
            event_time,
            lateness_cutoff + timedelta(microseconds=1),
        ),
        (5, "t", 1, "person", "unknown", event_time, event_time),
    ]

    def start_query(stream_df, root):
        return mentions.count_daily_demand(stream_df, lookup_df, root)

    tables = run_interrupted(
        "skill_mentions", start_query, first_batch * 2, first_batch + second_batch
    )
    assert collect_sorted_rows(mentions.DAILY_DEMAND.read(tables)) == [
        (date(2025, 1, 1), "orb", 1, 1)
    ]
    assert collect_sorted_rows(
        tables[mentions.LATE_OR_UNDATED_MENTIONS], "mention_id"
    ) == [(2,), (4,)]


def test_backlog_counts_distinct_mentions_and_tenants(run_interrupted):
    def make_mention_row(mention_id, tenant_id, text):
        return (
            mention_id,
            tenant_id,
            1,
            "person",
            text,
            None,
            make_timestamp(mention_id),
        )

    def start_query(stream_df, root):
        return mentions.track_unresolved_terms(
            stream_df, make_df("term string", [("orb",)]), root
        )

    first_batch = [
        make_mention_row(5, "North", "New"),
        make_mention_row(6, "north", "orb"),
        make_mention_row(7, "north", " "),
        make_mention_row(8, "north", None),
    ]
    second_batch = [
        first_batch[0],
        make_mention_row(2, " north", "new "),
        make_mention_row(3, "south", "NEW"),
    ]
    tables = run_interrupted("skill_mentions", start_query, first_batch, second_batch)
    assert collect_sorted_rows(mentions.backlog(tables)) == [
        ("new", 3, 2, make_timestamp(2), make_timestamp(5))
    ]
