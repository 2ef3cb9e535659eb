"""Test atomic multi-table commits, incremental keyed updates and scratch table cleanup."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from skillweave.errors import ConcurrentCommit, MissingTable, SchemaChanged
from skillweave.operators.components import connected_components
from skillweave.operators.paths import transitive_closure
from skillweave.storage.keyed import KeyedTable
from skillweave.storage.merged import MergedTable
from skillweave.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_all,
    materialize_counted,
    materialize_step,
    release,
    scratch_scope,
)
from skillweave.storage.store import Store
from tests.support import make_df, collect_sorted_rows, setting


def make_int_df(*values):
    return make_df("value int", [(value,) for value in values])


def test_staged_rows_are_invisible_until_committed(spark, store):
    staged = store.stage("a", make_int_df(1))
    with pytest.raises(MissingTable):
        Store(spark, store.root)["a"]
    store.commit({"a": staged})
    assert collect_sorted_rows(Store(spark, store.root)["a"]) == [(1,)]


def test_failed_publish_leaves_all_tables_unchanged(spark, store):
    store.publish({"a": make_int_df(1), "b": make_int_df(2)})
    failing_df = store["b"].withColumn(
        "value", raise_error(lit("made-up failure")).cast("int")
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.publish({"a": make_int_df(3), "b": failing_df})
    assert [
        collect_sorted_rows(table) for table in Store(spark, store.root).values()
    ] == [[(1,)], [(2,)]]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    store.publish({"a": make_int_df(1)})
    reader = Store(spark, store.root)
    store.publish({"a": store["a"].selectExpr("value + 1 AS value")})
    assert (collect_sorted_rows(reader["a"]), collect_sorted_rows(store["a"])) == (
        [(1,)],
        [(2,)],
    )
    assert store.unused_paths() == reader.paths("a")


def test_empty_append_adds_no_data_path(store):
    for values in ([1], [], [2]):
        store.commit({"a": store.stage_append("a", make_int_df(*values))})
    assert (collect_sorted_rows(store["a"]), len(store.paths("a"))) == ([(1,), (2,)], 2)


def test_stored_tables_can_be_queried_in_sql(store):
    store.publish(
        {"first_numbers": make_int_df(1, 2), "second_numbers": make_int_df(2, 3)}
    )
    assert collect_sorted_rows(
        store.sql("SELECT * FROM first_numbers JOIN second_numbers USING (value)")
    ) == [(2,)]


def test_concurrent_commit_fails_for_second_writer(spark, store):
    second_writer = Store(spark, store.root)
    store.publish({"a": make_int_df(1)})
    with pytest.raises(ConcurrentCommit):
        second_writer.publish({"a": make_int_df(2)})
    assert collect_sorted_rows(Store(spark, store.root)["a"]) == [(1,)]


def test_schema_change_requires_recreating_table(store):
    store.create_missing({"a": {"text": "string"}})
    with pytest.raises(SchemaChanged):
        store.publish({"a": make_int_df(1)})
    store.publish({"a": make_int_df(1)}, recreate=True)
    store.create_missing({"a": {"text": "string"}})
    assert collect_sorted_rows(store["a"]) == [(1,)]


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_keyed_update_rewrites_only_affected_buckets(store):
    schema = "key string, total bigint"
    table = KeyedTable(store, "totals", ["key"], bucket_count=6)
    initial_totals = {f"k{i}": 1 for i in range(60)} | {None: 1}
    store.commit({"totals": table.stage(make_df(schema, initial_totals.items()))})
    initial_paths = set(store.paths("totals"))
    changes_df = make_df(schema, [(None, 2), ("new", 5)])

    store.commit(
        {
            "totals": table.stage_change(
                changes_df, lambda existing_df: add_up(existing_df.union(changes_df))
            )
        }
    )
    assert dict(collect_sorted_rows(store["totals"])) == initial_totals | {
        None: 3,
        "new": 5,
    }
    assert len(initial_paths & set(store.paths("totals"))) >= 4


def test_small_upserts_into_large_table_have_bounded_write_amplification(spark, store):
    table = MergedTable("totals", add_up)
    for start, end in [
        (0, 100_000),
        *((start, start + 20) for start in range(0, 120, 10)),
    ]:
        store.commit(
            table.stage_upsert(
                store, spark.range(start, end).selectExpr("id AS key", "1L AS total")
            )
        )
        assert len(store.paths(table.log)) <= 4
    assert collect_sorted_rows(table.read(store).groupBy("total").count()) == [
        (1, 99_870),
        (2, 20),
        (3, 110),
    ]
    assert (
        spark.read.parquet(f"{store.root}/{table.log}").count() - 100_000 < 5 * 12 * 20
    )


def test_iterative_operators_release_unused_scratch_tables(spark, tmp_path):
    edges_df = spark.range(40).selectExpr("id AS src", "id + 1 AS dst", "1 AS strength")
    with setting(CHECKPOINT_SETTING, str(tmp_path)):
        assert (
            transitive_closure(edges_df).count(),
            connected_components(edges_df).count(),
        ) == (820, 41)
    assert len(list(tmp_path.glob("*/table-*"))) == 3


def test_only_scratch_tables_are_released(store):
    store.publish({"a": make_int_df(1)})
    release(stored_df := store["a"], scratch_df := materialize(stored_df), scratch_df)
    assert (
        collect_sorted_rows(stored_df) == [(1,)]
        and not Path(scratch_df.inputFiles()[0].removeprefix("file:")).exists()
    )


def test_materialize_step_releases_only_intermediate_tables(tmp_path):
    def duplicate_rows(rows):
        left_df, right_df = materialize_all(rows, rows)
        return left_df.union(right_df)

    with setting(CHECKPOINT_SETTING, str(tmp_path)), scratch_scope():
        input_df = materialize(make_int_df(1))
        assert (
            collect_sorted_rows(materialize_step(duplicate_rows, input_df))
            == collect_sorted_rows(input_df) * 2
        )
        assert len(list(tmp_path.glob("*/table-*"))) == 2
    assert not list(tmp_path.glob("*/table-*"))


def test_scratch_scope_releases_only_current_thread_tables_on_error(tmp_path):
    df = make_int_df(1)
    with setting(CHECKPOINT_SETTING, str(tmp_path)), ThreadPoolExecutor() as pool:
        with pytest.raises(InterruptedError), scratch_scope():
            materialize(df)
            other_thread_df = pool.submit(materialize, df).result()
            raise InterruptedError
    assert len(list(tmp_path.glob("*/table-*"))) == 1 and collect_sorted_rows(
        other_thread_df
    ) == [(1,)]


def test_scratch_tables_are_written_to_configured_checkpoint_dir(tmp_path):
    with setting(CHECKPOINT_SETTING, str(tmp_path)):
        scratch_df, count = materialize_counted(make_int_df(1, 2, 3), col("value") > 1)
    assert count == 2
    assert all(
        tmp_path in Path(path.removeprefix("file:")).parents
        for path in scratch_df.inputFiles()
    )
