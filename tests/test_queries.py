"""Test the built-in queries against their reference SQL on the generated tables."""

import json
import math
from collections import Counter, defaultdict

import pytest

from skillweave.model import SERVING_TABLES
from skillweave.queries import (
    curation,
    data_quality,
    feed_versions,
    serving,
    skill_graph,
    source_rows,
    streams,
    usage,
)
from skillweave.queries.cli import main
from skillweave.queries.plain_sql import render_sql
from skillweave.sources.schemas import RAW_TABLES
from tests.support import (
    assert_same_rows,
    run_sql_file,
    connect_duckdb,
    get_data_folder,
    sort_rows,
    collect_sorted_rows,
)

# Queries whose reference SQL file is named after the query function.
QUERIES_WITH_SAME_NAME_SQL = [
    serving.dim_skills,
    serving.dim_skill_synonyms,
    serving.dim_skill_redirects,
    serving.bridge_skill_implies,
    serving.dim_capabilities,
    serving.bridge_capability_skills,
    serving.dim_skill_sources,
    serving.dim_capability_sources,
    serving.tenant_skill_visibility,
    serving.tenant_capability_visibility,
    serving.merged_implications,
    serving.incremental_skill_merge,
    serving.merge_fourth_source,
    source_rows.name_slugs,
    source_rows.curated_skills,
    source_rows.curated_implications,
    source_rows.curated_capabilities,
    source_rows.curated_capability_skills,
    source_rows.curated_skill_sources,
    source_rows.curated_capability_sources,
    source_rows.current_feed_skills,
    source_rows.feed_synonyms,
    source_rows.feed_skill_sources,
    source_rows.feed_capabilities,
    source_rows.feed_capability_skills,
    source_rows.feed_capability_sources,
    source_rows.ontology_skills,
    source_rows.ontology_synonyms,
    source_rows.ontology_implications,
    source_rows.ontology_skill_sources,
    source_rows.ontology_capabilities,
    source_rows.ontology_capability_links,
    source_rows.ontology_capability_sources,
    feed_versions.feed_export_violations,
    feed_versions.flatten_feed_records,
    feed_versions.feed_attributions,
    feed_versions.feed_field_drift,
    feed_versions.assign_stable_skill_ids,
    feed_versions.upsert_skill_id_map,
    feed_versions.feed_import_diff_report,
    feed_versions.feed_batch_diffs,
    feed_versions.current_feed_snapshot,
    feed_versions.feed_batch_pair,
    feed_versions.feed_version_diff,
    feed_versions.feed_diff_summary,
    feed_versions.feed_column_changes,
    feed_versions.feed_skill_history,
    data_quality.quality_report,
    data_quality.missing_required_values,
    data_quality.duplicate_keys,
    data_quality.unaccepted_values,
    data_quality.orphan_references,
    data_quality.out_of_range_weights,
    data_quality.self_loops,
    data_quality.skills_without_preferred_synonym,
    curation.capability_publish_candidates,
    curation.capability_depublish_candidates,
    curation.capability_dedup_candidates,
    curation.capability_duplicate_clusters,
    curation.merged_capability_links,
    curation.capability_group_report,
    curation.source_overlap,
    curation.skill_merge_conflicts,
    curation.slug_collisions,
    curation.dropped_ontology_references,
    curation.feed_change_impact,
    curation.ambiguous_synonyms,
    curation.near_duplicate_skill_names,
    curation.skill_identity_clusters,
    skill_graph.resolve_redirect_chains,
    skill_graph.apply_redirects_to_links,
    skill_graph.translate_source_ids,
    skill_graph.implied_skill_closure,
    skill_graph.implication_cycles,
    skill_graph.redundant_implications,
    skill_graph.foundational_skill_rank,
    usage.tenant_catalogue_sizes,
    usage.resolve_skill_mentions,
    usage.tag_skills_in_text,
    usage.suggest_synonyms,
    usage.mentions_as_of_feed_version,
    usage.tenant_resolution_rates,
    usage.skill_retirement_candidates,
    usage.profile_skills,
    usage.expand_profile_skills,
    usage.score_profile_capabilities,
    usage.match_people_to_vacancies,
    usage.suggest_implications,
]
SQL_FILES = {query: query.__name__ for query in QUERIES_WITH_SAME_NAME_SQL} | {
    serving.build_catalogue: "serving_table_sizes",
    serving.export_skill_documents: "skill_documents",
    source_rows.curated_synonyms: "cleaned_synonyms",
    data_quality.check_serving_tables: "serving_table_checks",
    data_quality.check_source_layers: "source_layer_checks",
    curation.approx_similar_descriptions: "similar_descriptions",
    streams.stream_feed_imports: "current_snapshot_after_import",
    streams.stream_skill_id_map: "feed_sightings",
    streams.stream_tenant_overrides: "effective_overrides",
    streams.stream_capability_links: "counted_capability_links",
    streams.stream_daily_skill_demand: "daily_skill_demand",
    streams.stream_unresolved_terms: "unresolved_terms",
}


@pytest.fixture(scope="module")
def tables():
    return get_data_folder("sf0.01")


@pytest.mark.parametrize("query", SQL_FILES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    expected = run_sql_file(tables, SQL_FILES[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, tables), expected)


def test_curation_candidates_are_sorted_for_review(spark, tables):
    pairs = curation.capability_dedup_candidates(spark, tables).collect()
    assert pairs == sorted(
        pairs, key=lambda row: (-row.jaccard_similarity, -row.shared_skills)
    )
    unlinked = curation.capability_depublish_candidates(spark, tables).collect()
    sort_keys = [(row.lifecycle_state, row.name) for row in unlinked]
    assert sort_keys == sort_rows(sort_keys)


def test_cli_lists_and_runs_queries_by_name(spark, tables, tmp_path, capsys):
    main(["list"])
    assert f"dim_skills: {serving.dim_skills.__doc__}\n" in capsys.readouterr().out
    main(["run", "name_slugs", tables, "--output", str(tmp_path / "slugs")], spark)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "slugs")), run_sql_file(tables, "name_slugs")
    )


def test_batch_promotion_counts_added_and_removed_rows(spark, tables):
    conn = connect_duckdb(tables)

    def fetch_serving_rows():
        rows = defaultdict(Counter)
        for table, row_json, *_ in conn.sql(render_sql("serving_rows")).fetchall():
            rows[table][
                tuple(
                    value
                    for name, value in json.loads(row_json).items()
                    if not name.endswith("_at")
                )
            ] += 1
        return rows

    before = fetch_serving_rows()
    conn.execute(
        """CREATE TEMP TABLE feed_batches AS
           SELECT * REPLACE (imported_at = max(imported_at) OVER () AS is_current) FROM feed_batches"""
    )
    after = fetch_serving_rows()
    expected = [
        (
            name,
            *(
                rows.total()
                for rows in (
                    before[name],
                    after[name],
                    after[name] - before[name],
                    before[name] - after[name],
                )
            ),
        )
        for name in SERVING_TABLES
    ]
    assert before != after
    assert_same_rows(serving.promote_feed_batch(spark, tables), expected)


def test_imported_raw_tables_satisfy_constraints(spark, tables):
    report_df = data_quality.check_raw_constraints(spark, tables)
    assert set(collect_sorted_rows(report_df, "table_name", "passed")) == {
        (name, True) for name in RAW_TABLES
    }


def test_stable_table_names_resolve_to_each_successive_build(spark, tables):
    conn, expected = connect_duckdb(tables), []
    for build_number in (2, 1):
        for name, table in SERVING_TABLES.items():
            result = conn.sql(render_sql(name)).to_arrow_table()
            for position, (column, data_type) in enumerate(table.columns.items(), 1):
                counts = (
                    len(result),
                    result[column].null_count,
                    len(result[column].drop_null().unique()),
                )
                expected.append(
                    (build_number, name, column, position, data_type, *counts)
                )
        conn.execute("""CREATE OR REPLACE TEMP TABLE feed_batches AS
               SELECT * REPLACE (import_batch_id = max(if(is_current, previous_batch_id, '')) OVER () AS is_current)
               FROM feed_batches""")
    assert_same_rows(serving.serve_tables_by_name(spark, tables), expected)


def test_source_layer_violations_reconcile_with_failure_counts(spark, tables):
    violations = defaultdict(Counter)
    for layer, table, check, columns, *key, bad_value, row_json in collect_sorted_rows(
        data_quality.inspect_source_layers(spark, tables)
    ):
        row = json.loads(row_json)
        assert key == [*(row[column] for column in SERVING_TABLES[table].key), None][:2]
        assert bad_value == (None if check == "unique" else row[columns])
        violations[layer, table, check, columns][
            tuple(key) if check == "unique" else bad_value
        ] += 1
    failures = {
        check: rows.total() if check[2] == "not_null" else len(rows)
        for check, rows in violations.items()
    }
    assert failures == {
        row[:4]: row[4]
        for row in collect_sorted_rows(run_sql_file(tables, "source_layer_checks"))
        if row[4]
    }
    assert all(
        min(rows.values()) > 1
        for check, rows in violations.items()
        if check[2] == "unique"
    )


def test_approx_duplicates_have_no_false_positives_and_high_recall(spark, tables):
    duplicates_df = curation.approx_capability_duplicates(spark, tables)
    expected = set(
        collect_sorted_rows(
            run_sql_file(tables, "capability_dedup_candidates"), *duplicates_df.columns
        )
    )
    pairs = collect_sorted_rows(duplicates_df)
    assert set(pairs) <= expected
    assert len(set(pairs)) == len(pairs) >= 0.95 * len(expected)


def test_approx_skill_reach_is_within_tolerance(spark, tables):
    approx_rows = collect_sorted_rows(usage.approx_skill_reach(spark, tables))
    exact_rows = collect_sorted_rows(run_sql_file(tables, "skill_reach"))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_approx_size_quantiles_are_within_rank_tolerance(spark, tables):
    sizes = defaultdict(Counter)
    for capability, _, state, skill in collect_sorted_rows(
        run_sql_file(tables, "capability_members")
    ):
        sizes[state][capability] += skill is not None
    actual = collect_sorted_rows(
        curation.approx_capability_size_quantiles(spark, tables)
    )
    assert {state for state, *_ in actual} == set(sizes)
    for state, count, *quantiles, max_size in actual:
        sorted_sizes = sorted(sizes[state].values())
        assert (count, max_size) == (len(sorted_sizes), sorted_sizes[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                value
                in sorted_sizes[
                    max(math.floor((probability - 0.005) * count) - 1, 0) : math.ceil(
                        (probability + 0.005) * count
                    )
                ]
            )
