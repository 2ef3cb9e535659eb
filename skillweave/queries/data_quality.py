"""Queries for data quality check results and the rows that fail them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skillweave.analysis import violations
from skillweave.concurrency import map_concurrently, run_concurrently
from skillweave.frames import union_all
from skillweave.jobs import quarantine
from skillweave.jobs.build import build
from skillweave.jobs.deploy import check
from skillweave.jobs.feed_import import import_exports
from skillweave.jobs.inspection import failing_rows
from skillweave.model import SERVING_TABLES
from skillweave.plans import quality
from skillweave.plans.catalogue import MERGED, Catalogue
from skillweave.queries.inputs import open_catalogue, create_store_with_history
from skillweave.sources.feed_files import exports_in
from skillweave.sources.schemas import ONTOLOGY_TABLES, RAW_TABLES
from skillweave.sources.table_folder import TableFolder
from skillweave.storage.store import Store


def _build_store(spark: SparkSession, catalogue: Catalogue) -> Store:
    store = Store.temporary(spark)
    build(store, catalogue)
    return store


def check_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving tables and report the results of their 79 checks."""
    return check(_build_store(spark, open_catalogue(spark, data_dir))).report.drop(
        "layer"
    )


def check_source_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of the 198 source-layer and merged-layer checks to show where bad data originates."""
    catalogue = open_catalogue(spark, data_dir)
    return quality.check_sources(catalogue)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving tables and report the results of all 277 checks across the five layers."""
    catalogue = open_catalogue(spark, data_dir)
    return check(_build_store(spark, catalogue), catalogue).report


def check_raw_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the pending feed versions and validate the six stored raw tables against their constraints."""
    tables = TableFolder(spark, data_dir)
    store = create_store_with_history(tables)
    store.publish({name: tables[name] for name in ONTOLOGY_TABLES})
    import_exports(store, exports_in(tables["feed_exports"]))
    return quality.check_raw(store)


def inspect_source_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the inputs, build from them, and return the rows that fail source-layer or merged-layer checks."""
    tables = TableFolder(spark, data_dir)
    store = Store.temporary(spark)
    input_names = [
        *(table.curated_file for table in SERVING_TABLES.values()),
        *RAW_TABLES,
    ]
    store.publish({name: tables[name] for name in input_names if name in tables})
    catalogue = Catalogue.from_raw(store).for_all_layers()
    _, source_failures = run_concurrently(
        lambda: build(store, catalogue),
        lambda: failing_rows(store, list(catalogue.sources), catalogue=catalogue),
    )
    return source_failures.union(
        failing_rows(store, MERGED, catalogue=catalogue.with_written(store))
    )


def publish_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish serving tables that pass every check, and return the quarantined rows with their failure reasons."""
    store = Store.temporary(spark)
    quarantine.publish_with_quarantine(store, open_catalogue(spark, data_dir))
    return store[quarantine.QUARANTINE].drop("row_json")


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing required value in the serving tables."""
    return violations.missing_required_values(open_catalogue(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the cleaned curated tables and in the serving tables."""
    catalogue = open_catalogue(spark, data_dir)
    curated = {
        name: loader() for name, loader in catalogue.sources["curated"].tables.items()
    }
    layers = {"curated": curated, "serving": catalogue}
    duplicates = map_concurrently(violations.duplicate_keys, layers.values())
    return union_all(
        df.select(lit(layer).alias("layer"), "*")
        for layer, df in zip(layers, duplicates, strict=True)
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid enum values in the serving tables."""
    return violations.unaccepted_values(open_catalogue(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the serving tables with no matching skill or capability."""
    return violations.orphan_references(open_catalogue(spark, data_dir))


def out_of_range_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights and strengths in the serving tables that fall outside [0, 1]."""
    return violations.out_of_range_weights(open_catalogue(spark, data_dir))


def self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return self-referencing implications and redirects in the serving tables."""
    return violations.self_loops(open_catalogue(spark, data_dir))


def skills_without_preferred_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skills that are served to applications but have no preferred synonym."""
    return violations.skills_without_preferred_synonym(open_catalogue(spark, data_dir))
