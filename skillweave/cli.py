"""Import, deploy, check and analyse the catalogue in a store."""

import argparse
import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skillweave import model
from skillweave.analysis import capabilities, violations
from skillweave.errors import ImportRejected, SkillweaveError
from skillweave.jobs import deploy, inspection
from skillweave.jobs.build import build, export_documents
from skillweave.jobs.capability_review import MIN_SKILLS, review_capabilities
from skillweave.jobs.curated_load import load_curated
from skillweave.jobs.feed_import import import_feed
from skillweave.jobs.ontology_import import import_ontology
from skillweave.jobs.quarantine import publish_with_quarantine
from skillweave.jobs.serving_names import register_serving_views
from skillweave.plans.catalogue import Catalogue
from skillweave.session import create_session
from skillweave.sources.schemas import RAW_TABLES
from skillweave.storage.store import Store
from skillweave.streaming import edits, mentions
from skillweave.streaming.feed import SIGHTINGS, watch_inbox

logger = logging.getLogger(__name__)

SUCCEEDED, CHECKS_FAILED, INPUT_REFUSED = 0, 3, 4

_CAPABILITIES = model.CAPABILITIES.name
_LINKS = model.LINKS.name

REPORTS: dict[str, Callable[[Store], DataFrame]] = {
    "publish-candidates": lambda store: capabilities.publish_candidates(
        store[_CAPABILITIES], store[_LINKS]
    ),
    "depublish-candidates": lambda store: capabilities.depublish_candidates(
        store[_CAPABILITIES], store[_LINKS], store[model.CAPABILITY_SOURCES.name]
    ),
    "dedup-candidates": lambda store: capabilities.dedup_candidates(
        store[_CAPABILITIES], store[_LINKS]
    ),
    "feed-diff": lambda store: inspection.layer_views(store)["feed_version_diff"](),
    "feed-diff-summary": lambda store: inspection.layer_views(store)[
        "feed_diff_summary"
    ](),
    "missing-values": violations.missing_required_values,
    "duplicate-keys": violations.duplicate_keys,
    "unaccepted-values": violations.unaccepted_values,
    "orphans": violations.orphan_references,
    "out-of-range": violations.out_of_range_weights,
    "self-loops": violations.self_loops,
    "no-preferred-synonym": violations.skills_without_preferred_synonym,
}


def _derived_tables(store: Store) -> dict[str, Callable[[], DataFrame]]:
    """Return loaders, by name, for tables that are not stored directly: layer views and streaming tables."""
    streaming_tables = (
        edits.EFFECTIVE_OVERRIDES,
        edits.LIVE_LINKS,
        SIGHTINGS,
        mentions.DAILY_DEMAND,
        mentions.UNRESOLVED_USES,
    )
    streaming_loaders = {
        table.name: partial(table.read, store) for table in streaming_tables
    }
    return (
        inspection.layer_views(store)
        | streaming_loaders
        | {"unresolved_terms": partial(mentions.backlog, store)}
    )


def _resolve_table(store: Store, name: str) -> DataFrame:
    if name in REPORTS:
        return REPORTS[name](store)
    return _derived_tables(store).get(name, lambda: store[name])()


def _run_query(store: Store, statement: str) -> DataFrame:
    tokens = set(re.findall(r"\w+", statement.lower()))
    for name, load_table in _derived_tables(store).items():
        if name in tokens:
            load_table().createOrReplaceTempView(name)
    return store.sql(statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skillweave", description=__doc__)
    parser.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--namespace",
        help="keep the serving tables readable as NAMESPACE.TABLE in Spark's catalog",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    feed = commands.add_parser("import-feed", help="import one version of the feed")
    feed.add_argument("metadata", help="the version's metadata file")
    watch = commands.add_parser(
        "watch-feed", help="import the feed versions that arrive in a folder"
    )
    watch.add_argument(
        "inbox", help="where exports arrive, each followed by a file named *meta.json"
    )
    watch.add_argument(
        "--every", help='keep looking at this interval, such as "5 minutes"'
    )
    for subparser in (feed, watch):
        subparser.add_argument(
            "--no-promote", action="store_true", help="leave the current batch as it is"
        )

    commands.add_parser("import-ontology", help="replace the ontology").add_argument(
        "folder"
    )
    commands.add_parser("load-curated", help="replace the curated tables").add_argument(
        "folder"
    )
    commands.add_parser(
        "promote", help="make a loaded batch current and rebuild"
    ).add_argument("batch_id")
    commands.add_parser("build", help="publish the ten serving tables").add_argument(
        "--quarantine",
        action="store_true",
        help="set aside the rows that would fail a check",
    )
    commands.add_parser("check", help="run all checks")
    commands.add_parser("export", help="publish one JSON document per served skill")
    commands.add_parser("unused", help="list the folders that no table uses any more")

    deployment = commands.add_parser(
        "deploy", help="load the curated files, build and check"
    )
    deployment.add_argument("folder", help="the folder of the curated CSV files")
    deployment.add_argument(
        "--full-refresh",
        action="store_true",
        help="recreate tables whose columns changed",
    )

    for name in ("promote", "build", "deploy"):
        commands.choices[name].add_argument(
            "--feed-state",
            choices=model.ENTITY_STATES,
            default="published",
            help="the state of the feed's skills",
        )

    review = commands.add_parser(
        "review",
        help="publish mature drafts, demote empty capabilities and deploy again",
    )
    review.add_argument(
        "folder",
        help="the folder of the curated CSV files, in which the decisions are recorded",
    )
    review.add_argument(
        "--min-skills",
        type=int,
        default=MIN_SKILLS,
        help="how many skills make a draft mature",
    )

    failures = commands.add_parser(
        "failures", help="print or write the rows behind failed source-layer checks"
    )
    failures.add_argument("--layer", help="curated, feed, ontology or merged")
    failures.add_argument(
        "--table", choices=model.SERVING_TABLES, metavar="TABLE", help="a serving table"
    )
    failures.add_argument("--check", choices=["not_null", "unique", "accepted_values"])
    add_output_options(failures)

    show = commands.add_parser("show", help="print or write a table or a report")
    show.add_argument(
        "name", help=f"a stored table, LAYER_TABLE, or one of: {', '.join(REPORTS)}"
    )
    add_output_options(show)

    sql = commands.add_parser(
        "sql", help="print or write the result of a query on the tables and layers"
    )
    sql.add_argument("statement", help="Spark SQL")
    add_output_options(sql)
    return parser


def add_output_options(parser: argparse.ArgumentParser) -> None:
    """Add the options used by ``show_or_write``."""
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")
    parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )


def show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    """Print the first rows, or write all rows to Parquet if ``--output`` is set."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def configure_logging() -> None:
    """Enable INFO logging for job output, such as change counts and held-out accuracy."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skillweave").setLevel(logging.INFO)


def _exit_code(outcome: deploy.CheckOutcome) -> int:
    outcome.summary.orderBy("table_name").show(truncate=False)
    return SUCCEEDED if outcome.passed else CHECKS_FAILED


def _run(store: Store, args: argparse.Namespace) -> int:
    if args.namespace:
        register_serving_views(store, args.namespace)
    match args.command:
        case "import-feed":
            import_feed(store, args.metadata, set_current=not args.no_promote)
        case "watch-feed":
            query = watch_inbox(
                store.spark, args.inbox, store.root, not args.no_promote, args.every
            )
            query.awaitTermination()
        case "import-ontology":
            import_ontology(store, args.folder)
        case "load-curated":
            load_curated(store, args.folder)
        case "promote":
            deploy.promote_and_rebuild(
                store, args.batch_id, feed_lifecycle_state=args.feed_state
            )
        case "build":
            store.create_missing(RAW_TABLES)
            catalogue = Catalogue.from_raw(store, args.feed_state)
            if args.quarantine:
                return _exit_code(publish_with_quarantine(store, catalogue))
            build(store, catalogue)
        case "review":
            review = review_capabilities(store, args.folder, args.min_skills)
            review.decisions.groupBy("review_action").count().orderBy(
                "review_action"
            ).show()
            return _exit_code(review.checks)
        case "failures":
            show_or_write(
                inspection.failing_rows(store, args.layer, args.table, args.check), args
            )
        case "check":
            return _exit_code(deploy.check(store, Catalogue.from_raw(store)))
        case "deploy":
            state = args.feed_state
            return _exit_code(
                deploy.deploy(
                    store, args.folder, args.full_refresh, feed_lifecycle_state=state
                )
            )
        case "export":
            print(export_documents(store, store))
        case "unused":
            print(*store.unused_paths(), sep="\n")
        case "sql":
            show_or_write(_run_query(store, args.statement), args)
        case "show":
            show_or_write(_resolve_table(store, args.name), args)
    return SUCCEEDED


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    configure_logging()
    try:
        return _run(Store(spark or create_session(), args.store), args)
    except (SkillweaveError, FileNotFoundError) as error:
        logger.error("%s", error)
        if isinstance(error, ImportRejected) and error.violations is not None:
            error.violations.show(truncate=False)
        return INPUT_REFUSED
