"""List the ready-made queries, or run one on a folder of input tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skillweave.cli import add_output_options, show_or_write, configure_logging
from skillweave.queries import (
    curation,
    data_quality,
    feed_versions,
    predictions,
    serving,
    skill_graph,
    source_rows,
    streams,
    usage,
)
from skillweave.session import create_session

_QUERY_MODULES = (
    serving,
    source_rows,
    feed_versions,
    data_quality,
    curation,
    skill_graph,
    usage,
    predictions,
    streams,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    queries = available_queries()
    parser = argparse.ArgumentParser(
        prog="python -m skillweave.queries", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each query returns")
    run_parser = subparsers.add_parser(
        "run", help="print or write the result of a query"
    )
    run_parser.add_argument("name", choices=queries, metavar="name")
    run_parser.add_argument("folder", help="the folder of input tables")
    add_output_options(run_parser)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in queries.items():
            print(f"{name}: {query.__doc__}")
    else:
        configure_logging()
        show_or_write(queries[args.name](spark or create_session(), args.folder), args)
