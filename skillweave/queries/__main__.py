"""Entry point for the query CLI: ``python -m skillweave.queries``."""

from skillweave.queries.cli import main

main()
