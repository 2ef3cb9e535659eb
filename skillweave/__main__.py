"""CLI entry point for ``python -m skillweave`` and ``spark-submit``."""

import sys

from skillweave.cli import main

sys.exit(main())
