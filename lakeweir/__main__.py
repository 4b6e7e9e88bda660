"""CLI entry point for ``python -m lakeweir`` and ``spark-submit``."""

import sys

from lakeweir.cli import main

sys.exit(main())
