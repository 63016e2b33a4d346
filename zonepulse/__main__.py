"""CLI entry point for ``python -m zonepulse`` and ``spark-submit``."""

import sys

from zonepulse.cli import main

sys.exit(main())
