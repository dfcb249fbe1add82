"""CLI entry point for ``python -m rxlake``."""

import sys

from rxlake.cli import main

sys.exit(main())
