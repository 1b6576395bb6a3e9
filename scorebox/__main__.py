"""CLI entry point for `python -m scorebox` and `spark-submit`."""

import sys

from scorebox.cli import main

sys.exit(main())
