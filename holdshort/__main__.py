"""CLI entry point for ``python -m holdshort`` and spark-submit."""

import sys

from holdshort.cli import main

if __name__ == "__main__":
    sys.exit(main())
