"""CLI entry point for ``python -m bidloom`` and ``spark-submit``."""

import sys

from bidloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
