"""CLI entry point for ``python -m starshelf`` and ``spark-submit``."""

import sys

from starshelf.cli import main

if __name__ == "__main__":
    sys.exit(main())
