"""CLI entry point for ``python -m plymill`` and ``spark-submit``."""

import sys

from plymill.cli import main

if __name__ == "__main__":
    sys.exit(main())
