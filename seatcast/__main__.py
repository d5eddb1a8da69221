"""CLI entry point for ``python -m seatcast`` and ``spark-submit``."""

import sys

from seatcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
