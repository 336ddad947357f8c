"""CLI entry point for ``python -m tradeloom``."""

import sys

from tradeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
