"""CLI entry point, run with ``python -m curbline`` or spark-submit."""

import sys

from curbline.cli import main

if __name__ == "__main__":
    sys.exit(main())
