"""CLI entry point for `python -m starkeep` and `spark-submit`."""

import sys

from starkeep.cli import main

if __name__ == "__main__":
    sys.exit(main())
