"""CLI entry point for `python -m ordertrail` and `spark-submit`."""

import sys

from ordertrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
