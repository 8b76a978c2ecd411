"""CLI entry point for `python -m paymart` and `spark-submit`."""

import sys

from paymart.cli import main

if __name__ == "__main__":
    sys.exit(main())
