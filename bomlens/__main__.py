"""CLI entry point for `python -m bomlens` and `spark-submit`."""

import sys

from bomlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
