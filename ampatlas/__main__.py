"""Entry point for `python -m ampatlas` and spark-submit."""

import sys

from ampatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())
