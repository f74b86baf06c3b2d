"""Entry point for ``python -m seriesforge`` and ``spark-submit``."""

import sys

from seriesforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
