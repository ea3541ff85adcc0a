"""Entry point for `python -m statmill` and `spark-submit`."""

import sys

from statmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
