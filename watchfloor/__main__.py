"""CLI entry point. Run `python -m watchfloor`, or pass this file to `spark-submit`."""

import sys

from watchfloor.cli import main

if __name__ == "__main__":
    sys.exit(main())
