"""CLI entry point. Run `python -m pitchledger` or pass this file to `spark-submit`."""

import sys

from pitchledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
