"""Entry point for `python -m dyadlake` and for spark-submit."""

import sys

from dyadlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
