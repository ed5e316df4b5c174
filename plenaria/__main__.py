"""Entry point for ``python -m plenaria`` and ``spark-submit``."""

import sys

from plenaria.cli import main

if __name__ == "__main__":
    sys.exit(main())
