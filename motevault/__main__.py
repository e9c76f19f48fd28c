"""Entry point for ``python -m motevault`` and ``spark-submit``."""

import sys

from motevault.cli import main

if __name__ == "__main__":
    sys.exit(main())
