"""Entry point for ``python -m foldscan`` and for ``spark-submit``."""

import sys

from foldscan.cli import main

if __name__ == "__main__":
    sys.exit(main())
