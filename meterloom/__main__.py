"""Entry point for ``python -m meterloom``, also usable as the ``spark-submit`` script."""

import sys

from meterloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
