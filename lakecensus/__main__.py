"""``python -m lakecensus -c manifest.yaml``; also the script to give to ``spark-submit``."""

import sys

from lakecensus.cli import main

if __name__ == "__main__":
    sys.exit(main())
