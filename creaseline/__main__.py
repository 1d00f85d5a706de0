"""CLI entry point for ``python -m creaseline`` and ``spark-submit creaseline/__main__.py``."""

import sys

from creaseline.cli import main

if __name__ == "__main__":
    sys.exit(main())
