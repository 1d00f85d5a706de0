"""CLI entry point for ``python -m creaseline.llm``."""

import sys

from creaseline.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
