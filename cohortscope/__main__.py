"""CLI entry point for ``python -m cohortscope`` and ``spark-submit cohortscope/__main__.py``."""

from cohortscope.cli import main

if __name__ == "__main__":
    main()
