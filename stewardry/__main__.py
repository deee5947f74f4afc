"""CLI entry point for ``python -m stewardry`` and ``spark-submit``."""

from stewardry.cli import main

main()
