"""CLI entry point for ``python -m feedpulse`` and ``spark-submit``."""

from feedpulse.cli import main

main()
